"""Scheduled daily pipeline: publish, score, check and plan. A run can resume from any step."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from time import sleep

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reefwright import defaults
from reefwright.ingest.messages import encode_readings
from reefwright.ingest.observations import build_readings
from reefwright.jobs.planning import StoredPlan, plan_budget
from reefwright.jobs.publishing import PublishAttemptLog
from reefwright.jobs.scoring import check_snapshot, score_topic
from reefwright.sources.files import Folder
from reefwright.sources.topics import Topic

STEPS = ("publish", "score", "check", "plan")

# How far the topic's clock may lag behind the local clock.
_CLOCK_SKEW_TOLERANCE = timedelta(hours=1)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRun:
    """Daily pipeline that writes ``snapshot``, ``plan`` and step completion markers (``runs/<day>``) to ``output``."""

    topic: Topic
    zones: DataFrame
    params: DataFrame
    output: str
    budget: int = defaults.BUDGET
    retries: int = defaults.STEP_RETRIES
    retry_delay_seconds: float = defaults.RETRY_DELAY_SECONDS

    @property
    def snapshot_path(self) -> str:
        """Path of the stored risk snapshot."""
        return f"{self.output}/snapshot"

    @property
    def plan(self) -> StoredPlan:
        """The stored plan."""
        return StoredPlan(self.zones.sparkSession, f"{self.output}/plan")

    def run(self, day: date, until: str = STEPS[-1]) -> list[str]:
        """Run the day's pending steps up to and including ``until``, and return their names.

        The run fails before planning if the snapshot is empty, and during planning if the plan is not optimal.
        """
        spark = self.zones.sparkSession
        run_dir = Folder(spark, f"{self.output}/runs/{day}")
        actions = {
            "publish": lambda: self._publish(PublishAttemptLog(run_dir)),
            "score": lambda: score_topic(self.topic, self.snapshot_path),
            "check": lambda: check_snapshot(spark, self.snapshot_path).require(),
            "plan": lambda: plan_budget(
                self.snapshot_path, self.params, f"{self.output}/plan", self.budget
            ),
        }
        markers = run_dir.names()
        pending_steps = [
            step
            for step in STEPS[: STEPS.index(until) + 1]
            if f"{step}.done" not in markers
        ]
        for step in pending_steps:
            self._with_retries(step, actions[step])
            run_dir.add_marker(f"{step}.done")
        return pending_steps

    def _with_retries(self, step: str, action: Callable[[], object]) -> None:
        for _ in range(self.retries):
            try:
                action()
                return
            except Exception:
                _log.exception(
                    "step %s failed; trying again in %s s",
                    step,
                    self.retry_delay_seconds,
                )
                sleep(self.retry_delay_seconds)
        action()

    def _publish(self, attempt_log: PublishAttemptLog) -> None:
        """Publish the day's imputed readings idempotently, skipping those already sent by an interrupted attempt.

        Readings use the first attempt's timestamp, so they are byte-identical across retries and an anti-join
        against the topic finds the unsent ones.
        """
        first_attempt_time = attempt_log.first("publish")
        schedule = self.zones.withColumn(
            "event_time", lit(first_attempt_time or attempt_log.begin("publish"))
        )
        messages = encode_readings(
            build_readings(schedule).fillna({"bleaching_risk": 0.0})
        )
        if first_attempt_time:
            published_df = (
                self.topic.read(since=first_attempt_time - _CLOCK_SKEW_TOLERANCE)
                .select("value")
                .distinct()
            )
            messages = messages.join(published_df, "value", "anti")
        self.topic.publish(messages)
