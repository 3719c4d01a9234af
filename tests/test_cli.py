"""End-to-end CLI tests, from ingesting responses to writing a plan."""

import pytest

from reefwright.cli import main
from reefwright.jobs.planning import StoredPlan
from reefwright.jobs.scoring import read_snapshot
from reefwright.named_queries import get_all_queries
from tests.support import assert_same_rows, data_dir, collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Run a CLI command and return its output. {data} expands to the sample directory and {out} to a temporary one."""

    def run_command(line, exit_code=0):
        assert (
            main(
                [
                    arg.format(data=data_dir("sf0.001"), out=tmp_path)
                    for arg in line.split()
                ]
            )
            == exit_code
        )
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


ZONES_ARG = "--zones {data}/reef_zones.parquet"
PARAMS_ARG = "--params {data}/zone_params.parquet"
RECORDED_TOPIC_ARG = "--topic {data}/reef_messages.parquet"


def test_ingest_to_plan_end_to_end(spark, run, tmp_path):
    run(
        f"ingest {ZONES_ARG} --responses {{data}}/grid_responses.parquet --topic {{out}}/topic"
    )
    assert "is missing" in run("check --snapshot {out}/snapshot", exit_code=1)
    run("score --topic {out}/topic --snapshot {out}/snapshot")
    assert "rows in" in run("check --snapshot {out}/snapshot")
    assert "n_at_risk" in run("status --snapshot {out}/snapshot")

    plan_command = (
        f"plan {PARAMS_ARG} --snapshot {{out}}/snapshot --output {{out}}/plan --budget"
    )
    assert "Optimal" in run(f"{plan_command} 750000")
    assert "Infeasible" in run(f"{plan_command} -1", exit_code=1)
    assert collect_sorted_tuples(
        StoredPlan(spark, f"{tmp_path}/plan").summary.read(), "budget"
    ) == [(750_000,)]


def test_daily_run_skips_completed_steps(run):
    line = f"daily-run {ZONES_ARG} {PARAMS_ARG} --topic {{out}}/topic --output {{out}} --day 2025-05-01"
    assert "publish, score, check, plan" in run(line)
    assert "none" in run(line)


def test_stream_reads_topic_options_from_file(spark, run, tmp_path):
    (tmp_path / "options").write_text("# one file per batch\nmaxFilesPerTrigger = 1\n")
    for _ in range(2):
        run("replay --readings {data}/reef_readings.parquet --topic {out}/topic")
    run(
        "stream --job snapshot --topic {out}/topic --topic-options {out}/options --output {out}/live --once"
    )
    assert len(list(tmp_path.glob("live/_versions/*"))) == 2
    assert_same_rows(
        read_snapshot(spark, f"{tmp_path}/live"),
        get_all_queries()["zone_risk"](spark, data_dir("sf0.001")),
    )


@pytest.mark.parametrize(
    "line", ["merge --snapshot {out}/table", "load-daily-risk --output {out}/table"]
)
def test_daily_batch_load_is_idempotent(run, line):
    assert "already" not in run(f"{line} {RECORDED_TOPIC_ARG} --day 2025-04-03")
    assert "already" in run(f"{line} {RECORDED_TOPIC_ARG} --day 2025-04-03")


@pytest.mark.parametrize(
    "line",
    [
        f"validate {RECORDED_TOPIC_ARG}",
        f"upsert {RECORDED_TOPIC_ARG} --day 2025-04-03",
        f"refresh {RECORDED_TOPIC_ARG} {PARAMS_ARG} --readings {{data}}/reef_readings.parquet --snapshot {{out}}/snapshot",
        f"repair {ZONES_ARG} --readings {{data}}/reef_readings.parquet",
        f"stream {RECORDED_TOPIC_ARG} --job weeks --topic-ended",
        f"stream-plans {RECORDED_TOPIC_ARG} --data-dir {{data}} --once",
        f"fetch {ZONES_ARG} --grid-url no-such-scheme://grid --first-day 2025-05-01 --last-day 2025-05-02",
        "train --model fit_latitude_baseline --data-dir {data}",
        "query --name rank_zones --data-dir {data}",
    ],
    ids=lambda line: line.split()[0],
)
def test_other_commands_write_parquet_output(run, tmp_path, line):
    run(f"{line} --output {{out}}/result")
    assert list(tmp_path.glob("result/**/*.parquet"))


def test_live_command_writes_usable_snapshot(run):
    run(
        f"live {ZONES_ARG} --polls {{data}}/grid_responses.parquet --topic {{out}}/topic --snapshot {{out}}/live --once"
    )
    assert "rows in" in run("check --snapshot {out}/live")


def test_queries_command_lists_names_and_descriptions(run):
    output_lines = run("queries").splitlines()
    assert [line.split()[0] for line in output_lines] == list(get_all_queries())
    assert all(line.endswith(".") for line in output_lines)
