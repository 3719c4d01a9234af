"""Build the stored risk snapshot from the topic, and validate it before use."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reefwright import schemas
from reefwright.ingest.messages import decode_messages
from reefwright.risk.snapshot import zone_risk
from reefwright.sources.stored import StoredTable
from reefwright.sources.topics import Topic


class UnusableSnapshot(RuntimeError):
    """Raised when the snapshot is missing or has no rows."""


@dataclass(frozen=True)
class SnapshotCheck:
    """The result of validating a snapshot directory."""

    path: str
    found: bool
    n_rows: int
    n_files: int

    @property
    def passed(self) -> bool:
        """Whether the snapshot has at least one row."""
        return self.n_rows > 0

    def require(self) -> "SnapshotCheck":
        """Return this result if the check passed, otherwise raise ``UnusableSnapshot``."""
        if not self.passed:
            raise UnusableSnapshot(
                f"the snapshot at {self.path} {'has no rows' if self.found else 'is missing'}"
            )
        return self


def snapshot_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the snapshot table at ``path``."""
    return StoredTable(spark, path, schemas.SNAPSHOT)


def write_snapshot(readings: DataFrame, path: str) -> DataFrame:
    """Overwrite the stored snapshot with one computed from ``readings``, and read it back."""
    table = snapshot_table(readings.sparkSession, path)
    table.replace(zone_risk(readings))
    return table.read()


def score_topic(topic: Topic, path: str) -> DataFrame:
    """Rebuild the stored snapshot from the whole topic, which is read exactly once."""
    return write_snapshot(decode_messages(topic.read()), path)


def check_snapshot(spark: SparkSession, path: str) -> SnapshotCheck:
    """Count the rows and data files of the last complete snapshot at ``path``."""
    table = snapshot_table(spark, path)
    snapshot = table.read_or_empty()
    files = snapshot.inputFiles()
    return SnapshotCheck(
        path, table.folder.exists(), snapshot.count() if files else 0, len(files)
    )


def read_snapshot(
    spark: SparkSession, path: str, fallback: DataFrame | None = None
) -> DataFrame:
    """Read the stored snapshot, or return ``fallback`` if the path does not exist. Other read errors propagate."""
    table = snapshot_table(spark, path)
    return (
        fallback if fallback is not None and not table.folder.exists() else table.read()
    )
