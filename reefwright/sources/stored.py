"""Output tables with atomic overwrites, readable at their path by any standard Parquet or JSON reader."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reefwright.schemas import column_names
from reefwright.sources.scratch import checkpoint
from reefwright.sources.versions import VersionedFolder


class TableNotWritten(FileNotFoundError):
    """Raised when no committed write exists at a table's path."""


class StoredTable:
    """A Parquet or JSON table that is overwritten in full, stored in the ``part`` subdirectory of ``path`` if given."""

    split_by: str | None = None

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        keep: int | None = None,
        part: str = "",
    ):
        self.spark = spark
        self.versions = VersionedFolder(spark, path, keep)
        self.folder = self.versions.folder / part
        self.schema = schema
        self.file_format = file_format
        self.part = part

    def has_applied(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self.versions.labels().values()

    def current_label(self) -> str:
        """Return the label of the latest commit, or an empty string if there is none."""
        labels = self.versions.labels()
        return labels[max(labels)] if labels else ""

    def is_written(self) -> bool:
        """Return whether a commit or unversioned data files exist. Unversioned data can be read but not replaced."""
        return bool(self.versions.labels() or self.folder.visible_names())

    def read(self) -> DataFrame:
        """Read the current version, valid until the next overwrite. Raises ``TableNotWritten`` if none exists."""
        if not self.is_written():
            raise TableNotWritten(f"no complete table at {self.folder.path}")
        return self.read_parts([self.part])

    def read_or_empty(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if the table has never been written."""
        return self.read_parts([self.part] if self.is_written() else [])

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        """Read only the given parts (subdirectories), without opening any other files."""
        if not parts:
            return self.spark.createDataFrame([], self.schema).limit(0)
        paths = [f"{self.versions.folder.path}/{part}" for part in parts]
        options = {"basePath": self.folder.path} if self.split_by else {}
        return self.spark.read.load(
            paths, self.file_format, self.schema, **options
        ).select(column_names(self.schema))

    def replace(
        self, df: DataFrame, label: str = "", dropping: Collection[str] = ()
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table's current contents."""
        with self.versions.new_version(label, dropping) as staging_path:
            self.stage(df, staging_path)

    def stage(self, df: DataFrame, staging_path: str) -> None:
        """Write ``df`` to the staging directory of an uncommitted version."""
        writer = df.select(column_names(self.schema)).write.option(
            "ignoreNullFields", False
        )
        writer.save(
            f"{staging_path}/{self.part}",
            self.file_format,
            mode="append",
            partitionBy=self.split_by,
        )


def replace_atomically(dfs_by_table: dict[StoredTable, DataFrame]) -> None:
    """Overwrite tables that share a versioned folder in one atomic commit, writing them in the order given."""
    with next(iter(dfs_by_table)).versions.new_version() as staging_path:
        for table, df in dfs_by_table.items():
            table.stage(df, staging_path)


class PartitionedTable(StoredTable):
    """A partitioned Parquet table. A write only overwrites the partitions it contains and drops those in ``dropping``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        split_by: str,
        keep: int | None = None,
    ):
        super().__init__(spark, path, schema, keep=keep)
        self.split_by = split_by

    def read_parts_of(self, df: DataFrame) -> DataFrame:
        """Read the existing partitions whose partition values appear in ``df``."""
        partition_values = (
            df.select(self.split_by)
            .distinct()
            .select(col(self.split_by).cast("string"))
        )
        partition_dirs = {
            f"{self.split_by}={value}" for (value,) in partition_values.collect()
        }
        return self.read_parts(
            [part for part in self.versions.parts() if part in partition_dirs]
        )

    def stage(self, df: DataFrame, staging_path: str) -> None:
        """Rebalance and stage ``df`` so that large partitions are written by several tasks and small ones by one."""
        super().stage(df.hint("rebalance", self.split_by), staging_path)


class UpsertTable:
    """A merge-on-read Parquet table holding the result of ``merge_fn`` over all rows ever upserted.

    ``merge_fn`` must give the same result when applied incrementally. Small upserts are stored as deltas under
    ``_changes``, so write cost is proportional to the change. Deltas are compacted into the base table once they
    reach half of its row count or ``max_pending`` writes. ``read`` includes pending deltas; external readers
    see the table as of the last compaction.
    """

    def __init__(
        self,
        table: StoredTable,
        merge_fn: Callable[[DataFrame], DataFrame],
        max_pending: int = 15,
    ):
        self._table = table
        self._condense = merge_fn
        self._max_pending = max_pending

    def read(self) -> DataFrame:
        """Read the table merged with its pending deltas, or return an empty DataFrame if it has no data."""
        parts = self._table.versions.parts()
        return (
            self._condense(self._table.read_parts(parts))
            if len(parts) > 1
            else self._table.read_parts(parts)
        )

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert ``df`` idempotently: skip the write if this label has already been committed."""
        table = self._table
        if table.has_applied(label):
            return
        if not (parts := table.versions.parts()):
            table.replace(self._condense(df), label)
            return
        updates = checkpoint(self._condense(df))
        delta_parts = [part for part in parts if part]
        num_delta_rows = table.read_parts(delta_parts).unionByName(updates).count()
        if (
            len(delta_parts) >= self._max_pending
            or 2 * num_delta_rows >= table.read().count()
        ):
            table.replace(
                self._condense(table.read_parts(parts).unionByName(updates)),
                label,
                dropping=delta_parts,
            )
        else:
            with table.versions.new_version(label) as staging_path:
                table.stage(updates, f"{staging_path}/_changes/{len(delta_parts)}")
