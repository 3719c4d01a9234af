"""Input tables in a data directory, read with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reefwright import schemas
from reefwright.sources.scans import scan
from reefwright.sources.topics import FolderTopic

TABLE_SCHEMAS = {
    "reef_readings": schemas.READINGS,
    "reef_messages": schemas.MESSAGES,
    "grid_responses": schemas.RESPONSES,
    "reef_zones": schemas.ZONES,
    "zone_params": schemas.ZONE_PARAMS,
    "portfolios": schemas.PORTFOLIOS,
    "scenarios": schemas.SCENARIOS,
    "fallback_risk": schemas.SNAPSHOT,
    "plan_proposals": schemas.PROPOSALS,
    "lp_problems": schemas.PROBLEMS,
    "lp_constraints": schemas.CONSTRAINTS,
    "lp_points": schemas.POINTS,
}


@dataclass(frozen=True)
class Tables:
    """Catalog of input tables, each stored as a ``<table>.parquet`` file or directory under ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.data_dir}/{table}.parquet"

    def __getitem__(self, table: str) -> DataFrame:
        return scan(self.spark, TABLE_SCHEMAS[table], self.path(table))

    @property
    def topic(self) -> FolderTopic:
        """The ``reef_messages`` table exposed as a topic."""
        return FolderTopic(self.spark, self.path("reef_messages"))
