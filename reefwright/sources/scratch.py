"""Scratch storage shared by all executors, so that intermediate results survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from reefwright.sources.files import Folder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder that goes when the
    process ends. A cluster must name one, because no local folder is shared by its machines.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        f"{Folder(spark, configured_dir).uri()}/"
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        sc.setCheckpointDir(_create_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _create_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all machines of the cluster share"
        )
    temp_dir = tempfile.mkdtemp(prefix="reefwright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the scratch directory, truncating the lineage."""
    get_scratch_dir(rows.sparkSession)
    return rows.checkpoint()


def fits_one_task(materialized_df: DataFrame) -> bool:
    """Return whether a scan or checkpoint, whose size is known to Spark, has at most one partition."""
    return materialized_df.rdd.getNumPartitions() <= 1


def written_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the scratch directory and read them back.

    Unlike a checkpoint, this gives Spark accurate size statistics for join planning. It broadcasts the
    result only if it is under the broadcast threshold; otherwise it shuffles and splits skewed partitions.
    Loops must call this once per iteration: a checkpoint inherits size estimates, which every join multiplies.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
