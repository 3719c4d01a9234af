"""Parquet readers with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from reefwright.sources.files import Folder


def scan(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read Parquet files or directories with an explicit schema, skipping schema inference."""
    return spark.read.schema(schema).parquet(*paths)


def read_parquet_stream(
    spark: SparkSession, schema: str, path: str, **options: str
) -> DataFrame:
    """Read a Parquet file or directory as a stream, picking up new files added to the directory."""
    reader = spark.readStream.schema(schema).options(**options)
    # The streaming file source rejects a path to a single file, but accepts a glob pattern that matches it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(
        f"{parent}{separator}{{{name}}}" if Folder(spark, path).is_file() else path
    )


def ensure_parallelism(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a scan that would leave at least half of the cores idle. Use when parsing outweighs the shuffle.

    Large tables already have enough partitions and are not shuffled. For a streaming DataFrame,
    pass an equivalent batch scan as ``like`` to supply the partition count.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (df if like is None else like).rdd.getNumPartitions()
    return df.repartition(num_cores) if 0 < 2 * num_partitions <= num_cores else df
