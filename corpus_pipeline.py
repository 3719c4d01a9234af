"""Corpus preprocessing pipeline: toxicity filtering, line deduplication, near-deduplication and sequence packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except
the last preserve their input columns, regardless of name. Null ids, null or empty texts and empty tables pass
through, as documented on each operator. Duplicate rows are retained until the near-deduplication stage, which
keeps one of them unless their text is blank.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from reefwright.llm import line_dedup, near_dedup, packing, tables, toxicity
from reefwright.llm.queries import SEQUENCE_TOKENS, corpus_tokenizer
from reefwright.sources.scratch import written_table

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap Arrow batches at a few megabytes, since each batch is copied several times off-heap."""
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_KEY)
    spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    try:
        yield
    finally:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous_limit)


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic in their language, using a classifier trained on the labels in ``sf_dir``."""
    with _limit_arrow_batch_size(spark):
        return toxicity.drop_toxic(docs, tables.labels(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines shared by five documents, keeping each in only one. Emptied documents are retained."""
    return line_dedup.drop_repeated_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity >= 0.8), keeping the smallest id per connected component."""
    with _limit_arrow_batch_size(spark):
        return near_dedup.drop_near_duplicates(docs)


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a packed sequence."""
    chunks = packing.split_into_pieces(
        docs, corpus_tokenizer(), SEQUENCE_TOKENS, end_id=0
    )
    with _limit_arrow_batch_size(spark):
        packed_df = packing.pack_pieces(chunks, SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_copies),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = written_table(stage(spark, docs, sf_dir))
    return docs
