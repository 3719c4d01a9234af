"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2

from reefwright.llm import (
    bpe,
    licenses,
    line_dedup,
    near_dedup,
    neighbours,
    packing,
    token_files,
    toxicity,
)
from reefwright.llm.embedding_dedup import cluster_embeddings
from reefwright.llm.tables import documents, embeddings, labels
from reefwright.llm.tokenizer import Tokenizer, count_tokens, vocabulary_path
from reefwright.sources.scratch import new_scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SEQUENCE_TOKENS = 2048


def corpus_tokenizer() -> Tokenizer:
    """Load the tokenizer used to count, store and pack the corpus tokens."""
    return Tokenizer.from_file(vocabulary_path(TOKENIZER_FILE))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all notices of common licences in the documents, with their positions in the text."""
    return licenses.scan_licenses(documents(spark, data_dir), licenses.TemplateIndex())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines repeated in many documents, returning each document's line counts and a hash of its remaining text."""
    docs = documents(spark, data_dir)
    deduped_df = line_dedup.apply_keep_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs, min_length=40, min_documents=5)
    )
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds a 1,024-token context window."""
    return count_tokens(documents(spark, data_dir), corpus_tokenizer(), limit=1024)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, and return hashes of both results."""
    vocabulary = bpe.RankedVocabulary.from_file(vocabulary_path(RANK_FILE))
    return bpe.decode_ids(
        bpe.encode_texts(documents(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        (octet_length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as seekable token files, read them back, and return each document's offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        documents(spark, data_dir), path, corpus_tokenizer(), end_id=2
    )
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its prediction at 0.5, and whether its language's threshold rejects it."""
    return toxicity.assess_toxicity(
        documents(spark, data_dir), labels(spark, data_dir)
    ).select(
        "doc_id",
        toxicity.is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity threshold of 0.85 over five-word shingles."""
    return near_dedup.cluster_near_duplicates(
        documents(spark, data_dir), near_dedup.SimilarityConfig(threshold=0.85)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = embeddings(spark, data_dir)
    index = neighbours.build_index(vectors)
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return neighbours.search(
        index,
        queries,
        20,
        neighbours.probes_for_recall(index, queries, 20, recall=0.97),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 2,048-token sequences, returning each piece's position and a checksum of its ids."""
    pieces = packing.split_into_pieces(
        documents(spark, data_dir), corpus_tokenizer(), SEQUENCE_TOKENS, end_id=0
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edge count and duplicate cluster, at a cosine similarity threshold of 0.98 per label."""
    return cluster_embeddings(embeddings(spark, data_dir), threshold=0.98)
