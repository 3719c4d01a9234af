"""Score toxicity with a convolutional classifier, and filter documents using per-language calibrated thresholds.

A score depends only on the text. Null texts are scored as empty, and texts are never truncated. Duplicate
rows get identical results. Rows with a null id are scored but excluded from training, and labels other than
0 and 1 are ignored; a document with conflicting labels is toxic. A null language uses the default threshold.
If there are no labels, nothing is rejected. Other columns are ignored, and empty input returns no rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    crc32,
    least,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from reefwright.llm.batches import Batches, Ragged, iter_text_batches
from reefwright.llm.frames import (
    join_wide,
    to_keyed_rows,
    prepare_lookup,
    row_key,
    select_texts,
)
from reefwright.llm.text_cnn import BATCH_BYTES, TextCnn, train
from reefwright.sources.scratch import written_table

DEFAULT_THRESHOLD = 0.5

_CANDIDATE_THRESHOLDS = [step / 20 for step in range(1, 20)]


def is_held_out(doc_id: Column) -> Column:
    """Flag the 20% of documents held out for evaluation. Their labels do not affect any score or threshold."""
    return (crc32(doc_id.cast("string")) % 5).eqNullSafe(0)


def training_labels(labels: DataFrame) -> DataFrame:
    """Return one ``doc_id, toxic`` row for each labelled document that is not held out."""
    is_training_label = (
        col("doc_id").isNotNull()
        & ~is_held_out(col("doc_id"))
        & col("toxic").isin(0, 1)
    )
    return (
        labels.filter(is_training_label)
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 20_000,
    sample_bytes: int = 32 * 2**20,
) -> TextCnn:
    """Train on a sample of labelled documents, capped at ``sample_docs`` full texts and ``sample_bytes`` in total."""
    sampled_labels_df = (
        training_labels(labels).orderBy(xxhash64("doc_id"), "doc_id").limit(sample_docs)
    )
    keyed_df = select_texts(docs, row_key(docs).alias("key"))
    sort_keys = [xxhash64("key"), col("key")]
    sampled_keys_df = (
        keyed_df.join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("key", "toxic")
        .agg(F.sum(octet_length("text") + 1).alias("n_bytes"))
        .filter(col("n_bytes") <= sample_bytes // 8)
        .orderBy(*sort_keys)
        .limit(sample_docs)
        .withColumn("so_far", F.sum("n_bytes").over(Window.orderBy(*sort_keys)))
        .filter(col("so_far") <= sample_bytes)
    )
    sample = (
        keyed_df.join(broadcast(sampled_keys_df), "key")
        .select("so_far", "text", "toxic")
        .toArrow()
        .sort_by("so_far")
    )
    pa.default_memory_pool().release_unused()
    return train(
        Ragged.from_arrow(sample["text"].combine_chunks()), sample["toxic"].to_numpy()
    )


def score_texts(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``key, lang, score`` for every row, without a shuffle. ``key.doc_id`` identifies the document."""

    def score_partition(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            scores = np.concatenate(
                [
                    model.score(texts)
                    for _, texts in iter_text_batches([batch], BATCH_BYTES)
                ]
            )
            yield pa.record_batch(
                {"key": batch["key"], "lang": batch["lang"], "score": scores}
            )

    keyed_df = select_texts(
        docs,
        row_key(docs, "lang").alias("key"),
        col("lang").cast("string").alias("lang"),
    )
    return keyed_df.mapInArrow(
        score_partition,
        "key struct<doc_id long, content long>, lang string, score double",
    )


def fit_language_thresholds(
    scores: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Return ``lang, threshold``, minimising misclassifications over all of each language's training labels.

    Ties go to the threshold nearest the default. Languages with fewer than ``min_examples`` of either class are omitted.
    """
    labelled_df = scores.select("key.doc_id", "lang", "score").join(
        training_labels(labels), "doc_id"
    )
    is_toxic = col("toxic") == 1
    candidates = [
        struct(
            count_if((col("score") >= threshold) != is_toxic),
            lit(tie_breaker),
            lit(threshold).alias("threshold"),
        )
        for tie_breaker, threshold in enumerate(
            sorted(
                _CANDIDATE_THRESHOLDS,
                key=lambda threshold: abs(threshold - DEFAULT_THRESHOLD),
            )
        )
    ]
    minority_count = least(count_if(is_toxic), count_if(~is_toxic))
    thresholds_df = (
        labelled_df.dropna()
        .groupBy("lang")
        .agg(least(*candidates).alias("best"), minority_count.alias("n_rarer"))
    )
    return thresholds_df.filter(col("n_rarer") >= min_examples).select(
        "lang", "best.threshold"
    )


def assess_toxicity(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return ``doc_id, key, lang, score, threshold, rejected`` for every row, fitting a ``model`` if none is given."""
    scores_df = written_table(score_texts(docs, model or fit_classifier(docs, labels)))
    joined_df = scores_df.join(
        prepare_lookup(fit_language_thresholds(scores_df, labels)), "lang", "left"
    )
    result_df = joined_df.select(
        "key.doc_id", "key", "lang", "score", "threshold"
    ).fillna({"threshold": DEFAULT_THRESHOLD})
    return result_df.withColumn("rejected", col("score") >= col("threshold"))


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Return the rows that score below their language's threshold, preserving all columns."""
    rejected_keys_df = written_table(
        assess_toxicity(docs, labels, model).filter("rejected").select("key")
    )
    return join_wide(to_keyed_rows(docs, "lang"), rejected_keys_df, "anti").select(
        "row.*"
    )
