"""Best-fit packing of documents into training sequences, planned from a histogram of their lengths.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021), and Ding et al.,
"Fewer Truncations Improve Language Modeling" (2024).
"""

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from reefwright.llm.batches import (
    Batches,
    Ragged,
    lengths_to_offsets,
    iter_text_batches,
)
from reefwright.llm.frames import shuffle_partitions, select_texts
from reefwright.llm.tokenizer import BATCH_BYTES, Tokenizer
from reefwright.sources.scratch import written_table

_SALT_BUCKETS_PER_TASK = 8


class SlotRange(NamedTuple):
    """Slots for the pieces of one length whose rank is in ``[first_rank, end_rank)``.

    The pieces fill consecutive sequences, ``per_sequence`` at a time, starting at ``first_offset`` in each sequence.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids``. Only documents longer than ``capacity`` are split, and only
    the first piece may be shorter than ``capacity``. ``ids`` are little-endian unsigned 32-bit integers. A null
    or empty text yields just ``end_id``. Every row is treated as a document, including duplicates and rows with
    a null id. Other columns are ignored.
    """

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch, texts in iter_text_batches(batches, BATCH_BYTES):
            ids = tokenizer.encode(texts, end_id)
            n_pieces = -(-ids.lengths // capacity)
            row_idx = np.repeat(np.arange(len(ids)), n_pieces)
            piece_idx = np.arange(len(row_idx)) - lengths_to_offsets(n_pieces)[row_idx]
            start = np.maximum(
                ids.lengths[row_idx] - (n_pieces[row_idx] - piece_idx) * capacity, 0
            )
            pieces = Ragged(
                ids.values, np.append(ids.offsets[row_idx] + start, len(ids.values))
            )
            metadata = {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": start,
            }
            yield pa.record_batch(
                {**metadata, "length": pieces.lengths, "ids": pieces.to_arrow()}
            )

    return select_texts(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan slots by best-fit decreasing bin packing over a histogram of piece lengths.

    Consecutive sequences with equal free space are tracked as one run. Each length adds at most three runs, so
    the size of the plan depends on ``capacity`` and not on the counts.
    """
    runs: list[tuple[int, int, int]] = []
    plan, n_sequences = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            if (best_fit_idx := bisect_left(runs, (length,))) < len(runs):
                free_space, first_sequence, run_size = runs.pop(best_fit_idx)
            else:
                free_space = capacity
                first_sequence = n_sequences
                run_size = -((rank - count) // (capacity // length))
                n_sequences += run_size
            per_sequence = free_space // length
            n_placed = min(count - rank, run_size * per_sequence)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + n_placed,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_placed
            n_full, rem = divmod(n_placed, per_sequence)
            for n_added, size in (
                (per_sequence, n_full),
                (rem, int(rem > 0)),
                (0, run_size - n_full - (rem > 0)),
            ):
                if size and free_space > n_added * length:
                    insort(runs, (free_space - n_added * length, first_sequence, size))
                first_sequence += size
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id``, contiguous from 0, and an ``offset`` within that sequence.

    Only the length histogram, at most ``capacity`` rows, is collected to the driver for planning. The pieces are
    shuffled once to rank them within each length, then joined to the slots by length and rank. All input columns
    are preserved, except that existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate rows each get
    their own slot, and an empty table yields no rows. Raises ``ValueError`` if a ``length`` is null or outside
    1 to ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    nested_df = pieces.select(
        struct("*").alias("row"), col("length").cast("long").alias("length")
    )
    hashed_df = written_table(nested_df.withColumn("draw", xxhash64("row")))
    histogram = dict(hashed_df.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece needs a length from 1 to {capacity}")

    plan = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    slots_df = spark.createDataFrame(pa.table(dict(zip(SlotRange._fields, plan.T))))
    slot_idx = col("rank") - col("first_rank")
    return (
        _with_rank_by_length(_in_lanes(hashed_df, histogram))
        .join(broadcast(slots_df), "length")
        .filter((slot_idx >= 0) & (col("rank") < col("end_rank")))
        .select(
            "row.*",
            (
                col("first_sequence")
                + call_function("div", slot_idx, col("per_sequence"))
            ).alias("sequence_id"),
            (
                col("first_offset") + slot_idx % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids, doc_ids, offsets``, with one start offset per piece."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    )
    return grouped_df.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _in_lanes(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Salt frequent lengths by adding a salt bucket column (``lane``).

    The salt is a hash of the whole row, so pieces with null or duplicate ids are spread out too. There is at most
    one bucket per length plus ``_SALT_BUCKETS_PER_TASK`` per shuffle partition, which is few enough to broadcast.
    """
    lengths, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    bucket_size = counts.sum() // (_SALT_BUCKETS_PER_TASK * shuffle_partitions(df)) + 1
    buckets_df = df.sparkSession.createDataFrame(
        pa.table({"length": lengths, "n_lanes": -(-counts // bucket_size)})
    )
    return df.join(broadcast(buckets_df), "length").withColumn(
        "lane", pmod("draw", "n_lanes")
    )


def _with_rank_by_length(df: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, computed in parallel across its salt buckets."""
    cumsum = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    offsets_df = (
        df.groupBy("length", "lane")
        .count()
        .select("length", "lane", (cumsum - col("count")).alias("before"))
    )
    window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece", "draw"
    )
    ranked_df = df.withColumn("number", row_number().over(window)).join(
        broadcast(offsets_df), ["length", "lane"]
    )
    return ranked_df.select(
        "row", "length", (col("before") + col("number") - 1).alias("rank")
    )
