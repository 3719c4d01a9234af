"""Removal of lines that many documents repeat, such as boilerplate, with built-in functions only.

A line's key is the line without ASCII white space at its ends and with A-Z lower-cased. A key of at least
``min_length`` code points found in at least ``min_documents`` documents stays only in the largest ``doc_id``
that holds it, however often it occurs there.

A null or empty text is one empty line, and texts of any length are split whole. Rows that share an id count
as one document, as do all those with a null id, which is the smallest; each row still gets its own result.
An empty table gives no rows, and other columns never interfere, whatever their names.
"""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    dense_rank,
    desc,
    first,
    flatten,
    last,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reefwright.llm.frames import join_wide, to_keyed_rows, row_key, shuffle_partitions
from reefwright.sources.scratch import written_table

# A line is hot if it fills about an eighth of a shuffle partition, going by a sample.
_SAMPLED_PER_PARTITION = 128
_HOT_PER_PARTITION = 8


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """``key, flips`` for each row that loses a line, where ``key.doc_id`` is the document.

    ``flips`` is its keep bitmap, compressed to runs: the ascending line numbers, from 0, at which keeping
    turns to dropping or back. Only 128-bit hashes of lines are shuffled. They are range-partitioned and
    sorted by document and position, so that each key's first row names the document that keeps it.
    """
    laned = _in_lanes(written_table(_hash_lines(docs, min_length)))
    in_order = Window.partitionBy("high", "low", "lane").orderBy(desc("doc_id"))
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    streamed = (
        laned.repartitionByRange("high", "low", "lane")
        .sortWithinPartitions("high", "low", "lane", desc("doc_id"), "position")
        .withColumn("nth_document", dense_rank().over(in_order))
        .withColumn("keeper", coalesce("hot_keeper", first("doc_id").over(whole)))
        .withColumn(
            "n_documents", coalesce("hot_documents", last("nth_document").over(whole))
        )
    )
    dropped = streamed.filter(
        (col("n_documents") >= min_documents) & ~col("doc_id").eqNullSafe(col("keeper"))
    )
    runs = dropped.groupBy("doc_id", "content").agg(collect_set("position").alias("at"))
    at = col("at")
    after = transform("at", lambda position: position + 1)
    flips = sort_array(concat(array_except(at, after), array_except(after, at)))
    return runs.select(struct("doc_id", "content").alias("key"), flips.alias("flips"))


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_dropped, text`` for every row: its kept lines joined by newlines, never null."""
    keyed = docs.select(row_key(docs).alias("key"), _text_or_empty(docs).alias("text"))
    flips = col("flips")
    return join_wide(keyed, written_table(bitmaps), "left").select(
        "key.doc_id",
        size(split("text", "\n")).cast("long").alias("n_lines"),
        zeroifnull(aggregate(flips, lit(0), lambda total, flip: flip - total))
        .cast("long")
        .alias("n_dropped"),
        _remove_dropped_lines(col("text"), flips).alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Every row with all its columns, without the repeated lines. ``n_chars``, if there, follows a changed text."""
    rows = join_wide(
        to_keyed_rows(docs),
        written_table(build_keep_bitmaps(docs, min_length, min_documents)),
        "left",
    )
    rows = rows.withColumn(
        "text", _remove_dropped_lines(col("row.text").cast("string"), col("flips"))
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(col("flips").isNull(), col("row.n_chars")).otherwise(length)
        )
    return rows.select(row.alias("row")).select("row.*")


def _text_or_empty(docs: DataFrame) -> Column:
    return coalesce(docs["text"].cast("string"), lit(""))


def _hash_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """``doc_id, content, position, high, low`` of each line whose key is long enough."""

    def key_if_long(line: Column) -> Column:
        is_ascii = F.length(line) == octet_length(line)
        lowered = when(is_ascii, lower(line)).otherwise(
            translate(line, ascii_uppercase, ascii_lowercase)
        )
        return when(F.length(line) >= min_length, lowered)

    trimmed = transform(
        split(_text_or_empty(docs), "\n"), lambda line: btrim(line, lit(whitespace))
    )
    keys = docs.select(
        row_key(docs).alias("key"), transform(trimmed, key_if_long).alias("lines")
    )
    lines = keys.select(
        "key", posexplode_outer("lines").alias("position", "line")
    ).filter(col("line").isNotNull())
    high = xxhash64("line").alias("high")
    low = xxhash64(lit(1), "line").alias("low")
    return lines.select("key.*", "position", high, low)


def _in_lanes(lines: DataFrame) -> DataFrame:
    """Give a hot line its totals and a lane for each text, so that ranges part it even if ids are null or shared."""
    with_totals = lines.join(
        broadcast(_count_hot_lines(lines)), ["high", "low"], "left"
    )
    return with_totals.withColumn(
        "lane", when(col("hot_documents").isNotNull(), xxhash64("doc_id", "content"))
    )


def _count_hot_lines(lines: DataFrame) -> DataFrame:
    """The exact totals of the few lines too frequent for one task. The sample only chooses which those are."""
    partitions = shuffle_partitions(lines)
    stride = lines.count() // (_SAMPLED_PER_PARTITION * partitions) + 1
    sampled = (
        lines.filter(xxhash64("doc_id", "position") % stride == 0)
        .groupBy("high", "low")
        .count()
    )
    frequent = sampled.filter(
        col("count") >= _SAMPLED_PER_PARTITION // _HOT_PER_PARTITION
    )
    hot = frequent.orderBy(desc("count"), "high", "low").limit(
        2 * _HOT_PER_PARTITION * partitions
    )
    holders = (
        lines.join(broadcast(hot), ["high", "low"], "semi")
        .select("high", "low", "doc_id")
        .distinct()
    )
    return holders.groupBy("high", "low").agg(
        count("*").alias("hot_documents"), F.max("doc_id").alias("hot_keeper")
    )


def _remove_dropped_lines(text: Column, flips: Column) -> Column:
    def join_kept_runs(lines: Column) -> Column:
        edges = concat(array(lit(0)), flips)
        runs = zip_with(
            edges,
            array_append(flips, size(lines)),
            lambda a, b: F.slice(lines, a + 1, b - a),
        )
        return array_join(
            flatten(F.filter(runs, lambda _, number: number % 2 == 0)), "\n"
        )

    # As a lambda's argument, the text is split once and not once for each run.
    return when(flips.isNull(), text).otherwise(
        transform(array(split(text, "\n")), join_kept_runs)[0]
    )
