"""Helpers for building small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row score threshold rejected flips ids length piece start offset rank lane count position line high low "
    "node size group set_id n_shingles component_id kept n_tokens n_links point list block toxic content"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's 12 o'clock: they'RE late, we'll wait...  \r\n\r\n  Été, straße, 漢字 and 🪸!  x ",
    "before<|endoftext|> after <|endoftext|><|endoftext|>",
    "a" * 5000 + "\0" + "=" * 300,
]


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random nonsense words with few duplicates."""
    return [
        "".join(rng.choices("ka lo mi su ré tan vo pe di nu".split(), k=4))
        for _ in range(count)
    ]


def generate_text(rng: random.Random, count: int) -> str:
    """Generate a line of random nonsense words."""
    return " ".join(words(rng, count))


def make_edge_case_rows() -> list[tuple]:
    """Build (id, text) rows that include nulls, a very long text, a duplicate row and a duplicate id."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(0), 30_000)]))
    return [
        *rows,
        rows[3],
        (4, "another text under a used id"),
        (None, "no id"),
        (-(2**63), "the least id"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns with conflicting names, which must not affect an operator's result."""
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a two-partition documents DataFrame with conflicting extra columns from ``(id, text[, lang])`` rows."""
    full_rows = [
        (doc_id, text, *(lang or [None]), None, len(text or "") or None)
        for doc_id, text, *lang in rows
    ]
    return with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, full_rows).repartition(2)
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in a data directory."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')"
            )
        return pa.table(connection.sql(sql))


def find_connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    component_ids = {node: node for node in ids}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if component_ids[a] != component_ids[b]:
                component_ids[a] = component_ids[b] = min(
                    component_ids[a], component_ids[b]
                )
                changed = True
    return component_ids
