"""Helpers for validating embedding columns and converting them to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, exists, forall, lit, size


def is_valid_embedding(embedding: Column) -> Column:
    """Check that a vector can be normalised: it is not null, empty or zero, and all its components are finite."""
    all_finite = forall(
        embedding, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return coalesce(
        all_finite & exists(embedding, lambda value: value != 0), lit(False)
    )


def most_common_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the most common ``embedding`` dimension (largest on ties) and its row count, or (1, 0) for empty input."""
    dimension_counts_df = vectors.groupBy(size("embedding").alias("dimension")).count()
    return tuple(
        dimension_counts_df.orderBy(desc("count"), desc("dimension")).first() or (1, 0)
    )


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors to a float64 matrix with one row per vector."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def normalize_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's L2 norm and unit vector, avoiding intermediate overflow and underflow."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    scaled = np.ldexp(matrix, -exponents)
    norms = np.linalg.norm(scaled, axis=1, keepdims=True)
    return np.ldexp(norms, exponents).ravel(), scaled / norms
