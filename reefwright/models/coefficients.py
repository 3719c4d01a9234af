"""Linear model coefficients that are persisted as a table and applied as a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reefwright.sources.stored import StoredTable

_SCHEMA = "term string, coefficient double"
_INTERCEPT_TERM = "(intercept)"


@dataclass(frozen=True)
class Coefficients:
    """An intercept and a weight for each feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
    ) -> "Coefficients":
        """Fit an MLlib linear estimator to a DataFrame containing the feature columns and a ``label`` column."""
        model = estimator.fit(
            VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            ).transform(train_df)
        )
        return cls(
            model.intercept,
            dict(zip(feature_cols, map(float, model.coefficients.toArray()))),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Coefficients":
        """Load a saved model from a table with one row per term."""
        terms = dict(StoredTable(spark, path, _SCHEMA).read().collect())
        return cls(terms.pop(_INTERCEPT_TERM), terms)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one at ``path``."""
        terms = {_INTERCEPT_TERM: self.intercept, **self.weights}
        terms_df = spark.createDataFrame(
            pa.table({"term": list(terms), "coefficient": list(terms.values())})
        )
        StoredTable(spark, path, _SCHEMA).replace(terms_df)

    def apply(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of a row's features."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
