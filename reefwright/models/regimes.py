"""Cluster zones into thermal regimes by the mean and variability of their water temperature."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    hypot,
    lit,
    posexplode,
    stddev_pop,
    zeroifnull,
)

from reefwright.functions.exact import from_fixed_point, to_fixed_point
from reefwright.models.trends import MIN_DAYS
from reefwright.sources.scratch import checkpoint

REGIME_MODEL_SCHEMA = (
    "regime int, centre array<double>, offset array<double>, scale array<double>"
)

_FEATURE_COLUMNS = ("mean_sst", "sd_sst")

# A feature whose standard deviation across zones is at most this is treated as constant and gets zero weight.
_MIN_STDDEV = 1e-9


def cluster_thermal_regimes(
    daily: DataFrame, n_regimes: int = 5, seed: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Cluster zones with k-means on the standardised mean and standard deviation of ``daily_sst``.

    Returns the model and the zone assignments. Regimes are numbered from coolest to warmest. A zone's feature
    vector is ``([mean_sst, sd_sst] - offset) * scale``, and it is assigned to the regime with the nearest ``centre``.
    """
    zones_df = checkpoint(
        daily.groupBy("reef_id")
        .agg(
            from_fixed_point(avg(to_fixed_point("daily_sst"))).alias("mean_sst"),
            from_fixed_point(stddev_pop(to_fixed_point("daily_sst"))).alias("sd_sst"),
            count("*").alias("n_days"),
        )
        .filter(col("n_days") >= MIN_DAYS)
        .drop("n_days")
    )
    stat_exprs = [
        array(*[zeroifnull(agg_fn(col_name)) for col_name in _FEATURE_COLUMNS])
        for agg_fn in (avg, stddev_pop)
    ]
    means, stddevs = zones_df.agg(*stat_exprs).first()
    scale = [1 / stddev if stddev > _MIN_STDDEV else 0.0 for stddev in stddevs]
    scaled_features = [
        (col(col_name) - mean) * factor
        for col_name, mean, factor in zip(_FEATURE_COLUMNS, means, scale)
    ]
    centroids = (
        _fit_centroids(zones_df, scaled_features, n_regimes, seed)
        if any(scale)
        else [[0.0] * len(_FEATURE_COLUMNS)]
    )

    model_df = daily.sparkSession.range(1, numPartitions=1).select(
        posexplode(lit(centroids)).alias("regime", "centre"),
        lit(means).alias("offset"),
        lit(scale).alias("scale"),
    )
    distances = array(
        *[
            hypot(
                *[feature - coord for feature, coord in zip(scaled_features, centroid)]
            )
            for centroid in centroids
        ]
    )
    nearest_index = array_position(distances, array_min(distances)) - 1
    return model_df, zones_df.withColumn("regime", nearest_index.cast("int"))


def _fit_centroids(
    zones_df: DataFrame, scaled_features: list[Column], n_regimes: int, seed: int
) -> list[list[float]]:
    """Return the distinct k-means centroids, coolest first. MLlib requires at least two distinct points."""
    features_df = zones_df.select(
        array_to_vector(array(*scaled_features)).alias("features")
    )
    model = KMeans(k=n_regimes, seed=seed, maxIter=200, tol=5e-3).fit(features_df)
    return [
        list(centroid)
        for centroid in sorted(
            {tuple(centroid.tolist()) for centroid in model.clusterCenters()}
        )
    ]
