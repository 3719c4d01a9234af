"""Tests for trained models, evaluated on held-out days."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, date_add

from reefwright import schemas
from reefwright.models import forecasts, queries, regimes, sql, trends
from reefwright.models.coefficients import Coefficients
from reefwright.risk.daily import daily_sst
from reefwright.sources.stored import StoredTable
from reefwright.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    data_dir,
    frame,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
    parse_utc,
)

SERIES_SCHEMA = "reef_id string, day date, daily_sst double"


def make_series_df(spark, values_by_zone):
    start = date(2025, 1, 1)
    rows = [
        (zone, start + timedelta(days=i), sst)
        for zone, values in values_by_zone.items()
        for i, sst in enumerate(values)
    ]
    return frame(spark, SERIES_SCHEMA, rows)


@pytest.mark.parametrize(
    "query, learnt, lowest, highest, rest",
    [
        (queries.forecast_sst, "predicted_sst", -2, 40, sql.FORECAST_DAYS),
        (queries.predict_heat_onset, "probability", 0, 1, sql.ONSET_OUTCOMES),
        (queries.thermal_regimes, "regime", 0, 4, sql.THERMAL_TRAITS),
    ],
    ids=["forecast", "onset", "regimes"],
)
def test_predictions_cover_expected_rows_and_are_in_range(
    spark, awkward_dir, query, learnt, lowest, highest, rest
):
    for folder in (data_dir("sf0.001"), awkward_dir):
        result_df = query(spark, folder)
        assert_same_rows(result_df.drop(learnt), run_sql(rest, folder))
        assert all(
            lowest <= value <= highest
            for (value,) in collect_sorted_tuples(result_df, learnt)
        )


def test_forecast_beats_persistence_baseline(spark, tmp_path):
    folder = data_dir("sf0.01")
    forecast_df = queries.forecast_sst(spark, folder, str(tmp_path))
    pdf = forecast_df.toArrow().to_pandas()
    assert np.linalg.norm(pdf.predicted_sst - pdf.actual_sst) <= 0.92 * np.linalg.norm(
        pdf.previous_sst - pdf.actual_sst
    )

    features_df = forecasts.add_forecast_features(
        daily_sst(Tables(spark, folder)["reef_readings"])
    )
    prediction_col = forecasts.predict_next_day_sst(
        Coefficients.load(spark, str(tmp_path))
    ).alias("predicted_sst")
    rescored_df = features_df.select(
        "reef_id", date_add("day", 1).alias("day"), prediction_col
    )
    assert_same_rows(
        rescored_df.join(forecast_df, ["reef_id", "day"], "semi"),
        forecast_df.select(rescored_df.columns),
    )


def test_onset_probabilities_beat_base_rate(spark, tmp_path):
    folder = data_dir("sf0.01")
    predictions_df = queries.predict_heat_onset(spark, folder, str(tmp_path))
    pdf = predictions_df.toArrow().to_pandas()
    assert pdf.probability.between(0, 1).all()
    assert np.mean((pdf.probability - pdf.crossed) ** 2) <= 0.7 * np.var(pdf.crossed)
    assert set(Coefficients.load(spark, str(tmp_path)).weights) == set(
        forecasts.ONSET_FEATURES
    )


@pytest.mark.parametrize(
    "learn, held_out_days, prediction",
    [
        (forecasts.forecast_sst, 28, "predicted_sst"),
        (forecasts.predict_heat_onset, 35, "probability"),
    ],
)
def test_no_data_leakage_from_future_days(spark, learn, held_out_days, prediction):
    random_walks = np.round(
        28.5 + np.random.default_rng(0).normal(0, 0.2, (30, 90)).cumsum(axis=1), 2
    )

    def fit_with_perturbed_tail(n_days):
        perturbed = random_walks - 3 * (np.arange(90) >= 90 - n_days)
        return learn(
            make_series_df(
                spark,
                {str(zone): values.tolist() for zone, values in enumerate(perturbed)},
            )
        )

    model, predictions_df = fit_with_perturbed_tail(0)
    assert fit_with_perturbed_tail(held_out_days)[0].weights == pytest.approx(
        model.weights, rel=1e-6
    )
    before, after = (
        dict(
            collect_sorted_tuples(
                df.where(col("day") == date(2025, 1, 1) + timedelta(days=74)),
                "reef_id",
                prediction,
            )
        )
        for df in (predictions_df, fit_with_perturbed_tail(15)[1])
    )
    assert before and after == pytest.approx(before, rel=1e-6)


@pytest.mark.parametrize("n_days", [12, 60])
def test_short_or_constant_history_still_yields_predictions(spark, n_days):
    daily_df = make_series_df(spark, {"steady": [27.0] * n_days})
    assert set(
        collect_sorted_tuples(forecasts.forecast_sst(daily_df)[1], "predicted_sst")
    ) == {(27.0,)}
    [(probability,)] = set(
        collect_sorted_tuples(forecasts.predict_heat_onset(daily_df)[1], "probability")
    )
    assert 0 < probability <= 0.5


def test_regime_clusters_are_compact_and_match_saved_model(spark, tmp_path):
    folder = data_dir("sf0.01")
    zones_df = queries.thermal_regimes(spark, folder, str(tmp_path))
    pdf = zones_df.toArrow().to_pandas()
    features = pdf[["mean_sst", "sd_sst"]].to_numpy()
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    means = np.array([scaled[pdf.regime == regime].mean(axis=0) for regime in range(5)])
    assert ((scaled - means[pdf.regime]) ** 2).sum() <= 0.4 * (scaled**2).sum()
    assert (
        np.mean(
            np.linalg.norm(scaled[:, None] - means, axis=2).argmin(axis=1) == pdf.regime
        )
        >= 0.98
    )

    model = collect_dicts(
        StoredTable(spark, str(tmp_path), regimes.REGIME_MODEL_SCHEMA)
        .read()
        .orderBy("regime")
    )
    centroids = np.array([regime["centre"] for regime in model])
    assert (features - model[0]["offset"]) * model[0]["scale"] == pytest.approx(scaled)
    assert (
        np.linalg.norm(scaled[:, None] - centroids, axis=2).argmin(axis=1) == pdf.regime
    ).all()
    assert (np.diff(centroids[:, 0]) >= 0).all()


def test_clustering_handles_fewer_distinct_points_than_regimes(spark):
    daily_df = make_series_df(
        spark,
        {
            "cool": [25.1] * 14,
            "cool too": [25.1] * 20,
            "warm": [29.3] * 14,
            "brief": [27.0] * 13,
        },
    )
    assert collect_sorted_tuples(
        regimes.cluster_thermal_regimes(daily_df)[1], "reef_id", "regime"
    ) == [("cool", 0), ("cool too", 0), ("warm", 1)]
    assert collect_sorted_tuples(
        regimes.cluster_thermal_regimes(daily_df.where("reef_id = 'warm'"))[1],
        "reef_id",
        "regime",
    ) == [("warm", 0)]


def test_perfect_latitude_fit_has_zero_rmse(spark):
    samples = [(lat, round(28 - 0.1 * lat, 2)) for lat in (0.0, 3.3, 17.1, 29.9)] + [
        (-5.0, 26.0),
        (-6.0, 26.0),
    ]
    rows = [
        ("a", None, lat, 0.0, sst, 0.0, "NOAA_ERDDAP", parse_utc("2025-01-01T00:00"))
        for lat, sst in samples * 50
    ]
    fits_df = trends.fit_latitude_baseline(frame(spark, schemas.READINGS, rows))
    north, south = collect_sorted_tuples(
        fits_df, "hemisphere", "intercept", "slope", "rmse"
    )
    assert north == ("north", pytest.approx(28), pytest.approx(-0.1), 0)
    assert south == ("south", pytest.approx(26), 0, 0)
