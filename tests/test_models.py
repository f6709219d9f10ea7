"""Test model fits against NumPy, predictions on held-out trips, and the absence of target leakage."""

from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake.models import duration, fares, forecast, suspects, tips, zone_types
from farelake.operators.outliers import NOT_FINITE
from farelake.sources.folder import SourceFolder
from farelake.sources.schemas import DROPOFF, PICKUP
from tests import brute_force
from tests.builders import INFINITY, NAN, create_raw_df, trip, write_sources
from tests.compare import assert_same_rows, select

PLAUSIBLE_TRIP_FILTER = (
    "trip_distance > 0 AND trip_distance <= 100 AND duration BETWEEN 60 AND 10800"
)


def as_pandas(df):
    return df.toArrow().to_pandas()


def test_robust_fare_trend_minimizes_huber_loss(spark, source_dir):
    boroughs = select(
        source_dir,
        """SELECT pickup_borough, list((trip_distance, total_amount)) FROM clean_trips
           WHERE isfinite(total_amount) AND trip_distance > 0 AND trip_distance <= 100
           GROUP BY ALL HAVING count(*) >= 100 AND count(DISTINCT trip_distance) > 1""",
    )
    fits = {
        row.pickup_borough: row
        for row in fares.robust_fare_trend(spark, source_dir).collect()
    }
    assert {name: row.trips for name, row in fits.items()} == {
        name: len(points) for name, points in boroughs
    }
    for name, points in boroughs:
        gradient = brute_force.huber_gradient(
            *np.transpose(points), fits[name][2:], delta=5
        )
        assert gradient == pytest.approx([0, 0], abs=1e-7)


@pytest.mark.parametrize("source_dir", ["sample_dir", "odd_dir"], indirect=True)
def test_fare_regression_matches_numpy(spark, source_dir):
    rows = select(
        source_dir,
        f"""SELECT 1, trip_distance, duration / 60, temperature, precipitation, total_amount
            FROM billed_trips JOIN city_weather USING (hour)
            WHERE {PLAUSIBLE_TRIP_FILTER} AND isfinite(total_amount + temperature + precipitation)""",
    )
    features = np.array(rows)[:, :-1]
    totals = np.array(rows)[:, -1]
    coefficients, [squared_error], *_ = np.linalg.lstsq(features, totals, rcond=None)
    r2 = 1 - squared_error / len(rows) / totals.var()
    sources = SourceFolder(spark, source_dir)
    actual_df = fares.fit_fare_coefficients(
        sources.trips(), sources.city_weather().dropna()
    )
    terms = ("intercept", *fares.FARE_FEATURES)
    assert_same_rows(
        actual_df,
        [(term, value, len(rows), r2) for term, value in zip(terms, coefficients)],
    )


def test_fare_regression_returns_five_null_coefficients_for_empty_input(
    spark, empty_dir
):
    assert_same_rows(
        fares.fare_regression(spark, empty_dir).drop("term"), [(None, 0, None)] * 5
    )


def test_duration_model_beats_linear_distance_baseline(spark, sample_dir):
    trips_sql = f"FROM all_trips WHERE {PLAUSIBLE_TRIP_FILTER} AND day"
    train_rows = select(
        sample_dir, f"SELECT trip_distance, duration / 60 {trips_sql} < '2024-03-01'"
    )
    baseline = np.polyfit(*np.transpose(train_rows), 1)
    scored = as_pandas(duration.trip_duration_model(spark, sample_dir))
    assert [(len(scored),)] == select(
        sample_dir, f"SELECT count(*) {trips_sql} >= '2024-03-01'"
    )
    baseline_mae = (
        (np.polyval(baseline, scored.trip_distance) - scored.actual_minutes)
        .abs()
        .mean()
    )
    assert (
        scored.predicted_minutes - scored.actual_minutes
    ).abs().mean() < 0.75 * baseline_mae


def test_saved_duration_model_scores_edge_cases_without_dropoff_or_amount_columns(
    spark, warehouse, odd_dir
):
    sources = SourceFolder(spark, odd_dir)
    weather_df = sources.city_weather()
    model = duration.train(warehouse, sources.trips(), weather_df)
    rows = [
        trip(pulocationid=None),
        trip("2040-01-01", pulocationid=987, trip_distance=1e-9),
        trip(trip_distance=100),
    ]
    input_df = create_raw_df(spark, "taxi_trips", rows).select(
        PICKUP, "pulocationid", "trip_distance"
    )
    predictions_df = duration.predict(
        duration.DURATION_MODEL.load(warehouse), input_df, weather_df
    )
    assert predictions_df.where("predicted_minutes BETWEEN 1 AND 180").count() == len(
        rows
    )
    assert_same_rows(predictions_df, duration.predict(model, input_df, weather_df))


def test_tip_model_beats_base_rate(spark, sample_dir):
    card_trips_sql = (
        "FROM billed_trips WHERE payment_type = 1 AND tip_amount IS NOT NULL AND day"
    )
    [(base_rate,)] = select(
        sample_dir,
        f"SELECT avg((tip_amount > 0)::INTEGER) {card_trips_sql} < '2024-03-01'",
    )
    scored = as_pandas(tips.tip_likelihood_model(spark, sample_dir))
    assert [(len(scored),)] == select(
        sample_dir, f"SELECT count(*) {card_trips_sql} >= '2024-03-01'"
    )
    assert (
        np.square(scored.tip_probability - scored.tipped).mean()
        < 0.85 * np.square(base_rate - scored.tipped).mean()
    )


def test_saved_tip_model_scores_edge_cases_without_amount_columns(
    spark, warehouse, odd_dir
):
    tips.train(warehouse, SourceFolder(spark, odd_dir).trips())
    rows = [
        trip(vendorid=None, pulocationid=12345, trip_distance=miles)
        for miles in (None, NAN, -INFINITY, 1e300)
    ]
    input_df = create_raw_df(spark, "taxi_trips", rows).select(
        "vendorid", PICKUP, "pulocationid", "trip_distance"
    )
    predictions_df = tips.predict(tips.TIP_MODEL.load(warehouse), input_df)
    assert predictions_df.where("tip_probability BETWEEN 0 AND 1").count() == len(rows)


@pytest.mark.parametrize(
    "history", [[], [trip(tip_amount=1.0)] * 5], ids=["no history", "identical trips"]
)
def test_models_score_with_empty_or_constant_training_data(spark, tmp_path, history):
    source_dir = write_sources(
        tmp_path, taxi_trips=[*history, trip("2024-03-01 00:00")]
    )
    assert (
        5
        < duration.trip_duration_model(spark, source_dir).first().predicted_minutes
        < 20
    )
    assert (
        0.499
        < tips.tip_likelihood_model(spark, source_dir).first().tip_probability
        <= 1
    )


def assert_beats_seasonal_naive(forecast_df):
    hourly = as_pandas(forecast_df)
    mse = np.square(
        hourly[["forecast_trips", "last_week_trips"]].sub(
            hourly.actual_trips, axis="index"
        )
    ).mean()
    assert mse.forecast_trips < 0.65 * mse.last_week_trips
    assert hourly.forecast_trips.sum() == pytest.approx(
        hourly.actual_trips.sum(), rel=0.1
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    assert_beats_seasonal_naive(forecast.zone_demand_forecast(spark, sample_dir))


def test_forecast_is_robust_to_single_demand_spike(spark, sample_dir):
    sources = SourceFolder(spark, sample_dir)
    trips_df = sources.trips().union(
        create_raw_df(spark, "taxi_trips", [trip("2024-02-06 18:00")] * 20_000)
    )
    assert_beats_seasonal_naive(
        forecast.forecast_week(trips_df, sources.city_weather(), forecast.HISTORY)
    )


def test_forecast_week_trips_do_not_leak_into_forecast(spark, odd_dir):
    sources = SourceFolder(spark, odd_dir)
    future_df = create_raw_df(
        spark,
        "taxi_trips",
        [trip("2024-03-25 00:00", pulocationid=zone) for zone in (1, 777)] * 50,
    )
    forecasts = [
        forecast.forecast_week(trips_df, sources.city_weather(), forecast.HISTORY).drop(
            "actual_trips"
        )
        for trips_df in (
            sources.trips().union(future_df),
            sources.trips().where(forecast.HISTORY.contains(PICKUP)),
        )
    ]
    assert_same_rows(*forecasts)


def test_forecast_covers_every_hour_of_every_known_zone(spark, source_dir):
    expected = select(
        source_dir,
        """SELECT *, lag(total_trips, 168) OVER (PARTITION BY pulocationid ORDER BY hour), true FROM zone_demand
           QUALIFY hour >= '2024-03-25'
               AND sum(total_trips) FILTER (hour < '2024-03-25') OVER (PARTITION BY pulocationid) > 0""",
    )
    forecast_df = forecast.zone_demand_forecast(spark, source_dir)
    assert_same_rows(
        forecast_df.withColumn(
            "forecast_trips", F.col("forecast_trips").between(0, 1000)
        ),
        expected,
    )


def test_every_zone_is_assigned_to_nearest_centroid(spark, source_dir):
    zones = select(
        source_dir,
        """SELECT pulocationid, list(hour(hour)) FROM billed_trips WHERE hour IS NOT NULL AND pulocationid IS NOT NULL
           GROUP BY ALL HAVING count(*) >= 20 ORDER BY 1""",
    )
    rows = sorted(zone_types.zone_profile_clusters(spark, source_dir).collect())
    assert [row[:2] for row in rows] == [(zone, len(hours)) for zone, hours in zones]
    labels = [row.cluster for row in rows]
    assert list(dict.fromkeys(labels)) == list(range(min(4, len(zones))))
    if zones:
        profiles = np.array(
            [np.bincount(hours, minlength=24) / len(hours) for _, hours in zones]
        )
        distances = brute_force.distances_to_means(profiles, labels)
        assert labels == distances.argmin(axis=1).tolist()
        assert [row.squared_distance for row in rows] == pytest.approx(
            distances.min(axis=1)
        )


def make_anomalous_trips(row):
    """Return overrides that each inject one anomaly into a valid trip, keyed by the signal that should detect it."""
    fare = row["fare_amount"]
    total = row["total_amount"]
    return {
        "distance_for_zones": {"dolocationid": row["pulocationid"]},
        "duration_for_distance": {
            DROPOFF: row[PICKUP] + (row[DROPOFF] - row[PICKUP]) / 20
        },
        "fare_for_ride": {"fare_amount": 4 * fare, "total_amount": total + 3 * fare},
        "total_for_fare": {
            "tolls_amount": row["tolls_amount"] + 3 * fare,
            "total_amount": total + 3 * fare,
        },
        "total_for_charges": {"total_amount": total + 5},
    }


def test_flags_injected_anomalies_that_pass_rule_based_checks(spark, sample_dir):
    sources = SourceFolder(spark, sample_dir)
    filters = [
        ("trip_distance", ">", 8),
        ("trip_distance", "<", 12),
        ("ratecodeid", "=", 1),
        ("total_amount", ">", 0),
    ]
    metered_trips = (
        pq.read_table(sources.path("taxi_trips"), filters=filters)
        .drop_null()
        .to_pylist()
    )
    sample = Random(1).sample(metered_trips, 40)
    anomalies = [
        {**row, **overrides, "file_month": signal}
        for row in sample
        for signal, overrides in make_anomalous_trips(row).items()
    ]
    trips_df = sources.trips().union(create_raw_df(spark, "taxi_trips", anomalies))
    scored = as_pandas(suspects.score_trips(trips_df, sources.read("taxi_zones")))
    for signal in suspects.SIGNALS:
        assert (
            scored[scored.file_month == signal.name].suspicion == signal.name
        ).mean() >= 0.8, signal.name
    assert (
        scored[scored.file_month.str.startswith("20")].suspicion.notna().mean() < 0.04
    )


def test_small_peer_group_falls_back_to_broader_group(spark):
    normal_trips = [trip(ratecodeid=1, fare_amount=10.0 + i / 10) for i in range(30)]
    trips_df = create_raw_df(
        spark, "taxi_trips", [*normal_trips, trip(ratecodeid=6, fare_amount=400.0)]
    )
    scored_df = suspects.score_trips(trips_df, create_raw_df(spark, "taxi_zones", []))
    assert (
        scored_df.where("fare_amount = 400").first().fare_for_ride
        > suspects.ANOMALY_THRESHOLD
    )


def test_every_trip_gets_a_finite_score(spark, source_dir):
    max_score = 2 * NOT_FINITE / min(signal.min_spread for signal in suspects.SIGNALS)
    scored_df = suspects.suspect_trip_scores(spark, source_dir).where(
        F.col("score").between(0, max_score)
    )
    assert [(scored_df.count(),)] == select(
        source_dir, "SELECT count(*) FROM taxi_trips"
    )
