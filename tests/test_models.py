"""Tests for the fitted models, validated against brute-force NumPy results or held-out days."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from fleetgauge.models import fatigue, forecast, overspeed_onset, peers, styles
from fleetgauge.plans.workspace import store
from fleetgauge.queries import definitions as sql
from fleetgauge.queries import modelling
from fleetgauge.schema import BEHAVIOURS
from fleetgauge.sources.tables import driving_records
from tests.building import make_records_df, report, rows, sorted_rows, values
from tests.comparing import run_sql


@pytest.fixture(params=["fleet_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_sql_to_pandas(statement: str, data_dir: str) -> pd.DataFrame:
    return run_sql(statement, data_dir).to_pandas()


def to_indexed_pandas(df, *keys: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(keys), verify_integrity=True)
        .sort_index()
    )


def compute_expected_profiles(
    data_dir: str, keys=("driver_id",), min_records: int = 50
) -> pd.DataFrame:
    records = run_sql_to_pandas(
        f"SELECT *, {sql.DAY} AS day FROM driving_records", data_dir
    )
    groups = records[list(BEHAVIOURS)].notna().groupby([records[key] for key in keys])
    rates = groups.mean()[groups.size() >= min_records]
    return ((rates - rates.mean()) / rates.std(ddof=0)).fillna(0)


def create_drivers_with_flags(spark, flag_counts: list[tuple[int, int]]):
    """Create 50 records per driver, with one driver for each (overspeed, fatigue) count pair."""
    reports = [
        report(
            driver_id=f"d{driver}",
            overspeed="1" if n < overspeed_count else None,
            fatigue="1" if n < fatigue_count else None,
        )
        for driver, (overspeed_count, fatigue_count) in enumerate(flag_counts)
        for n in range(50)
    ]
    return make_records_df(spark, reports)


def assert_peers_near_optimal(
    result: pd.DataFrame, profiles: pd.DataFrame, sample_size: int
) -> None:
    assert list(result.index) == list(product(profiles.index, range(1, 6)))
    points = profiles.to_numpy()
    peer_indices = profiles.index.get_indexer(result["peer_id"]).reshape(-1, 5)
    distances = result["distance"].to_numpy().reshape(-1, 5)
    assert all(len({driver, *row}) == 6 for driver, row in enumerate(peer_indices))
    np.testing.assert_allclose(
        distances, np.linalg.norm(points[peer_indices] - points[:, None], axis=2)
    )
    assert (np.diff(distances) >= 0).all()
    optimal = [
        np.sort(np.linalg.norm(points - point, axis=1))[1:6]
        for point in points[:sample_size]
    ]
    assert (distances[:sample_size] <= 1.2 * np.array(optimal) + 1e-12).mean() >= 0.97


def test_peers_are_near_optimal(spark, data_dir):
    result = to_indexed_pandas(
        modelling.similar_drivers(spark, data_dir), "driver_id", "place"
    )
    assert_peers_near_optimal(result, compute_expected_profiles(data_dir), 1000)


def test_peers_are_near_optimal_with_many_blocks_and_duplicate_profiles(spark):
    points = np.random.default_rng(0).standard_t(5, size=(30_000, len(BEHAVIOURS)))
    points[20_000:] = 0
    driver_ids = pd.Index([f"d{n:05d}" for n in range(len(points))], name="driver_id")
    profiles = pd.DataFrame(points, driver_ids, BEHAVIOURS)
    result = peers.nearest_peers(
        spark.createDataFrame(profiles.reset_index()), len(profiles), 5
    )
    assert_peers_near_optimal(
        to_indexed_pandas(result, "driver_id", "place"), profiles, 1000
    )


@pytest.mark.parametrize("drivers", [1, 3])
def test_peer_count_is_limited_by_driver_count(spark, drivers):
    result = peers.similar_drivers(create_drivers_with_flags(spark, [(1, 1)] * drivers))
    expected_per_driver = [(rank, 0) for rank in range(1, drivers)]
    assert sorted_rows(result, "place", "distance") == sorted(
        expected_per_driver * drivers
    )


def spread(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each point's Euclidean distance from its cluster centroid."""
    same_cluster = labels[:, None] == labels
    return np.linalg.norm(
        points - same_cluster @ points / same_cluster.sum(axis=1, keepdims=True), axis=1
    )


def test_style_clusters_are_near_best_kmeans_cost_and_deterministic(
    spark, large_fleet_dir
):
    result = to_indexed_pandas(
        modelling.driver_style_clusters(spark, large_fleet_dir), "driver_id"
    )
    profiles = compute_expected_profiles(large_fleet_dir)
    points = profiles.to_numpy()
    assert list(result.index) == list(profiles.index)
    assert set(result["style"]) == {0, 1, 2, 3}
    np.testing.assert_allclose(
        result["distance"], spread(points, result["style"].to_numpy())
    )

    costs = []
    for seed in range(40):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(30):
            labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append((spread(points, labels) ** 2).sum())
    assert (result["distance"] ** 2).sum() <= 1.05 * min(costs)

    repartitioned_result = styles.style_clusters(
        driving_records(spark, large_fleet_dir).repartition(5)
    )
    pd.testing.assert_frame_equal(
        to_indexed_pandas(repartitioned_result, "driver_id"), result
    )


def test_style_clustering_finds_small_outlier_cluster(spark, monkeypatch):
    labels = np.append(np.arange(49_990) % 3, [3] * 10)
    points = np.random.default_rng(0).normal(size=(50_000, len(BEHAVIOURS)))
    points[np.arange(50_000), labels] += np.array([8, 8, 8, 400])[labels]
    drivers = (
        pd.DataFrame(points, columns=BEHAVIOURS).rename_axis("driver_id").reset_index()
    )
    profiles = store(spark.createDataFrame(drivers), "profiles")
    reference_cost = sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in range(4)
    )
    assert (
        np.square(values(styles.with_style(profiles, 4), "distance")).sum()
        <= 1.01 * reference_cost
    )

    monkeypatch.setattr(styles, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        styles.with_style(profiles, 4)


def test_style_clusters_are_optimal_for_small_input(spark):
    counts = [(0, 0), (1, 9), (3, 2), (20, 4), (26, 0), (50, 50), (9, 30)]
    result = styles.style_clusters(create_drivers_with_flags(spark, counts))
    points = (counts - np.mean(counts, axis=0)) / np.std(counts, axis=0)
    assignments = product(range(4), repeat=len(counts) - 1)
    min_cost = min(
        (spread(points, np.array([0, *labels])) ** 2).sum() for labels in assignments
    )
    assert sum(
        distance**2 for distance in values(result, "distance")
    ) == pytest.approx(min_cost)


@pytest.mark.parametrize("distinct", [1, 2, 4])
def test_identical_profiles_share_a_cluster(spark, distinct):
    counts = [(n, 0) for n in range(distinct)] + [(0, 0)] * 20
    result = rows(
        styles.style_clusters(create_drivers_with_flags(spark, counts)),
        "style",
        "distance",
    )
    assert len({style for style, _ in result}) == distinct
    assert max(distance for _, distance in result) < 1e-9


def test_unusual_day_scores_match_squared_mahalanobis_distance(spark, data_dir):
    result = to_indexed_pandas(
        modelling.unusual_driver_days(spark, data_dir), "driver_id", "day"
    )
    profiles = compute_expected_profiles(data_dir, ("driver_id", "day"), 20)
    z = profiles.to_numpy()
    scores = (
        z @ np.linalg.inv(z.T @ z / len(z) + 0.01 * np.eye(len(BEHAVIOURS))) * z
    ).sum(axis=1)
    assert list(result.index) == list(profiles.index)
    np.testing.assert_allclose(result["score"], scores)
    assert list(result["unusual"]) == list(scores > 25)


def test_adjusted_speeds_are_close_to_the_exact_ridge_solution(spark, data_dir):
    readings = run_sql_to_pandas(
        f"""SELECT driver_id, cell_lat || '/' || cell_lon AS cell, speed FROM {sql.LOCATED_RECORDS}
        WHERE driver_id IS NOT NULL AND speed BETWEEN 1 AND 250""",
        data_dir,
    )
    pair_stats = (
        readings.groupby(["driver_id", "cell"])["speed"]
        .agg(["size", "sum"])
        .reset_index()
    )
    design = pd.get_dummies(pair_stats[["driver_id", "cell"]]).to_numpy(float)
    mean = readings["speed"].mean()
    normal_matrix = design.T * pair_stats["size"].to_numpy() @ design + 25 * np.eye(
        design.shape[1]
    )
    effects = np.linalg.solve(
        normal_matrix, design.T @ (pair_stats["sum"] - mean * pair_stats["size"])
    )

    result = to_indexed_pandas(
        modelling.location_adjusted_speed(spark, data_dir), "driver_id"
    )
    raw_stats = readings.groupby("driver_id")["speed"].agg(["size", "mean"])
    np.testing.assert_allclose(result[["readings", "raw_speed"]], raw_stats)
    np.testing.assert_allclose(
        result["adjusted_speed"], mean + effects[: len(raw_stats)], rtol=0.005
    )


def test_fatigue_odds_ratios_match_newtons_method(spark, data_dir):
    trip_start = "min(event_time) OVER (PARTITION BY driver_id, plate, trip)"
    examples = run_sql_to_pandas(
        f"""SELECT 1 AS intercept, {sql.seconds_between(trip_start, "event_time")} / 3600 AS trip_hours,
            hour(event_time) NOT BETWEEN 5 AND 21 AS night, speed / 100 AS speed_100,
            fatigue IS NOT NULL AS label
        FROM {sql.TRIPS} QUALIFY {sql.PLAUSIBLE_SPEED}""",
        data_dir,
    )
    labels = examples.pop("label").to_numpy()
    features = examples.to_numpy(float)
    penalty = np.diag([0, 1, 1, 1])
    weights = np.zeros(4)
    for _ in range(200):
        p = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (p * (1 - p)) @ features + penalty
        weights -= 0.3 * np.linalg.solve(
            hessian, features.T @ (p - labels) + penalty @ weights
        )

    result = to_indexed_pandas(
        modelling.fatigue_risk_factors(spark, data_dir), "factor"
    ).loc[examples.columns]
    np.testing.assert_allclose(result["odds_ratio"], np.exp(weights), rtol=0.002)
    assert set(zip(result["examples"], result["positives"])) == {
        (len(labels), labels.sum())
    }


def test_fatigue_model_returns_no_rows_for_single_class_input(spark):
    records = make_records_df(
        spark, [report(n, speed=50, fatigue="1") for n in range(5)]
    )
    assert fatigue.fatigue_risk_factors(records).count() == 0


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def log_loss(labels: pd.Series, probability) -> float:
    return -np.log(np.where(labels, probability, 1 - probability)).mean()


def load_onset_examples(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    cutoff = "(SELECT max(file_day) - 2 FROM driving_records)"
    examples = run_sql_to_pandas(
        f"""SELECT id, driver_id, lead(overspeed) OVER {sql.TRACK_WINDOW} IS NOT NULL AS label,
            event_time >= {cutoff} AS scored,
            lead(event_time) OVER {sql.TRACK_WINDOW} < {cutoff} AS training
        FROM {sql.TRACKS} QUALIFY overspeed IS NULL AND {sql.SECONDS_UNTIL_NEXT} <= 300 ORDER BY id""",
        data_dir,
    ).set_index("id")
    return examples[examples["training"]], examples[examples["scored"]]


def test_onset_model_scores_all_examples_at_or_after_cutoff(spark, data_dir):
    result = to_indexed_pandas(modelling.overspeed_onset_model(spark, data_dir), "id")
    pd.testing.assert_series_equal(
        result["label"], load_onset_examples(data_dir)[1]["label"]
    )
    assert result["probability"].between(0, 1, inclusive="neither").all()


def test_onset_model_beats_baselines_on_held_out_days(spark, fleet_dir):
    training, holdout = load_onset_examples(fleet_dir)
    probability = to_indexed_pandas(
        modelling.overspeed_onset_model(spark, fleet_dir), "id"
    )["probability"]
    labels = holdout["label"]
    base_rate = training["label"].mean()
    driver_rate = (
        holdout["driver_id"]
        .map(training.groupby("driver_id")["label"].mean())
        .fillna(base_rate)
    )
    assert log_loss(labels, probability) < 0.95 * log_loss(labels, base_rate)
    assert (
        area_under_curve(labels, probability)
        > area_under_curve(labels, driver_rate) + 0.03
    )


def test_onset_model_does_not_leak_future_data(spark, fleet_dir):
    records = driving_records(spark, fleet_dir)
    is_future = col("event_time") > lit("2024-01-16 08:20:00Z").cast("timestamp")
    overrides = {"speed": 3, "overspeed": "1"}
    masked_records = records.withColumns(
        {
            name: when(is_future, value).otherwise(col(name))
            for name, value in overrides.items()
        }
    )
    original, masked = (
        to_indexed_pandas(overspeed_onset.overspeed_onset(df), "id")
        for df in (records, masked_records)
    )
    assert 0 < len(masked) < len(original)
    np.testing.assert_allclose(
        masked["probability"], original["probability"][masked.index], rtol=1e-4
    )


def load_daily_means(data_dir: str) -> tuple[pd.DataFrame, pd.Series]:
    daily_stats = run_sql_to_pandas(
        f"""SELECT driver_id, (SELECT max(file_day) FROM driving_records) - {sql.DAY} AS age,
            avg(speed) AS speed, sum(speed)::DOUBLE AS total, count(*) AS readings
        FROM driving_records WHERE driver_id IS NOT NULL AND {sql.PLAUSIBLE_SPEED}
        GROUP BY ALL ORDER BY driver_id, age""",
        data_dir,
    ).set_index("driver_id")
    history = daily_stats[daily_stats["age"] > 0]
    actual = daily_stats["speed"][daily_stats["age"] == 0]
    return history, actual[actual.index.isin(history.index)]


def test_forecast_covers_drivers_with_history(spark, data_dir):
    history, actual = load_daily_means(data_dir)
    result = to_indexed_pandas(
        modelling.daily_speed_forecast(spark, data_dir), "driver_id"
    )
    pd.testing.assert_series_equal(result["actual_speed"], actual, check_names=False)
    assert list(result["history_days"]) == list(
        history.groupby("driver_id").size()[actual.index]
    )
    assert result["forecast_speed"].between(0, 250).all()


@pytest.mark.parametrize("tables", ["fleet_dir", "large_fleet_dir"])
def test_forecast_beats_baselines_without_target_leakage(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    history, actual = load_daily_means(input_dir)
    by_driver = history.groupby("driver_id")
    baselines = [
        by_driver["speed"].first(),
        by_driver["total"].sum() / by_driver["readings"].sum(),
        history["total"].sum() / history["readings"].sum(),
    ]
    records = driving_records(spark, input_dir)
    predictions = to_indexed_pandas(
        forecast.daily_speed_forecast(records), "driver_id"
    )["forecast_speed"]
    assert (predictions - actual).abs().mean() < min(
        (b - actual).abs().mean() for b in baselines
    )

    is_history = col("event_time") < lit("2024-01-17 00:00:00Z").cast("timestamp")
    masked_records = records.withColumn(
        "speed", when(is_history, col("speed")).otherwise(1)
    )
    masked_predictions = to_indexed_pandas(
        forecast.daily_speed_forecast(masked_records), "driver_id"
    )["forecast_speed"]
    np.testing.assert_allclose(masked_predictions[predictions.index], predictions)
