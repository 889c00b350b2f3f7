"""Tests for scalable query plans. Lowered thresholds trigger large-data paths on small inputs."""

import math
import random
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id

from fleetgauge.models.adjusted_speed import location_adjusted_speed
from fleetgauge.operators import behaviour, speed, summary
from fleetgauge.plans import (
    components,
    density,
    ordering,
    proximity,
    sieve,
    skew,
    timeline,
    workspace,
)
from fleetgauge.queries.catalog import QUERIES, get_reference_sql
from fleetgauge.session import overridden
from fleetgauge.sources.tables import driving_records
from tests.building import (
    with_load_metadata,
    position,
    make_records_df,
    report,
    rows,
    sorted_rows,
    values,
    write_tables,
)
from tests.comparing import assert_same_table, run_sql

AQE_DISABLED_CONF = {"spark.sql.adaptive.enabled": "false"}
EIGHT_PARTITION_SHUFFLE_CONF = {
    **AQE_DISABLED_CONF,
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "8",
}


def assert_matches_sql(spark, name: str, data_dir: str) -> None:
    assert_same_table(
        QUERIES[name](spark, data_dir), run_sql(get_reference_sql(name), data_dir)
    )


def count_rows_per_partition(df) -> list[int]:
    return values(df.groupBy(spark_partition_id()).count(), "count")


def get_physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("buckets", [2, 64, 8192])
def test_row_numbers_are_correct_for_any_bucket_count(spark, monkeypatch, buckets):
    monkeypatch.setattr(ordering, "MIN_BUCKETS", buckets)
    df = spark.range(5000, numPartitions=7).selectExpr(
        "id", "nullif(id * 79 % 13, 0) AS value"
    )
    numbered = ordering.with_position(df, ["value", "id"], 5000)
    expected = [
        (n, id_) for n, (_, id_) in enumerate(sorted_rows(df, "value", "id"), 1)
    ]
    assert sorted_rows(numbered, "position", "id") == expected


def test_row_numbers_are_correct_when_sampled_strings_are_truncated(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SAMPLE_CHARACTERS", 2**12)
    df = spark.range(3000).selectExpr("id", "string(id * 7919 % 10007) AS text")
    numbered = ordering.with_position(df, ["text", "id"], 3000, [(1200, 1300)])
    expected = [id_ for _, id_ in sorted_rows(df, "text", "id")[1199:1300]]
    assert values(numbered.orderBy("position"), "id") == expected


def test_row_numbering_distributes_hot_key_across_partitions(spark):
    df = spark.range(30_000).withColumn("value", lit("same"))
    with overridden(spark, AQE_DISABLED_CONF):
        numbered = ordering.with_position(df, ["value", "id"], 30_000)
        by_partition = numbered.groupBy(spark_partition_id())
        partition_stats = by_partition.agg(count("*").alias("n"), F.max("position"))
        assert max(row.n for row in partition_stats.collect()) < 18_000


def test_join_group_facts_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 500)
    df = spark.range(30_000).selectExpr("id", "if(id < 29000, 0, id) AS key")
    with overridden(spark, AQE_DISABLED_CONF):
        joined = skew.join_group_facts(
            df, df.groupBy("key").count(), ["key"], "count", "id"
        )
        partition_sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 18_000


@pytest.mark.parametrize(
    "name",
    [
        "driver_risk_ranking",
        "local_speed_outliers",
        "oil_leak_streaks",
        "plate_overlaps",
    ],
)
def test_salting_does_not_change_results(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 0.5)
    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", 4)
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "behaviour_episodes",
        "behaviour_sequences",
        "braking_context",
        "harsh_speed_changes",
        "minute_speed_series",
        "position_jumps",
        "trips",
        "vehicle_assignments",
        "vehicle_stops",
    ],
)
def test_time_block_size_does_not_change_results(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(timeline, "BLOCK_SECONDS", 150)
    assert_matches_sql(spark, name, awkward_dir)


def test_duplicate_bursts_are_deduplicated_before_shuffle(
    spark, awkward_dir, monkeypatch, capsys
):
    assert "WindowGroupLimit" not in get_physical_plan(
        QUERIES["trips"](spark, awkward_dir), capsys
    )
    monkeypatch.setattr(timeline, "FLOODED_BLOCK_ROWS", 50)
    monkeypatch.setattr(timeline, "FLOOD_CHECK_SHARE", 0.5)
    assert ", Partial\n" in get_physical_plan(
        QUERIES["trips"](spark, awkward_dir), capsys
    )
    assert_matches_sql(spark, "trips", awkward_dir)


@pytest.mark.parametrize("expected", ["true", "false"])
def test_trips_query_scans_once_when_duplicate_burst_config_is_set(
    spark, awkward_dir, capsys, expected
):
    session = spark.newSession()
    status_tracker = spark.sparkContext.statusTracker()
    session.conf.set(timeline.EXPECT_FLOODS, expected)
    spark.sparkContext.setJobGroup(f"planning-{expected}", "")
    plan = get_physical_plan(QUERIES["trips"](session, awkward_dir), capsys)
    assert not status_tracker.getJobIdsForGroup(f"planning-{expected}")
    assert plan.count(") Scan parquet") == 1
    assert ("WindowGroupLimit" in plan) == (expected == "true")


def test_connected_components_distributes_hub_edges_across_partitions(
    spark, monkeypatch
):
    partition_sizes_per_join = []

    def salted_join_spy(*args):
        joined = skew.salted_join(*args)
        partition_sizes_per_join.append(count_rows_per_partition(joined))
        return joined

    monkeypatch.setattr(components, "salted_join", salted_join_spy)
    star_edges = spark.range(1, 100_001).selectExpr(
        "id * (id % 2) AS a", "id * (1 - id % 2) AS b"
    )
    with overridden(spark, EIGHT_PARTITION_SHUFFLE_CONF):
        component_sizes = (
            components.connected_components(star_edges).groupBy("component").count()
        )
        assert values(component_sizes, "count") == [100_001]
    assert len(partition_sizes_per_join) >= 3
    assert all(max(sizes) < 1.6 * sum(sizes) / 8 for sizes in partition_sizes_per_join)


def test_salted_joiner_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 100)
    df = spark.range(10_000).selectExpr("id", "if(id < 9000, 0, id % 50) AS key")
    with overridden(spark, EIGHT_PARTITION_SHUFFLE_CONF):
        partition_sizes = count_rows_per_partition(
            skew.make_salted_joiner(df, ["key"], "id")(spark.range(50).toDF("key"))
        )
    assert sum(partition_sizes) == 10_000
    assert max(partition_sizes) < 2500


def test_grid_join_splits_hot_keys_on_either_side(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 20)
    sizes = {
        "both": (200, 200),
        "left": (300, 2),
        "right": (3, 300),
        "cold": (2, 2),
        None: (50, 1),
    }
    left, right = (
        spark.createDataFrame(
            [(key, n) for key, counts in sizes.items() for n in range(counts[side])],
            ["key", name],
        )
        for side, name in enumerate("ab")
    )
    with overridden(spark, EIGHT_PARTITION_SHUFFLE_CONF):
        joined = skew.grid_join(left, right, ["key"], "a", "b")
        assert sorted_rows(joined) == sorted_rows(left.join(right, "key"))
        assert max(count_rows_per_partition(joined)) < 200 * 200 / 4


def test_radius_join_distributes_identical_points_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 20)
    vehicles = spark.range(600).selectExpr(
        "id AS vehicle", "22.3d AS lat", "114.1d AS lon"
    )
    probes = vehicles.limit(1).select(proximity.point().alias("here"))
    targets = vehicles.select("vehicle", proximity.point().alias("there"))
    with overridden(spark, EIGHT_PARTITION_SHUFFLE_CONF):
        partition_sizes = count_rows_per_partition(
            proximity.join_within_radius(probes, targets, 200, split_crowds=True)
        )
    assert sum(partition_sizes) == 600 and max(partition_sizes) < 600 / 3


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(100_000)
    keys = spark.range(0, 100_000, 100)
    matched_ids = set(values(sieve.apply_bloom_filter(df, keys, ["id"], 1000), "id"))
    assert matched_ids >= set(range(0, 100_000, 100))
    assert len(matched_ids) < 8000
    assert sieve.apply_bloom_filter(df, keys.limit(0), ["id"], 0).isEmpty()
    monkeypatch.setattr(sieve, "MAX_WORDS", 100)
    assert sieve.apply_bloom_filter(df, keys, ["id"], 1000) is df


def test_disabling_bloom_filter_does_not_change_encounters(
    spark, fleet_dir, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 0)
    assert_matches_sql(spark, "close_encounters", fleet_dir)


def test_salting_hot_driver_and_cell_keys_does_not_change_adjusted_speed(
    spark, monkeypatch
):
    hot_driver_reports = [
        report(speed=30 + 5 * n, **position(2000 * n)) for n in range(12)
    ]
    hot_cell_reports = [
        report(driver_id=f"d{n}", speed=20 + n, **position(0)) for n in range(12)
    ]
    records = make_records_df(spark, hot_driver_reports + hot_cell_reports)
    unsalted = dict(
        rows(location_adjusted_speed(records), "driver_id", "adjusted_speed")
    )
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 3)
    salted = dict(rows(location_adjusted_speed(records), "driver_id", "adjusted_speed"))
    assert salted == pytest.approx(unsalted)


@pytest.mark.parametrize("name", ["harsh_speed_changes", "minute_speed_series"])
def test_track_window_queries_shuffle_and_sort_once(spark, fleet_dir, capsys, name):
    plan = get_physical_plan(QUERIES[name](spark, fleet_dir), capsys)
    assert (plan.count(") Exchange"), plan.count(") Sort")) == (1, 1)


@pytest.mark.parametrize("remainder", [0, 10**6])
def test_connected_components_handles_chains_stars_and_self_loops(
    spark, monkeypatch, remainder
):
    monkeypatch.setattr(components, "REMAINDER_EDGES", remainder)
    chain = [(n, n + 1) for n in range(300)]
    star = [(n, 1000) for n in range(1001, 1200)]
    edges = spark.createDataFrame(
        [*chain, *star, *star, (2000, 2000)], "a bigint, b bigint"
    )
    by_component = components.connected_components(edges).groupBy("component")
    component_stats = by_component.agg(
        F.min("vertex"), F.max("vertex"), count("*")
    ).drop("component")
    assert sorted_rows(component_stats) == [
        (0, 300, 301),
        (1000, 1199, 200),
        (2000, 2000, 1),
    ]


@pytest.fixture(scope="module")
def black_spots_dir(tmp_path_factory):
    """Write dense circular clusters of reports, about 100 m apart edge to edge, plus noise."""
    rng = random.Random(3)

    def make_random_report(north: float, east: float, radius: float) -> dict:
        offset = radius * rng.random() ** 0.5 * 1j ** (4 * rng.random())
        site_fields = {"site_name": f"site {rng.randrange(50)}"}
        fields = rng.choice([{"rapid_slowdown": "1"}, site_fields])
        return report(**fields, **position(north + offset.real, east + offset.imag))

    centres = [(0, 0), (0, 157), (0, 318), (112, 428), (224, 540), (900, 0)]
    cluster_reports = [
        make_random_report(*centre, 30) for centre in centres for _ in range(250)
    ]
    noise_reports = [make_random_report(0, 300, 1500) for _ in range(200)]
    reports = cluster_reports + noise_reports + cluster_reports[:1] * 200
    return write_tables(
        tmp_path_factory.mktemp("spots"), driving_records=with_load_metadata(reports)
    )


@pytest.mark.parametrize("name", ["danger_zones", "incident_nearest_site"])
def test_subdividing_dense_regions_does_not_change_results(
    spark, black_spots_dir, monkeypatch, name
):
    monkeypatch.setattr(proximity, "POINTS_PER_BOX", 8)
    monkeypatch.setattr(proximity, "FEW_COMPARISONS", 0)
    monkeypatch.setattr(density, "SPOTS_PER_CLUMP", 5)
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 50)
    assert_matches_sql(spark, name, black_spots_dir)


def test_cubes_are_connected_iff_a_point_pair_is_within_radius(spark):
    coordinates = spark.range(1200).selectExpr(
        "rand(1) / 400 AS lat", "rand(2) / 400 - 180 AS lon"
    )
    points = workspace.store(
        coordinates.select(proximity.point().alias("there")), "points"
    )
    cube_points = rows(
        points.select(proximity.cube("there", 50.0).alias("cube"), "there.*")
    )
    expected = {
        (a, b)
        for a, *p in cube_points
        for b, *q in cube_points
        if a < b and math.dist(p, q) <= 100
    }
    assert set(rows(proximity.find_connected_cubes(points, 50.0, 100.0))) == expected


def test_summary_prunes_columns_and_shuffles_once(spark, fleet_dir, capsys):
    plan = get_physical_plan(QUERIES["driver_avg_speed"](spark, fleet_dir), capsys)
    assert "ReadSchema: struct<driver_id:string,speed:int>" in plan
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize("name", ["daily_top_speeders", "incident_review_sample"])
def test_group_limits_apply_before_shuffle(spark, fleet_dir, capsys, name):
    assert ", Partial\n" in get_physical_plan(QUERIES[name](spark, fleet_dir), capsys)


def test_shallow_page_avoids_shuffle(spark, fleet_dir, capsys):
    plan = get_physical_plan(QUERIES["page_offset"](spark, fleet_dir), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "analysis"),
    [
        ("driver_risk_ranking", summary.risk_ranking),
        ("daily_speed_sorted", speed.numbered_daily_speed),
        ("behaviour_sequences", behaviour.frequent_sequences),
    ],
)
def test_task_retries_do_not_change_results(spark, awkward_dir, name, analysis):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    records = driving_records(spark, awkward_dir).repartition(2, "id")
    result = analysis(records.mapInArrow(fail_first_attempt, records.schema))
    assert_same_table(result, run_sql(get_reference_sql(name), awkward_dir))


def test_aqe_splits_skewed_cube_partition(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    dense_points = spark.range(20_000).selectExpr("10 + id / 1e9 AS lat", "10d AS lon")
    probe = dense_points.filter("lat = 10").select(proximity.point().alias("here"))
    with overridden(spark, skew_join_conf):
        pairs = proximity.join_within_radius(
            probe, dense_points.select(proximity.point().alias("there")), 100
        )
        assert pairs.toArrow().num_rows == 20_000
        assert "skew=true" in get_physical_plan(pairs, capsys)


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    stored = workspace.store(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file for file in stored.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
