"""Tests for sketch-based estimates and sampling, validated against exact counts."""

import math

import pytest

from fleetgauge.operators import sketches
from fleetgauge.queries import definitions as sql
from fleetgauge.queries import estimates
from fleetgauge.queries.browsing import SEARCH_TERM_COUNTS_SQL
from fleetgauge.sources.tables import driving_records
from tests.building import rows, sorted_rows
from tests.comparing import run_sql


@pytest.fixture(params=["large_fleet_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        f"""WITH dated AS (SELECT driver_id, plate, {sql.DAY} AS seen FROM driving_records)
        SELECT day, count(*) FILTER (seen = day),
            count(DISTINCT driver_id) FILTER (seen = day),
            count(DISTINCT plate) FILTER (seen = day),
            count(DISTINCT driver_id), count(DISTINCT plate)
        FROM (SELECT DISTINCT seen AS day FROM dated) JOIN dated ON seen BETWEEN day - 6 AND day
        GROUP BY day ORDER BY day""",
        data_dir,
    )
    estimated = sorted_rows(estimates.approx_active_drivers(spark, data_dir))
    for actual, expected in zip(
        estimated, zip(*exact.to_pydict().values()), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.02)


def test_approx_active_counts_handle_large_fleet_with_null_plates(spark):
    records = spark.range(400_000).selectExpr(
        "string(id % 300000) AS driver_id",
        "string(NULL) AS plate",
        "timestamp_seconds(id div 200000 * 86400) AS event_time",
    )
    counts = sketches.estimate_active_counts(
        sketches.daily_activity_sketches(records)
    ).orderBy("day")
    assert rows(counts, "drivers", "week_drivers", "week_plates") == [
        pytest.approx((200_000, 200_000, 0), rel=0.02),
        pytest.approx((200_000, 300_000, 0), rel=0.02),
    ]


def test_search_estimates_are_within_sampling_error(spark, data_dir):
    exact = run_sql(f"{SEARCH_TERM_COUNTS_SQL} ORDER BY term", data_dir).to_pylist()
    estimated = sorted_rows(estimates.approx_search_counts(spark, data_dir))
    for (term, total, estimate), expected in zip(estimated, exact, strict=True):
        match_count = expected["records_filtered"]
        assert (term, total) == (expected["term"], expected["records_total"])
        assert 0 <= estimate <= total
        assert abs(estimate - match_count) <= (
            25 * math.sqrt(match_count) + 60 if term and match_count else 0
        )


def test_samples_are_independent_of_partitioning(spark, fleet_dir):
    records = driving_records(spark, fleet_dir)
    for sampler in (
        sketches.review_sample,
        lambda df: sketches.uniform_sample(df, 0.05),
    ):
        assert sorted_rows(sampler(records), "id") == sorted_rows(
            sampler(records.repartition(5)), "id"
        )


def test_review_sample_covers_all_strata_without_bias(spark, data_dir):
    strata = run_sql(
        f"""SELECT driver_id, behaviour, id, count(*) OVER stratum AS population,
            (row_number() OVER (stratum ORDER BY id) - 0.5) / population AS place
        FROM {sql.FLAGS} WHERE flag IS NOT NULL AND driver_id IS NOT NULL
        WINDOW stratum AS (PARTITION BY driver_id, behaviour)""",
        data_dir,
    ).to_pandas()
    sample = estimates.incident_review_sample(spark, data_dir).toArrow().to_pandas()
    joined = sample.merge(strata, validate="1:1").sort_values("id")
    keys = ["driver_id", "behaviour"]
    assert len(joined) == len(sample)
    assert joined.groupby(keys).size().equals(strata.groupby(keys).size().clip(upper=5))
    assert (joined["slot"] == joined.groupby(keys).cumcount() + 1).all()
    assert abs(joined["place"].mean() - 0.5) < 1 / math.sqrt(len(joined))
