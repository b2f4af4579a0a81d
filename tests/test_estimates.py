"""Check that approximate queries stay within their documented error bounds relative to exact SQL results."""

from math import ceil, floor

import pytest

from platebook.queries import estimates
from platebook.queries.sql_parts import SIGHTINGS, folded
from platebook.reports.estimates import (
    SKETCH_BITS,
    daily_plate_sketches,
    estimate_distinct_plates,
)
from tests.support import connect_duckdb, collect_sorted_rows

SKETCH_HEADER_BYTES = 40


@pytest.fixture(params=["odd rows", "sample tables"])
def data_dir(request, odd_snapshot, data_root):
    return odd_snapshot if request.param == "odd rows" else str(data_root / "sf0.1")


def test_distinct_plates(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT grain, period, location_key, count(*), count(DISTINCT plate_key)
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS grain,
                   unnest([strftime(captured_at, '%Y%m%d'), strftime(captured_at, '%Y-%m'), 'all']) AS period
            FROM fct_logs WHERE is_active AND -100 NOT IN (date_key, plate_key)
        ) GROUP BY grain, period, ROLLUP (location_key)
    """)
    estimated = collect_sorted_rows(estimates.approx_distinct_plates(spark, data_dir))
    for (*group, approx_count), (*exact_group, exact_count) in zip(
        estimated, collect_sorted_rows(exact.to_arrow_table()), strict=True
    ):
        assert group == exact_group
        assert abs(approx_count - exact_count) <= max(0.05 * exact_count, 2)


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    facts = spark.range(600_000).selectExpr(
        "CAST(make_date(2024, 8, 1 + id DIV 200000) AS TIMESTAMP_NTZ) AS captured_at",
        "id % 450000 AS plate_key",
        "1 AS date_key",
        "1 AS location_key",
        "true AS is_active",
    )
    sketches = daily_plate_sketches(facts)
    assert (
        max(len(sketch) for (sketch,) in collect_sorted_rows(sketches, "sketch"))
        <= 2**SKETCH_BITS + SKETCH_HEADER_BYTES
    )
    assert estimate_distinct_plates(sketches).filter(
        "grain = 'all'"
    ).first().plates == pytest.approx(450_000, rel=0.03)


def test_heavy_hitter_plates(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT {folded("plate")}, count(*) FROM raw_logs WHERE plate IS NOT NULL GROUP BY 1
        QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
    """)
    assert collect_sorted_rows(
        estimates.approx_heavy_plates(spark, data_dir)
    ) == sorted(exact.fetchall())


def test_return_time_quantiles(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        WITH {SIGHTINGS}, gaps AS (
            SELECT location_key, epoch(captured_at - lag(captured_at) OVER visits)::BIGINT AS gap
            FROM sightings WINDOW visits AS (PARTITION BY plate_key, location_key ORDER BY captured_at)
        )
        SELECT location_key, list(gap ORDER BY gap) FROM gaps WHERE gap > 60 GROUP BY 1 ORDER BY 1
    """)
    estimated = collect_sorted_rows(
        estimates.approx_return_time_quantiles(spark, data_dir)
    )
    for (location, count, *quantiles), (exact_location, gaps) in zip(
        estimated, exact.fetchall(), strict=True
    ):
        assert (location, count) == (exact_location, len(gaps))
        for probability, seconds in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                seconds
                in gaps[
                    max(floor((probability - 0.01) * count) - 1, 0) : ceil(
                        (probability + 0.01) * count
                    )
                ]
            )


def test_similar_plates(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        WITH {SIGHTINGS}, footprints AS (
            SELECT plate_key, location_key, date_trunc('hour', captured_at) AS hour,
                   count(*) OVER (PARTITION BY plate_key) AS size
            FROM sightings GROUP BY 1, 2, 3 QUALIFY size >= 5
        )
        SELECT a.plate_key AS plate_a, b.plate_key AS plate_b, count(*) AS shared,
               shared / (a.size + b.size - shared) AS jaccard
        FROM footprints a JOIN footprints b USING (location_key, hour) WHERE a.plate_key < b.plate_key
        GROUP BY 1, 2, a.size, b.size HAVING jaccard >= 0.5
    """)
    exact_pairs = set(collect_sorted_rows(exact.to_arrow_table()))
    approx_pairs = collect_sorted_rows(estimates.approx_similar_plates(spark, data_dir))
    assert set(approx_pairs) <= exact_pairs
    assert (
        len(exact_pairs)
        >= len(approx_pairs)
        >= len(exact_pairs) - ceil(len(exact_pairs) / 10)
    )
