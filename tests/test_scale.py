"""Test the correctness of code paths for large or skewed data, and guard against query plan regressions."""

import random
import re
from collections import defaultdict
from datetime import date
from functools import partial
from itertools import combinations

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, stack

from platebook.functions.clock import DAY
from platebook.operators.days import DateWindow
from platebook.operators.facts import active_in_range
from platebook.plans.load import extend_dimensions
from platebook.plans.sketches import build_sketches
from platebook.queries import audits, journeys, load, runs, summaries, traffic, vehicles
from platebook.queries.snapshot import read_sightings
from platebook.reports import runs as run_reports
from platebook.reports.companions import find_co_travelling_plates
from platebook.reports.journeys import moves
from platebook.schemas import FACTS, PLATES, RAW_LOGS
from platebook.session import preferring
from platebook.streaming.load import stream_sightings
from platebook.streaming.replay import replay
from tests.support import (
    SIGHTING_COLUMNS,
    assert_matches_sql,
    at,
    make_df,
    get_executed_plan,
    collect_sorted_rows,
    append_rows,
)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(summaries.daily_counts, summaries.DAILY_COUNTS_SQL, id="labels"),
        pytest.param(
            load.incremental_star_load, load.INCREMENTAL_STAR_LOAD_SQL, id="load"
        ),
        pytest.param(
            journeys.implausible_moves, journeys.IMPLAUSIBLE_MOVES_SQL, id="moves"
        ),
    ],
)
def test_results_match_sql_with_broadcast_disabled(spark, odd_snapshot, query, sql):
    result_df = query(spark, odd_snapshot)
    assert "Broadcast" not in get_executed_plan(result_df)
    assert_matches_sql(result_df, sql, odd_snapshot)


@pytest.mark.parametrize("crowd", [0, 4])
def test_skew_handling_preserves_co_travelling_pairs(spark, odd_snapshot, crowd):
    pairs_df = find_co_travelling_plates(
        read_sightings(spark, odd_snapshot), crowd=crowd
    )
    assert not pairs_df.isEmpty()
    assert_matches_sql(pairs_df, journeys.CO_TRAVELLING_PLATES_SQL, odd_snapshot)


def test_timestamp_skew_at_one_camera_avoids_join_explosion(spark):
    """100,000 plates share one timestamp, giving five billion potential pairs. Only two also co-occur elsewhere."""
    plates_df = spark.range(100_000).select(
        col("id").alias("plate_key"), lit(0).alias("log_id")
    )
    offset = greatest("plate_key", lit(1)) * 100
    visits = stack(
        lit(3), lit(1), offset * 0, lit(2), offset + 10**8, lit(2), offset + 10**9
    )
    pairs_df = find_co_travelling_plates(
        plates_df.select("*", visits.alias("location_key", "second"))
    )
    assert collect_sorted_rows(
        pairs_df, "plate_a", "plate_b", "locations", "meeting_days"
    ) == [(0, 1, 2, 3)]


def test_timestamp_skew_at_two_cameras_avoids_join_explosion(spark):
    """All plates co-occur at two cameras on two days. Only two of them co-occur on a third day."""
    plates_df = spark.range(100_000).select(
        col("id").alias("plate_key"), lit(0).alias("log_id")
    )
    offset = greatest("plate_key", lit(1)) * 100
    visits = stack(
        lit(3), lit(1), offset * 0, lit(2), offset * 0 + 9 * DAY, lit(3), offset + 10**9
    )
    pairs_df = find_co_travelling_plates(
        plates_df.select("*", visits.alias("location_key", "second"))
    )
    assert collect_sorted_rows(
        pairs_df, "plate_a", "plate_b", "locations", "meeting_days"
    ) == [(0, 1, 3, 3)]


@pytest.mark.parametrize("crowd", [1, 200])
def test_co_travelling_plates_around_midnight_match_brute_force(spark, crowd):
    rng = random.Random(0)
    seconds = [rng.randrange(3) * DAY + rng.randint(-45, 45) for _ in range(200)]
    rows = [(rng.randrange(25), rng.randrange(3), 0, second) for second in seconds]
    co_occurrences = defaultdict(set)
    for (plate, location, _, second), (
        other_plate,
        other_location,
        _,
        other_second,
    ) in combinations(sorted(rows), 2):
        if (
            plate != other_plate
            and location == other_location
            and abs(second - other_second) <= 10
        ):
            co_occurrences[plate, other_plate].add(
                (location, min(second, other_second) // DAY)
            )
    pair_counts = [
        (*pair, *(len(set(values)) for values in zip(*location_days, strict=True)))
        for pair, location_days in co_occurrences.items()
    ]
    expected = sorted(row for row in pair_counts if row[2] >= 2 and row[3] >= 3)
    pairs_df = find_co_travelling_plates(
        make_df(spark, SIGHTING_COLUMNS, rows), crowd=crowd
    )
    assert (
        expected
        and collect_sorted_rows(
            pairs_df, "plate_a", "plate_b", "locations", "meeting_days"
        )
        == expected
    )


@pytest.mark.parametrize(
    "second", ["id * 10", "CAST(0 AS LONG)"], ids=["over weeks", "in one second"]
)
def test_moves_for_skewed_plate_are_spread_across_partitions(spark, second):
    sightings_df = spark.range(200_000).selectExpr(
        "1 plate_key", "id % 2 location_key", "id log_id", f"{second} second"
    )
    partition_sizes = [
        size
        for _, size in moves(sightings_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 199_999
    assert max(partition_sizes) < 80_000


@pytest.mark.usefixtures("without_broadcasts")
def test_surrogate_keys_are_stable_across_task_retries(warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A failure made up for the test.")

    raw_df = warehouse.spark.range(3000, numPartitions=2).selectExpr(
        "id", "string(least(id, 2000)) plate", "'G' location"
    )
    extend_dimensions(warehouse, raw_df.mapInArrow(fail_first_attempt, raw_df.schema))
    assert collect_sorted_rows(warehouse.read(PLATES)) == list(
        enumerate(sorted(map(str, range(2001))), 1)
    )


def test_stream_writes_large_date_partition_with_multiple_tasks(warehouse):
    spark = warehouse.spark
    created_at_expr = "TIMESTAMP_NTZ'2024-08-01 12:00:00' created_at"
    raw_df = spark.range(40_000, numPartitions=8).selectExpr(
        "id", "'A' plate", "'G' location", "'' image", created_at_expr
    )
    with preferring(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"):
        replay(spark, {RAW_LOGS: [raw_df]}, partial(stream_sightings, warehouse))
    assert len(warehouse.read(FACTS).inputFiles()) > 2


@pytest.mark.parametrize(
    "query",
    [
        runs.next_id_range,
        runs.detect_window_change,
        runs.run_lineage,
        audits.reconcile_raw_to_facts,
        traffic.location_silences,
        journeys.frequent_routes,
        journeys.co_travelling_plates,
        vehicles.plate_misread_corrections,
    ],
    ids=lambda query: query.__name__,
)
def test_range_and_pair_queries_avoid_nested_loop_joins_and_python_udfs(
    spark, odd_snapshot, query
):
    assert not re.search(
        "NestedLoop|Cartesian|EvalPython", get_executed_plan(query(spark, odd_snapshot))
    )


def test_rank_limit_is_applied_before_shuffle(spark, odd_snapshot):
    plan = get_executed_plan(vehicles.top_plates_per_location(spark, odd_snapshot))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .*Partial", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_snapshot):
    plan = get_executed_plan(traffic.weekly_traffic_change(spark, odd_snapshot))
    assert "PushedFilters: [IsNotNull(is_active)" in plan
    assert "image" not in plan and "area" not in plan


def test_date_range_prunes_fact_partitions(warehouse):
    append_rows(
        warehouse, FACTS, [(at("2024-08-01"), 1, "", None, 20240801, 1, 1, 1, True)]
    )
    plan = get_executed_plan(active_in_range(warehouse.read(FACTS), 20240801, 20240802))
    assert re.search(r"PartitionFilters: \[[^\]]*>= 20240801", plan)


def test_build_sketches_reads_only_partitions_in_window(warehouse):
    facts = [
        (at(f"2024-08-0{day}"), day, "", None, 20240800 + day, 1, 1, 1, True)
        for day in (1, 2, 3)
    ]
    append_rows(warehouse, FACTS, facts)
    with warehouse.change() as change:
        (file,) = build_sketches(
            change, DateWindow(date(2024, 8, 2), date(2024, 8, 2))
        ).inputFiles()
    assert "date_key=20240802" in file


@pytest.mark.parametrize(
    "query",
    [runs.unfinished_runs, runs.last_successful_run],
    ids=lambda query: query.__name__,
)
def test_run_queries_push_down_id_filters(spark, odd_snapshot, monkeypatch, query):
    captured_dfs = []
    original_lineage = run_reports.lineage
    monkeypatch.setattr(
        run_reports,
        "lineage",
        lambda *dfs: captured_dfs.extend(dfs) or original_lineage(*dfs),
    )
    query(spark, odd_snapshot)
    for df, column in zip(captured_dfs[1:], ["id", *["process_id"] * 3], strict=True):
        assert re.search(
            rf"PushedFilters: \[[^\]]*GreaterThanOrEqual\({column},",
            get_executed_plan(df),
        )


@pytest.mark.parametrize(
    "query", [vehicles.plate_profile, audits.unresolved_key_report]
)
def test_multi_key_reports_scan_facts_once(spark, odd_snapshot, query):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^\]]*is_active",
                get_executed_plan(query(spark, odd_snapshot)),
            )
        )
        == 1
    )
