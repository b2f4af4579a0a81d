"""Test the models on held-out data and on small synthetic datasets with known patterns."""

from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from platebook.models import habits
from platebook.models.anomalies import find_anomalies
from platebook.models.forecast import forecast_traffic
from platebook.models.next_location import backtest_next_locations
from platebook.models.plate_return import score_returns
from platebook.models.travel_time import backtest_travel_times
from platebook.models.unread_plates import suggest_plates
from platebook.operators.days import DateWindow, build_calendar
from platebook.queries import models
from platebook.queries.snapshot import read_sightings, read_table, read_tables
from platebook.queries.sql_parts import MOVES, FACTS_WITH_DATE_AND_LOCATION, SIGHTINGS
from platebook.schemas import FACTS, UNMATCHED_KEY, PLATES
from platebook.sources.scratch import get_scratch_dir
from tests.support import (
    SIGHTING_COLUMNS,
    assert_matches_sql,
    at,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
    to_epoch_seconds,
)

CUTOFF = datetime(2024, 7, 1)
SPLIT_MOVES_SQL = f"""WITH {MOVES},
    training AS (FROM moves WHERE left_at + to_seconds(seconds) < '{CUTOFF}'),
    later AS (FROM moves WHERE left_at + to_seconds(seconds) >= '{CUTOFF}')"""

# Map each model query to its prediction columns (excluded from the SQL comparison) and reference SQL for the rest.
EXPECTED_OUTPUTS = {
    models.forecast_location_traffic: (
        ["forecast"],
        f"""SELECT location_key, full_date, count(*) FILTER (day = full_date) AS actual,
                   count(*) FILTER (day = DATE '2024-07-11' + ahead % 7) AS baseline
            FROM (SELECT *, DATE '2024-07-18' + ahead AS full_date, captured_at::DATE AS day
                  FROM (SELECT *, unnest(range(14))::INT AS ahead FROM {FACTS_WITH_DATE_AND_LOCATION}))
            GROUP BY ALL HAVING min(day) < '2024-07-18'""",
    ),
    models.predict_travel_time: (
        ["predicted_seconds"],
        f"""{SPLIT_MOVES_SQL} SELECT plate_key, left_at, from_key, to_key, seconds AS actual_seconds
            FROM later SEMI JOIN training USING (from_key, to_key)""",
    ),
    models.predict_next_location: (
        ["predicted_key"],
        f"{SPLIT_MOVES_SQL} SELECT plate_key, left_at, from_key, to_key AS actual_key FROM later",
    ),
    models.predict_plate_return: (
        ["score"],
        f"""WITH {SIGHTINGS} SELECT plate_key, count(*) FILTER (captured_at < '{CUTOFF}') AS past_sightings,
                   bool_or(strftime(captured_at, '%Y-%m') = '2024-07') AS came_back
            FROM sightings GROUP BY 1 HAVING past_sightings > 0""",
    ),
    models.cluster_plate_habits: (
        ["cluster_id"],
        f"WITH {SIGHTINGS} SELECT plate_key, count(*) AS sightings FROM sightings GROUP BY 1 HAVING count(*) >= 10",
    ),
    models.infer_unread_plates: (
        ["suggested_plate_key", "suggested_plate", "confidence"],
        f"""SELECT DISTINCT log_id, captured_at, location_key FROM {FACTS_WITH_DATE_AND_LOCATION} WHERE plate_key = -100
            OR plate_key IN (SELECT plate_key FROM dim_plate WHERE coalesce(trim(plate_number), '') = '')""",
    ),
}


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.1")


def make_traffic_facts(spark, counts):
    """Build a facts DataFrame with ``counts[location, day, hour]`` sightings, starting on Monday 2024-01-01."""
    rows = [
        (*map(int, index), int(count))
        for index, count in np.ndenumerate(counts)
        if count
    ]
    counts_df = make_df(spark, "location_key long, day int, hour int, count int", rows)
    return counts_df.withColumn("copy", explode(sequence(lit(1), "count"))).selectExpr(
        "TIMESTAMP_NTZ '2024-01-01 00:30:00' + make_dt_interval(day, hour) AS captured_at",
        "xxhash64(location_key, day, hour, copy) AS log_id",
        "location_key",
        "1 AS date_key",
        "true AS is_active",
    )


@pytest.mark.parametrize("query", EXPECTED_OUTPUTS, ids=lambda query: query.__name__)
def test_model_returns_one_deterministic_prediction_per_row_on_edge_cases(
    spark, odd_snapshot, query
):
    prediction_columns, sql = EXPECTED_OUTPUTS[query]
    result_df = query(spark, odd_snapshot)
    assert_matches_sql(result_df.drop(*prediction_columns), sql, odd_snapshot)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        query(spark, odd_snapshot)
    )


def test_forecast_beats_previous_week_baseline(spark, sample):
    pdf = models.forecast_location_traffic(spark, sample).toPandas()
    assert pdf.forecast.between(0, 1e6).all()
    assert (pdf.forecast - pdf.actual).abs().sum() < 0.85 * (
        pdf.baseline - pdf.actual
    ).abs().sum()


def test_forecast_tracks_trend_and_is_robust_to_surges_and_outages(spark):
    days = np.arange(126)
    counts = np.outer(
        [1, 2, 1, 1], (60 + days / 3) * np.where(days % 7 >= 5, 0.6, 1)
    ).round()
    counts[0, 108] *= 6
    counts[1, 100:109] = 0
    counts[2, 80:] = 0
    pdf = forecast_traffic(
        make_traffic_facts(spark, counts[:, :, None]), date(2024, 4, 22)
    ).toPandas()
    assert pdf.forecast.tolist() == pytest.approx(pdf.actual.tolist(), rel=0.1)


def test_oldest_history_still_affects_forecast(spark):
    def get_mean_forecast(january_daily_count):
        counts = np.full((1, 199, 1), 40)
        counts[:, :31] = january_daily_count
        return (
            forecast_traffic(make_traffic_facts(spark, counts), date(2024, 7, 18))
            .agg(avg("forecast"))
            .first()[0]
        )

    assert 39 < get_mean_forecast(36) < 40 < get_mean_forecast(44) < 41


def test_future_data_does_not_leak_into_forecasts_or_return_scores(spark, odd_snapshot):
    facts_df = read_table(spark, odd_snapshot, FACTS)
    sightings_df = read_sightings(spark, odd_snapshot)
    start_date = date(2024, 7, 31)
    forecasts = [
        forecast_traffic(df, start_date)
        for df in (facts_df, facts_df.where(f"captured_at < '{start_date}'"))
    ]
    assert collect_sorted_rows(forecasts[0].drop("actual")) == collect_sorted_rows(
        forecasts[1].drop("actual")
    )
    history_df = sightings_df.where(col("second") < to_epoch_seconds("2024-07-01"))
    scores = [
        collect_sorted_rows(score_returns(df, CUTOFF.date()), "plate_key", "score")
        for df in (sightings_df, history_df)
    ]
    assert scores[0] == scores[1]


def test_move_predictions_have_no_target_leakage(spark):
    def make_trip(day, seconds, to_key):
        start = to_epoch_seconds(f"{day} 08:00:00")
        return [(1, 1, start, start), (1, to_key, start + 1, start + seconds)]

    rows = (
        make_trip("2024-06-29", 100, 2)
        + make_trip("2024-07-01", 900, 2)
        + make_trip("2024-07-02", 900, 3)
    )
    sightings_df = make_df(
        spark, SIGHTING_COLUMNS, rows + make_trip("2024-07-03", 900, 3)
    )
    assert collect_sorted_rows(
        backtest_travel_times(sightings_df, CUTOFF), "predicted_seconds"
    ) == [(100.0,)]
    assert (
        collect_sorted_rows(
            backtest_next_locations(sightings_df, CUTOFF), "predicted_key"
        )
        == [(2,)] * 3
    )
    assert set(
        collect_sorted_rows(
            backtest_next_locations(sightings_df, at("2020-01-01")), "predicted_key"
        )
    ) == {(None,)}


def test_travel_time_model_beats_link_median_baseline(spark, sample):
    conn = connect_duckdb(sample).register(
        "predicted", models.predict_travel_time(spark, sample).toArrow()
    )
    ((error, baseline_error),) = conn.sql(f"""
        {SPLIT_MOVES_SQL},
        links AS (SELECT from_key, to_key, quantile_disc(seconds, 0.5) AS usual FROM training GROUP BY ALL)
        SELECT sum(abs(predicted_seconds - actual_seconds)), sum(abs(usual - actual_seconds))
        FROM predicted JOIN links USING (from_key, to_key)
    """).fetchall()
    assert error < 0.92 * baseline_error


def test_next_location_model_beats_most_frequent_destination_baseline(spark, sample):
    conn = connect_duckdb(sample).register(
        "predicted", models.predict_next_location(spark, sample).toArrow()
    )
    ((accuracy, baseline_accuracy),) = conn.sql(f"""
        {SPLIT_MOVES_SQL}, links AS (SELECT from_key, mode(to_key) AS usual FROM training GROUP BY ALL)
        SELECT count_if(predicted_key = actual_key) / count(*), count_if(usual = actual_key) / count(*)
        FROM predicted LEFT JOIN links USING (from_key)
    """).fetchall()
    assert accuracy > baseline_accuracy + 0.2


def test_return_scores_have_high_auc_and_calibrated_mean(spark, sample):
    pdf = models.predict_plate_return(spark, sample).toPandas()
    num_positives = pdf.came_back.sum()
    rank_sum = pdf.score.rank()[pdf.came_back].sum()
    assert (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(pdf) - num_positives)
    ) > 0.85
    assert pdf.score.between(0, 1).all()
    assert pdf.score.mean() == pytest.approx(pdf.came_back.mean(), abs=0.03)


def test_habit_clusters_are_compact_and_converged(spark, sample):
    clusters_pdf = models.cluster_plate_habits(spark, sample).toPandas()
    hours = connect_duckdb(sample).sql(
        f"WITH {SIGHTINGS} SELECT plate_key, hour(captured_at) AS hour FROM sightings"
    )
    counts = (
        hours.df()
        .value_counts()
        .unstack(fill_value=0)
        .loc[clusters_pdf.plate_key]
        .to_numpy()
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)
    labels = clusters_pdf.cluster_id.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99
    assert ((profiles - centroids[labels]) ** 2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_habit_clustering_raises_when_not_converged(spark, odd_snapshot, monkeypatch):
    monkeypatch.setattr(habits, "_MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        models.cluster_plate_habits(spark, odd_snapshot)


def test_find_anomalies_detects_only_injected_surge_and_outage(spark):
    rates = np.broadcast_to(3 + 2 * np.sin(np.arange(24) / 4), (6, 42, 24)).copy()
    rates[:, np.arange(42) % 7 >= 5] *= 0.4
    counts = np.random.default_rng(0).poisson(rates)
    counts[1, 10, 17:20] += 30
    counts[4, 22:24] = 0
    counts[:, 30] = 0
    calendar_df = build_calendar(
        spark, DateWindow(date(2024, 1, 1), date(2024, 2, 29))
    ).where("date_key <> 20240131")

    surge, drop = sorted(
        find_anomalies(make_traffic_facts(spark, counts), calendar_df).collect()
    )
    assert (surge.location_key, surge.kind, drop.location_key, drop.kind) == (
        1,
        "surge",
        4,
        "drop",
    )
    assert (
        at("2024-01-11 15:00")
        <= surge.started_at
        <= at("2024-01-11 17:00")
        < surge.ended_at
    )
    assert (
        at("2024-01-22 12:00")
        <= drop.started_at
        <= at("2024-01-23")
        < at("2024-01-25")
        <= drop.ended_at
    )


def get_plate_suggestions(spark, trips):
    """Return suggested plate keys in time order for trips given as ``(plate, [(location, second), ...])``."""
    sightings = [(plate, *sighting) for plate, trip in trips for sighting in trip]
    fact_rows = [
        (
            CUTOFF + timedelta(seconds=second),
            log_id,
            "",
            None,
            1,
            plate,
            location,
            1,
            True,
        )
        for log_id, (plate, location, second) in enumerate(sightings)
    ]
    plates_df = make_df(spark, PLATES, [(key, str(key)) for key in range(3)])
    suggestions_df = suggest_plates(make_df(spark, FACTS, fact_rows), plates_df)
    return [
        key
        for _, key in collect_sorted_rows(
            suggestions_df, "captured_at", "suggested_plate_key"
        )
    ]


def test_vehicle_is_also_scored_against_second_nearest_unread_sighting(spark):
    """Both vehicles' expected arrivals at camera 2 are closest to the first sighting, which best matches vehicle 1."""
    training_trips = [
        (0, [(1, start), (2, start + 100), (3, start + 200)])
        for start in range(10_000, 90_000, 10_000)
    ]
    unread = (UNMATCHED_KEY, [(2, 102), (2, 162)])
    assert get_plate_suggestions(
        spark,
        [*training_trips, (1, [(1, 0), (3, 200)]), (2, [(1, 25), (3, 225)]), unread],
    ) == [1, 2]


def test_unread_sighting_can_be_matched_via_rare_link(spark):
    training_trips = [
        (0, [(1, trip * 5000), (2 if trip > 1 else 9, trip * 5000 + 100)])
        for trip in range(1, 101)
    ]
    assert get_plate_suggestions(
        spark, [*training_trips, (1, [(1, 0)]), (UNMATCHED_KEY, [(9, 100)])]
    ) == [1]


def test_suggestions_are_independent_of_day_boundary_and_tile_size(spark, monkeypatch):
    monkeypatch.setattr("platebook.models.unread_plates._TILE_HOLES", 2)
    training_trips = [
        (0, [(1, start), (2, start + 100), (3, start + 200)])
        for start in range(10_000, 90_000, 10_000)
    ]
    trips = [
        (1, [(1, 0), (3, 200)]),
        (2, [(1, 25), (3, 225)]),
        (UNMATCHED_KEY, [(2, 102), (2, 162)]),
    ]
    shifted_trips = [
        (plate, [(location, second - 130) for location, second in trip])
        for plate, trip in trips
    ]
    assert get_plate_suggestions(spark, [*training_trips, *shifted_trips]) == [1, 2]


def test_dense_traffic_does_not_materialize_all_candidate_pairs(spark):
    """Most of the 1,500 vehicles are candidates for each of the 200 unread sightings."""
    sightings = [
        (plate, location, plate % 300 + 700 * location)
        for plate in range(1500)
        for location in (0, 1)
    ]
    sightings += [
        (0, 2, 1400),
        *((UNMATCHED_KEY, 2, 1300 + 5 * step) for step in range(200)),
    ]
    fact_rows = [
        (
            CUTOFF + timedelta(seconds=second),
            log_id,
            "",
            None,
            1,
            plate,
            location,
            1,
            True,
        )
        for log_id, (plate, location, second) in enumerate(sightings)
    ]
    plates_df = make_df(spark, PLATES, [(key, str(key)) for key in range(1500)])
    scratch_dir = Path(get_scratch_dir(spark))
    paths_before = set(scratch_dir.rglob("*"))
    suggestions_df = suggest_plates(make_df(spark, FACTS, fact_rows), plates_df)
    assert (
        sum(
            path.stat().st_size
            for path in set(scratch_dir.rglob("*")) - paths_before
            if path.is_file()
        )
        < 1 << 20
    )
    assert suggestions_df.where(isnotnull("suggested_plate")).count() == 200


def test_masked_plates_are_recovered_with_calibrated_confidence(spark, sample):
    facts_df, plates_df = read_tables(spark, sample, FACTS, PLATES)
    is_masked = pmod(xxhash64("log_id"), lit(50)) == 0
    masked_df = facts_df.withColumn(
        "plate_key", when(is_masked, UNMATCHED_KEY).otherwise(col("plate_key"))
    )
    ground_truth_df = (
        read_sightings(spark, sample)
        .where(is_masked)
        .select("log_id", "plate_key")
        .distinct()
    )
    pdf = (
        suggest_plates(masked_df, plates_df).join(ground_truth_df, "log_id").toPandas()
    )
    is_correct = pdf.suggested_plate_key == pdf.plate_key
    assert is_correct.mean() > 0.5
    assert is_correct[pdf.confidence > 0.8].mean() > 0.8
