"""Boundary-case tests for the reports, checked against manually computed results."""

from datetime import date, timedelta

import pytest

from platebook.operators.days import DateWindow, build_calendar
from platebook.operators.facts import identified_sightings
from platebook.reports import audits, companions, journeys, traffic, vehicles
from platebook.schemas import DAILY, FACTS, LEDGER, LOCATIONS, MONTHLY, PLATES, RAW_LOGS
from tests.support import at, make_df, collect_sorted_rows

MIDNIGHT = at("2024-08-01")
SECONDS_PER_DAY = 86_400
WEDNESDAY = date(2024, 7, 31)
THURSDAY = date(2024, 8, 1)


def moment(second):
    return MIDNIGHT + timedelta(seconds=second)


def make_fact(second, plate=1, location=1, log_id=0, day=None, run=1, is_active=True):
    return (
        moment(second),
        log_id,
        "",
        None,
        day or int(f"{moment(second):%Y%m%d}"),
        plate,
        location,
        run,
        is_active,
    )


def make_trip_facts(start, *stops, plate=1, step=100):
    return [
        make_fact(start + step * index, plate, location)
        for index, location in enumerate(stops)
    ]


@pytest.fixture
def plates(spark):
    return make_df(spark, PLATES, [(1, "A"), (2, "B"), (3, "C"), (4, " "), (5, None)])


@pytest.fixture
def calendar(spark):
    return build_calendar(spark, DateWindow(WEDNESDAY, date(2024, 8, 3)))


@pytest.fixture
def facts(spark):
    """Return a factory that builds a facts DataFrame from the given rows plus one inactive row."""
    return lambda rows: make_df(spark, FACTS, [*rows, make_fact(1, is_active=False)])


@pytest.fixture
def sightings(facts, plates):
    """Return a factory that builds sightings from the given facts plus invalid ones that should be filtered out."""
    invalid_rows = [make_fact(1, plate) for plate in (4, 5, 6, -100)] + [
        make_fact(1, location=-100),
        make_fact(1, day=-100),
    ]
    return lambda rows: identified_sightings(facts(rows + invalid_rows), plates)


def test_trips_split_on_gap_over_1800_seconds_but_not_at_midnight(sightings):
    rows = [
        make_fact(-900),
        make_fact(900, location=2),
        make_fact(2701, location=3, log_id=8),
        make_fact(2701, location=4, log_id=7),
    ]
    assert collect_sorted_rows(journeys.trips(sightings([*rows, rows[0]]))) == [
        (1, 1, moment(-900), moment(900), 1, 2, 3, 2),
        (1, 2, moment(2701), moment(2701), 4, 3, 2, 2),
    ]


def test_origins_and_destinations_include_round_trips_and_exclude_parked_vehicles(
    sightings,
):
    rows = (
        make_trip_facts(0, 1, 2, 1)
        + make_trip_facts(SECONDS_PER_DAY, 1, 2, 3, 1)
        + make_trip_facts(0, 1, 1, plate=2)
        + make_trip_facts(0, 2, 1, plate=3)
    )
    assert collect_sorted_rows(journeys.origins_and_destinations(sightings(rows))) == [
        (1, 1, 2, 1, 250),
        (2, 1, 1, 1, 100),
    ]


def test_travel_times_use_discrete_percentiles_by_departure_hour(sightings):
    durations = (0, 20, 30, 1800, 1801)
    rows = [
        row
        for day, seconds in enumerate(durations)
        for row in make_trip_facts(day * SECONDS_PER_DAY - 1, 1, 2, step=seconds)
    ]
    assert collect_sorted_rows(journeys.hourly_travel_times(sightings(rows))) == [
        (1, 2, 23, 4, 20, 1800)
    ]


def test_too_fast_moves_are_below_quarter_of_median_and_require_ten_samples(sightings):
    durations = {2: [24, 25, *[100] * 8], 3: [1, *[100] * 8]}
    trips = [
        make_trip_facts(day * SECONDS_PER_DAY, 1, end, plate=end, step=step)
        for end in durations
        for day, step in enumerate(durations[end])
    ]
    assert collect_sorted_rows(journeys.too_fast_moves(sightings(sum(trips, [])))) == [
        (2, 0, 0, MIDNIGHT, 1, 2, 24, 100)
    ]


def test_routes_are_directional_and_counted_once_per_trip(sightings):
    rows = (
        make_trip_facts(0, 1, 2, 2, 3, 1, 2, 3)
        + make_trip_facts(SECONDS_PER_DAY, 1, 2, 3)
        + make_trip_facts(0, 3, 2, 1, plate=2)
    )
    assert collect_sorted_rows(journeys.common_routes(sightings(rows))) == [
        ("1>2>3", 3, 2, 1)
    ]


def test_co_travelling_plates_match_within_ten_seconds_and_use_earlier_date(sightings):
    stops = [(-5, 1), (500, 1), (SECONDS_PER_DAY + 500, 2)]
    rows = [
        make_fact(second + lag, plate, location)
        for second, location in stops
        for plate, lag in ((1, 10), (2, 0), (3, 21))
    ]
    assert collect_sorted_rows(
        companions.find_co_travelling_plates(sightings(rows))
    ) == [(1, 2, 2, 3, moment(-5), moment(SECONDS_PER_DAY + 500))]


def test_passages_split_on_gap_over_60_seconds(sightings):
    rows = [
        make_fact(-30, log_id=5),
        make_fact(30, log_id=4),
        make_fact(40, location=2),
        make_fact(90, log_id=6),
        make_fact(151, log_id=7),
    ]
    assert collect_sorted_rows(vehicles.passages(sightings(rows))) == [
        (1, 1, moment(-30), moment(90), 3, 4),
        (1, 1, moment(151), moment(151), 1, 7),
        (1, 2, moment(40), moment(40), 1, 0),
    ]


def test_profiles_break_ties_by_lowest_usual_and_highest_last_location_key(
    sightings, plates
):
    rows = [
        make_fact(-1, location=3),
        make_fact(-1, location=2),
        make_fact(0, location=9),
    ]
    rows += [make_fact(0, location=2, log_id=1), make_fact(0, location=3, log_id=1)]
    assert collect_sorted_rows(vehicles.profiles(sightings(rows), plates)) == [
        (1, "A", 5, moment(-1), MIDNIGHT, 2, 3, 2, 3)
    ]


def test_top_plates_break_ties_by_lowest_plate_key(sightings, plates):
    rows = [
        make_fact(-1, 2),
        make_fact(0, 3),
        make_fact(0, 3),
        make_fact(0, 2),
        make_fact(0, 1),
    ]
    assert collect_sorted_rows(
        vehicles.top_plates(sightings(rows), plates, places=2)
    ) == [
        ("2024-07", 1, 1, 2, "B", 1),
        ("2024-08", 1, 1, 3, "C", 2),
        ("2024-08", 1, 2, 1, "A", 1),
    ]


def test_streaks_require_three_consecutive_days(sightings):
    rows = [
        make_fact(second)
        for second in (
            -1,
            0,
            0,
            SECONDS_PER_DAY,
            3 * SECONDS_PER_DAY,
            4 * SECONDS_PER_DAY,
        )
    ] + [make_fact(2 * SECONDS_PER_DAY, location=2)]
    assert collect_sorted_rows(vehicles.streaks(sightings(rows))) == [
        (1, 1, WEDNESDAY, date(2024, 8, 2), 3, 4)
    ]


def test_retention_offset_counts_calendar_months_including_gaps(sightings):
    rows = [
        make_fact(-1, 1),
        make_fact(0, 1),
        make_fact(-1, 2),
        make_fact(160 * SECONDS_PER_DAY, 2),
        make_fact(0, 3),
    ]
    assert collect_sorted_rows(vehicles.retention(sightings(rows))) == [
        ("2024-07", 0, 2, 1),
        ("2024-07", 1, 1, 0.5),
        ("2024-07", 6, 1, 0.5),
        ("2024-08", 0, 1, 1),
    ]


def test_unknown_plate_counts_as_sighting_but_not_as_distinct_plate(facts):
    rows = [
        make_fact(-1),
        make_fact(0),
        make_fact(0, 2),
        make_fact(0, 2),
        make_fact(0, -100),
        make_fact(0, location=-100),
        make_fact(0, day=-100),
    ]
    assert collect_sorted_rows(traffic.daily_traffic(facts(rows))) == [
        (20240731, 1, 1, 0, 1, 1),
        (20240801, -100, 1, 0, 1, 1),
        (20240801, 1, 4, 1, 2, 1),
    ]


def test_peak_hour_spans_midnight_is_end_exclusive_and_breaks_ties_by_earliest_start(
    facts,
):
    rows = [make_fact(second) for second in (-1, 3598, 3599, 9000, 9000)]
    peaks_df = traffic.peak_hours(facts(rows))
    assert collect_sorted_rows(peaks_df) == [
        (1, WEDNESDAY, moment(-1), 2, 1),
        (1, THURSDAY, moment(3598), 2, 4),
    ]


def test_silences_require_gap_over_six_hours(facts):
    rows = [
        make_fact(0),
        make_fact(21_600),
        make_fact(43_201),
        make_fact(21_600, location=2),
        make_fact(21_601, location=3),
    ]
    assert collect_sorted_rows(
        traffic.silences(facts([*rows, make_fact(SECONDS_PER_DAY, location=-100)]))
    ) == [
        (1, moment(21_600), moment(43_201), 21_601),
        (2, moment(21_600), None, 21_601),
    ]


def test_rolling_count_drops_plate_exactly_at_window_boundary(facts):
    rows = [
        make_fact(0, 1),
        make_fact(0, -100),
        *(make_fact(day * SECONDS_PER_DAY, 2) for day in (6, 7, 29, 30)),
    ]
    counts = [
        row[2:] for row in collect_sorted_rows(traffic.rolling_plates(facts(rows)))
    ]
    assert counts == [(1, 1, 1), (1, 2, 2), (1, 1, 2), (1, 1, 2), (1, 1, 1)]


def test_weekly_change_starts_on_monday_and_has_null_ratio_after_empty_week(facts):
    rows = [
        make_fact(4 * SECONDS_PER_DAY - 1),
        make_fact(4 * SECONDS_PER_DAY),
        make_fact(4 * SECONDS_PER_DAY),
        make_fact(18 * SECONDS_PER_DAY),
    ]
    assert collect_sorted_rows(traffic.weekly_change(facts(rows))) == [
        (1, date(2024, 7, 29), 31, 1, None, None),
        (1, date(2024, 8, 5), 32, 2, 1, 2),
        (1, date(2024, 8, 12), 33, 0, 2, 0),
        (1, date(2024, 8, 19), 34, 1, 0, None),
    ]


def test_hourly_profile_starts_weekend_at_midnight_and_includes_every_hour(
    facts, calendar
):
    rows = [
        make_fact(second)
        for second in (
            0,
            2 * SECONDS_PER_DAY - 1,
            2 * SECONDS_PER_DAY,
            9 * SECONDS_PER_DAY,
        )
    ]
    profile = collect_sorted_rows(traffic.hourly_profile(facts(rows), calendar))
    assert len(profile) == 48
    nonzero_hours = [row[1:] for row in profile if row[3]]
    assert nonzero_hours == [
        ("Weekday", 0, 1, 0.5),
        ("Weekday", 23, 1, 0.5),
        ("Weekend", 0, 1, 1),
    ]


def test_late_facts_miss_daily_window_at_three_days_and_monthly_at_two_months(
    spark, facts
):
    ledger_df = make_df(
        spark, LEDGER, [(1, 1, "SU", 0, 0, None, None, MIDNIGHT, MIDNIGHT)]
    )
    rows = [
        make_fact(second)
        for second in (
            SECONDS_PER_DAY,
            0,
            -2 * SECONDS_PER_DAY,
            -2 * SECONDS_PER_DAY - 1,
            -31 * SECONDS_PER_DAY,
            -31 * SECONDS_PER_DAY - 1,
        )
    ]
    assert collect_sorted_rows(
        audits.load_delays(facts([*rows, make_fact(0, run=2)]), ledger_df)
    ) == [(1, 6, 32, 2, 3, 1)]


def test_keys_are_classified_as_resolved_unresolved_or_dangling(
    spark, facts, calendar, plates
):
    rows = [
        make_fact(0, 5),
        make_fact(9 * SECONDS_PER_DAY, -100),
        make_fact(0, 6, day=-100),
        make_fact(0, 6),
    ]
    report_df = audits.key_resolution(
        facts(rows), calendar, plates, make_df(spark, LOCATIONS, [(1, "G")])
    )
    assert collect_sorted_rows(report_df) == [
        (1, "date", 2, 1, 1),
        (1, "location", 4, 0, 0),
        (1, "plate", 1, 1, 2),
    ]


def test_raw_rows_are_reconciled_up_to_watermark(spark, facts):
    raw_df = make_df(
        spark,
        RAW_LOGS,
        [(id, "A", "G", "", "" if id == 4 else None, MIDNIGHT) for id in range(1, 7)],
    )
    rows = [
        make_fact(0, log_id=1),
        make_fact(0, log_id=2),
        make_fact(0, log_id=2, run=2),
        make_fact(1, log_id=3),
        make_fact(0, log_id=4),
    ]
    assert collect_sorted_rows(
        audits.reconcile_raw_with_facts(
            raw_df, facts([*rows, make_fact(0, log_id=5, is_active=False)]), mark=5
        )
    ) == [
        (2, "repeated", 2, 2),
        (3, "altered", 1, 1),
        (4, "altered", 1, 1),
        (5, "missing", 0, 0),
    ]


def test_stored_counts_are_summed_before_comparison(spark, facts):
    def make_count_row(plate, counts, is_active=True):
        return (plate, None, 1, counts, MIDNIGHT, 1, is_active)

    stored_rows = [
        make_count_row(1, 1),
        make_count_row(1, 1),
        make_count_row(2, 5),
        make_count_row(3, 1),
        make_count_row(-100, 1, is_active=False),
    ]
    daily_df = make_df(
        spark, DAILY, [(20240801, THURSDAY, *row) for row in stored_rows]
    )
    monthly_df = make_df(
        spark,
        MONTHLY,
        [
            ("2024-08", 2024, 8, *row)
            for row in (make_count_row(1, 2), make_count_row(2, 7))
        ],
    )
    rows = [
        make_fact(0),
        make_fact(0),
        make_fact(0, 2),
        make_fact(0, -100),
        make_fact(0, day=-100),
    ]
    assert collect_sorted_rows(audits.daily_drift(daily_df, facts(rows))) == [
        (20240801, 8, 4, 1, 1, 1, 1)
    ]
    differences = [("2024-08", 2, 1, 5, 7, 2), ("2024-08", 3, 1, 1, 0, -1)]
    assert (
        collect_sorted_rows(audits.compare_daily_to_monthly(daily_df, monthly_df))
        == differences
    )


def test_raw_log_quality_distinguishes_null_from_blank(spark, calendar):
    requests = [
        (None, "é ", 0),
        (None, "é ", 0),
        (" ", "E", 9 * SECONDS_PER_DAY),
        ("A", None, -1),
        ("A", "", -1),
    ]
    rows = [
        (id, plate, location, "", None, moment(second))
        for id, (plate, location, second) in enumerate(requests)
    ]
    assert collect_sorted_rows(
        audits.raw_log_quality(make_df(spark, RAW_LOGS, rows), calendar)
    ) == [
        (None, "2024-07", 1, 0, 0, 1, 0, 0),
        ("", "2024-07", 1, 0, 0, 1, 0, 0),
        ("E", "2024-08", 3, 2, 1, 3, 1, 1),
    ]
