from datetime import UTC, date

import pytest
from pyspark.sql.functions import col, lit, struct

from platebook.functions.clock import (
    Clock,
    date_of,
    from_epoch_seconds,
    hour_of,
    local_time,
    to_epoch_seconds,
)
from platebook.functions.images import image_name
from platebook.functions.text import matches_wildcard, fold
from platebook.operators.days import (
    DateWindow,
    build_calendar,
    daily_window,
    monthly_window,
)
from tests.support import at, make_df, collect_sorted_rows


def evaluate(spark, data_type, expression, values):
    df = make_df(spark, f"position int, value {data_type}", enumerate(values))
    return [
        result
        for _, result in collect_sorted_rows(
            df.select("position", expression(col("value")).alias("result"))
        )
    ]


def test_fold_normalizes_only_case_accents_and_trailing_spaces(spark):
    expected = {
        "51a-12345  ": "51A-12345",
        " 51A": " 51A",
        "lối phụ": "LOI PHU",
        "lối": "LOI",
        "ưšÝñ": "USYN",
        "đ": "Đ",
        "й": "Й",
        "a\t": "A\t",
        " ": "",
        None: None,
    }
    assert evaluate(spark, "string", fold, expected) == list(expected.values())


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (
            "*á*-??",
            {
                "51a-12 ": True,
                "A-12": True,
                "51A-123": False,
                "A\n-1🚧": True,
                None: None,
            },
        ),
        ("5%_\\", {"5%_\\": True, "5xx\\": False}),
    ],
)
def test_only_asterisk_and_question_mark_are_wildcards(spark, pattern, expected):
    assert evaluate(
        spark, "string", lambda text: matches_wildcard(text, pattern), expected
    ) == list(expected.values())


def test_local_time_truncates_to_seconds_and_rolls_over_at_local_midnight(spark):
    utc_timestamps = [
        "2015-08-31 17:00:00",
        "2015-08-31 16:59:59.999",
        "2024-03-09 19:30:00",
    ]
    local_timestamps = evaluate(
        spark,
        "timestamp",
        lambda ts: local_time(ts, "Asia/Ho_Chi_Minh"),
        [at(text).replace(tzinfo=UTC) for text in utc_timestamps],
    )
    assert local_timestamps == [
        at("2015-09-01 00:00:00"),
        at("2015-08-31 23:59:59"),
        at("2024-03-10 02:30:00"),
    ]


def test_epoch_seconds_preserve_wall_clock_time(spark):
    def extract_time_parts(ts):
        seconds = to_epoch_seconds(ts)
        return struct(
            from_epoch_seconds(seconds).alias("at"),
            date_of(seconds).alias("on"),
            hour_of(seconds).alias("hour"),
        )

    timestamps = [
        at("2024-03-10 02:30:00"),
        at("1969-12-31 23:59:59"),
        at("2099-01-01"),
    ]
    expected = [{"at": ts, "on": ts.date(), "hour": ts.hour} for ts in timestamps]
    assert evaluate(spark, "timestamp_ntz", extract_time_parts, timestamps) == expected


def test_clock_returns_local_time():
    assert Clock(at("2015-08-31 17:00:00.5+00:00")).now() == at("2015-09-01 00:00:00")
    assert Clock(at("2015-08-31 17:00:00")).today() == date(2015, 8, 31)


def test_image_name_treats_null_as_empty_string(spark):
    def build_image_name(ts):
        return image_name(lit("GATE1"), lit(None).cast("string"), ts)

    assert evaluate(
        spark, "timestamp_ntz", build_image_name, [at("2024-03-10 02:30:00")]
    ) == ["GATE1--20240310023000.jpg"]


@pytest.mark.parametrize(
    "expected",
    [
        "20150630|2015-06-30|2015/06/30|06/30/2015|30/06/2015|3|Tuesday|30|181|Weekday|27|June|6|Y"
        "|2|2015|2015-06|2015Q2|12|4|2015|2015-12|2015Q4",
        "20150701|2015-07-01|2015/07/01|07/01/2015|01/07/2015|4|Wednesday|1|182|Weekday|27|July|7|N"
        "|3|2015|2015-07|2015Q3|1|1|2016|2016-01|2016Q1",
        "20150831|2015-08-31|2015/08/31|08/31/2015|31/08/2015|2|Monday|31|243|Weekday|36|August|8|Y"
        "|3|2015|2015-08|2015Q3|2|1|2016|2016-02|2016Q1",
        "20160103|2016-01-03|2016/01/03|01/03/2016|03/01/2016|1|Sunday|3|3|Weekend|53|January|1|N"
        "|1|2016|2016-01|2016Q1|7|3|2016|2016-07|2016Q3",
        "20160229|2016-02-29|2016/02/29|02/29/2016|29/02/2016|2|Monday|29|60|Weekday|9|February|2|Y"
        "|1|2016|2016-02|2016Q1|8|3|2016|2016-08|2016Q3",
    ],
    ids=lambda row: row[:8],
)
def test_calendar_rows(spark, expected):
    day = date.fromisoformat(expected[:8])
    (row,) = collect_sorted_rows(build_calendar(spark, DateWindow(day, day)))
    assert "|".join(map(str, row)) == expected


def test_calendar_supports_negative_fiscal_offset(spark):
    day = date(2009, 7, 1)
    calendar_df = build_calendar(spark, DateWindow(day, day), fiscal_offset_months=-6)
    assert collect_sorted_rows(calendar_df, "fiscal_year_qtr") == [("2009Q1",)]


def test_calendar_is_empty_for_reversed_window(spark):
    assert build_calendar(
        spark, DateWindow(date(2015, 1, 9), date(2015, 1, 1))
    ).isEmpty()


@pytest.mark.parametrize(
    "days",
    [
        "2015-09-01 2015-08-30 2015-08-01 2015-09-30",
        "2015-09-15 2015-09-13 2015-08-01 2015-09-30",
        "2016-01-01 2015-12-30 2015-12-01 2016-01-31",
        "2016-02-01 2016-01-30 2016-01-01 2016-02-29",
        "2016-03-01 2016-02-28 2016-02-01 2016-03-31",
        "2016-03-31 2016-03-29 2016-02-01 2016-03-31",
    ],
)
def test_refresh_windows(days):
    as_of, daily_start, monthly_start, monthly_end = map(
        date.fromisoformat, days.split()
    )
    assert (
        daily_window(as_of)
        == daily_window(as_of, start=date(2000, 1, 1))
        == (daily_start, as_of)
    )
    assert monthly_window(as_of) == (monthly_start, monthly_end)


def test_calendar_formats_date_skipped_by_session_time_zone(spark):
    samoa_session = spark.newSession()
    day = date(2011, 12, 30)
    samoa_session.conf.set("spark.sql.session.timeZone", "Pacific/Apia")
    calendar_df = build_calendar(samoa_session, DateWindow(day, day))
    assert collect_sorted_rows(calendar_df, "date_name", "day_name_of_week") == [
        ("2011/12/30", "Friday")
    ]
