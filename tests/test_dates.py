from datetime import UTC, date, datetime

from buyerpulse.functions import dates
from tests.support import evaluate_expression, settings

PARSEABLE_DATES = {
    "2022-09-15": date(2022, 9, 15),
    "2022-09-15 23:59:59": date(2022, 9, 15),
    "09/15/2022": date(2022, 9, 15),
    "\u00a0 9/5/2022 3:05:00 PM\n": date(2022, 9, 5),
    "10-09-2022": date(2022, 10, 9),
    "15-09-2022": date(2022, 9, 15),
    "13/1/2022 12:00:00 AM": date(2022, 1, 13),
    "02/29/2024": date(2024, 2, 29),
    "May 12, 2023": date(2023, 5, 12),
    " SEPT 4 2023 ": date(2023, 9, 4),
    "december 31 2261": date(2261, 12, 31),
    "1678-01-01": date(1678, 1, 1),
}
UNPARSEABLE_DATES = [
    *(
        None,
        "",
        " ",
        "--",
        "soon",
        "2022",
        "2022-9-15",
        "2022-09-15T00:00:00",
        "09/15-2022",
        "9/15/22",
    ),
    *(
        "02/29/2023",
        "13/13/2022",
        "00/10/2022",
        "2022-13-01",
        "2022-09-15 24:00:00",
        "9/15/2022 13:05:00 PM",
    ),
    *(
        "1677-12-31",
        "Jan 1, 2262",
        "February 30, 2024",
        "May  12, 2023",
        "Mayo 12, 2023",
        "on May 12, 2023",
    ),
    *("०९/१५/२०२२", "09/15/2022\nlater"),
]


def test_parse_day_detects_format_per_value(spark):
    actual = evaluate_expression(
        spark, dates.parse_day, [*PARSEABLE_DATES, *UNPARSEABLE_DATES]
    )
    assert dict(
        zip([*PARSEABLE_DATES, *UNPARSEABLE_DATES], actual, strict=True)
    ) == PARSEABLE_DATES | dict.fromkeys(UNPARSEABLE_DATES)


def test_export_dates(spark):
    cases = {
        "09/15/2022": "15-09-2022",
        "15-09-2022": "15-09-2022",
        "10-09-2022": "09-10-2022",
        "Reviewed on May\u00a0 12,\t2023.": "12-05-2023",
        "Batch 12, 2023 of May 1, 2023": "Batch 12, 2023 of May 1, 2023",
        "éMay 12, 2023": "éMay 12, 2023",
        "May 12, 20234": "May 12, 20234",
        " soon ": "soon",
        None: "",
    }
    assert evaluate_expression(spark, dates.export_date, list(cases)) == list(
        cases.values()
    )


def test_weeks_start_on_monday_and_end_on_sunday(spark):
    days = [date(2024, 1, 7), date(2024, 1, 8), date(1969, 12, 31)]
    assert evaluate_expression(spark, dates.week_start, days, "date") == [
        date(2024, 1, 1),
        date(2024, 1, 8),
        date(1969, 12, 29),
    ]
    assert evaluate_expression(spark, dates.week_end, days, "date") == [
        date(2024, 1, 7),
        date(2024, 1, 14),
        date(1970, 1, 4),
    ]


def test_published_day_uses_utc_regardless_of_session_timezone(spark):
    cases = {
        "2024-10-18T23:16:11Z": date(2024, 10, 18),
        " 2024-10-18T02:16:11.123456789+05:30 ": date(2024, 10, 17),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
        "2024-10-18T10:16:11": None,
        "2024-02-30T10:16:11Z": None,
        "yesterday": None,
    }
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert evaluate_expression(spark, dates.published_day, list(cases)) == list(
            cases.values()
        )


def test_from_epoch_seconds_preserves_microseconds_and_rejects_out_of_range_years(
    spark,
):
    actual = evaluate_expression(
        spark,
        dates.from_epoch_seconds,
        [1700000000.000001, -0.5, 1e18, -1e300, float("nan")],
        "double",
    )
    timestamps = [
        datetime(2023, 11, 14, 22, 13, 20, 1, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    assert actual == [*timestamps, None, None, None]
