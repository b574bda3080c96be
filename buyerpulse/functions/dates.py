"""Multi-format date parsing and calendar bucketing, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    date_format,
    date_from_unix_date,
    find_in_set,
    floor,
    last_day,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    rint,
    substring,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
)

from buyerpulse.functions.columns import ColumnOrName, seeded_choice
from buyerpulse.functions.text import SPACE_RUN, or_empty, squeeze_spaces, trimmed

_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_MONTHS = [month[:3] for month in _MONTHS]

# Matches the years 1678 to 2261; review dates outside this range are treated as typos.
_YEAR = r"(167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"
_TIME_24 = r"(?: (?:[01]?\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_TIME_12 = r"(?: (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M)?"
_PADDING = f"(?:{SPACE_RUN})?"

_MONTH_FIRST = rf"(0?[1-9]|1[0-2])([/-])(\d\d?)\2{_YEAR}{_TIME_12}"
_YEAR_FIRST = rf"{_YEAR}-(\d\d)-(\d\d){_TIME_24}"
_DAY_FIRST = rf"(\d\d)([/-])(\d\d?)\9{_YEAR}{_TIME_12}"
# One replacement normalizes all three formats to year-month-day, since unmatched capture groups are empty.
_NUMERIC_DATE = (
    rf"(?s)^(?:{_PADDING}(?:{_MONTH_FIRST}|{_YEAR_FIRST}|{_DAY_FIRST}){_PADDING}\z|.*)"
)
_YMD_REPLACEMENT = "$4$5$11-$1$6$10-$3$7$8"

_MONTH_NAME_DATE = (
    rf"(?i)^(?:{'|'.join([*_MONTHS, 'sept', *_SHORT_MONTHS])}) (\d\d?),? {_YEAR}\z"
)
_WORD_CHAR = r"[\p{L}\p{N}_]"
_DATE_IN_SENTENCE = rf"(?<!{_WORD_CHAR})[A-Za-z]{{3,9}}{SPACE_RUN}\d\d?,?{SPACE_RUN}\d{{4}}(?!{_WORD_CHAR})"
_ISO_TIMESTAMP = r"^(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?(?:Z|[+-]\d\d:[0-5]\d)\z"

_SECONDS_PER_DAY = 86_400
_EPOCH_SECOND_OF_YEAR_1 = -62_135_596_800
_EPOCH_SECOND_OF_YEAR_10000 = 253_402_300_800


def _normalize_month_name_date(text: Column) -> Column:
    """Convert 'May 12, 2023' to '2023-5-12'; return null for any other format."""
    month = find_in_set(lower(substring(text, 1, 3)), lit(",".join(_SHORT_MONTHS)))
    normalized = regexp_replace(
        text, _MONTH_NAME_DATE, concat(lit("$2-"), month.cast("string"), lit("-$1"))
    )
    return when(text.rlike(_MONTH_NAME_DATE), normalized)


def parse_day(text: ColumnOrName) -> Column:
    """Parse the entire string as a date, returning null on failure.

    Accepts '2022-09-15', '9/15/2022' and '09-15-2022', each with an optional time, and 'Sept 15, 2022'.
    Numeric dates are parsed month first unless the first number cannot be a month.
    """
    numeric_date = nullif(
        regexp_replace(text, _NUMERIC_DATE, _YMD_REPLACEMENT), lit("--")
    )
    return coalesce(numeric_date, _normalize_month_name_date(trimmed(text))).try_cast(
        "date"
    )


def extract_date(text: ColumnOrName) -> Column:
    """Like `parse_day`, but also reads the first date inside a sentence: 'Reviewed on May 12, 2023'."""
    date_text = squeeze_spaces(regexp_extract(text, _DATE_IN_SENTENCE, 0))
    return coalesce(
        parse_day(text), _normalize_month_name_date(date_text).try_cast("date")
    )


def export_date(text: ColumnOrName) -> Column:
    """Format a date string as dd-MM-yyyy. Unparseable text is returned trimmed, and null becomes ''.

    Not idempotent: its output would be parsed month first, so apply it only once, at export.
    """
    return coalesce(
        date_format(extract_date(text), "dd-MM-yyyy"), trimmed(or_empty(text))
    )


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def subtract_days(instant: ColumnOrName, days: int) -> Column:
    """Subtract exactly `days` * 24 hours from a timestamp, ignoring DST changes in the session time zone."""
    return timestamp_micros(unix_micros(instant) - days * _SECONDS_PER_DAY * 1_000_000)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """An ISO 8601 instant that states its zone, such as '2024-10-18T10:16:11+05:30'; null for any other text."""
    value = trimmed(text)
    return when(value.rlike(_ISO_TIMESTAMP), value).try_cast("timestamp")


def published_day(text: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp parsed with `parse_iso_timestamp`."""
    return utc_day(parse_iso_timestamp(text))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp with microsecond precision; return null outside the years 1 to 9999."""
    whole_seconds = floor(seconds)
    micros = whole_seconds * 1_000_000 + rint((seconds - whole_seconds) * 1e6).cast(
        "bigint"
    )
    in_range = (seconds >= _EPOCH_SECOND_OF_YEAR_1) & (
        seconds < _EPOCH_SECOND_OF_YEAR_10000
    )
    return when(in_range, timestamp_micros(micros))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(day, "week")


def week_end(day: ColumnOrName) -> Column:
    """Return the Sunday on or after the date."""
    return date_add(week_start(day), 6)


def month_start(day: ColumnOrName) -> Column:
    return trunc(day, "month")


def month_end(day: ColumnOrName) -> Column:
    return last_day(day)


def random_date(
    start: date, end: date, seed: int, *key_columns: ColumnOrName
) -> Column:
    """Sample a date uniformly from `start` to `end` inclusive, deterministically for a given seed and row key."""
    return date_add(
        lit(start),
        seeded_choice((end - start).days + 1, seed, lit("day"), *key_columns),
    )
