"""Strict date parsing, integer date keys and UTC calendar arithmetic."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)\d{4}"

# ISO 8601 UTC timestamp as used in JSON documents, e.g. 2025-03-01T00:00:00Z.
UTC_TIMESTAMP_PATTERN = (
    rf"\A{_YEAR_PATTERN}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
)

ISO_DATE_FORMAT = "YYYY-MM-DD"

# Date formats used in point-of-sale exports. Month-first formats never occur.
POS_DATE_FORMATS = (ISO_DATE_FORMAT, "DD-MM-YYYY", "DD/MM/YYYY")


def _parse_with_format(text: Column, fmt: str, padded: bool) -> Column:
    separator = fmt.lstrip("YMD")[0]
    fields = fmt.split(separator)
    day_month_pattern = r"\d\d" if padded else r"\d\d?"
    pattern = re.escape(separator).join(
        _YEAR_PATTERN if name == "YYYY" else day_month_pattern for name in fields
    )

    def take_fields(value: Column, count: int) -> Column:
        return F.substring_index(value, separator, count)

    # Reordering and casting is faster than parsing with a datetime pattern, and uses no time zone.
    iso_text = text
    if fmt != ISO_DATE_FORMAT:
        parts = dict(
            zip(
                fields,
                (
                    take_fields(text, 1),
                    take_fields(take_fields(text, 2), -1),
                    take_fields(text, -1),
                ),
            )
        )
        iso_text = F.concat_ws("-", parts["YYYY"], parts["MM"], parts["DD"])
    return F.when(text.rlike(rf"\A{pattern}\z"), iso_text.try_cast("date"))


def parse_date(
    text: Column, forms: Sequence[str] = POS_DATE_FORMATS, *, padded: bool = False
) -> Column:
    """Parse ``text`` with the first format that fully matches a valid date, or return null.

    Years must have four digits. Days and months may have one digit unless ``padded`` is set.
    """
    return F.coalesce(*(_parse_with_format(text, fmt, padded) for fmt in forms))


def date_form(text: Column, forms: Sequence[str] = POS_DATE_FORMATS) -> Column:
    """Return the first format that parses ``text`` as a valid date, or null."""
    return F.coalesce(
        *(F.when(parse_date(text, [fmt]).isNotNull(), fmt) for fmt in forms)
    )


def instant_text(instant: datetime) -> str:
    """Format a datetime as an ISO 8601 UTC string."""
    return instant.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def date_key(date_col: Column) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_key(date_key_col: Column) -> Column:
    """Extract the yyyyMM part of a date key."""
    return F.floor(date_key_col / 100).cast("int")


def month_name(date_col: Column) -> Column:
    """Return the full English month name of a date."""
    return F.date_format(date_col, "MMMM")


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds, unaffected by daylight saving time."""
    return F.unix_micros(end) - F.unix_micros(start)


def bucket_start(instant: Column, width: timedelta) -> Column:
    """Floor a timestamp to the start of its time bucket. Buckets are aligned to the Unix epoch."""
    if width <= timedelta(0):
        raise ValueError(f"a time bucket must have a positive width, not {width}")
    epoch_micros = F.unix_micros(instant)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(width)))
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    one_day = timedelta(days=1)
    epoch_days = (
        F.unix_seconds(bucket_start(instant, one_day)) / one_day.total_seconds()
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def utc_week_start(instant: Column) -> Column:
    """Return the Monday that starts the timestamp's week in UTC."""
    return F.trunc(utc_date(instant), "week")
