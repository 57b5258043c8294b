"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of ``yyyy-MM-dd`` components in a period label. Labels of one grain sort chronologically.
_LABEL_PARTS = {"DAY": 3, "MONTH": 2, "YEAR": 1}
GRAINS = ("HOUR", *_LABEL_PARTS)


def day_literal(day: date | None) -> Column:
    """Build a date literal. ``lit`` fails on years below 1000, which can occur in dirty data."""
    return F.lit(day and day.isoformat()).cast("date")


def year_to_date(year: Column) -> Column:
    """Return 1 January of the year, or null if the year is not between 1 and 9999."""
    return F.when(
        year.between(1, 9999), F.make_date(year.try_cast("int"), F.lit(1), F.lit(1))
    )


def parse_timestamp(text: Column, pattern: str | None = None) -> Column:
    """Parse a timestamp in ISO format or a Spark datetime ``pattern``. Invalid input fails the job."""
    parsed = (
        F.to_timestamp_ntz(text, F.lit(pattern))
        if pattern
        else text.try_cast("timestamp_ntz")
    )
    parse_error = F.raise_error(F.format_string("'%s' is no timestamp", text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to ``timestamp_ntz``, rounding down to microseconds."""
    seconds = (nanos - F.pmod(nanos, F.lit(1000))).cast("decimal(20, 0)") / 10**9
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def truncate_to_day(moment: Column) -> Column:
    """Truncate a date or timestamp to midnight, as ``timestamp_ntz``."""
    return moment.cast("date").cast("timestamp_ntz")


def whole_seconds(moment: Column) -> Column:
    """Truncate to whole seconds. Avoids ``date_trunc``, which uses the session time zone."""
    fraction = F.extract(F.lit("SECOND"), moment) - F.second(moment)
    return moment - F.make_dt_interval(secs=fraction)


def format_period(moment: Column, grain: str) -> Column:
    """Format a date or timestamp as an hour, day, month or year label, such as ``2024-03``."""
    if grain == "HOUR":
        hour = F.lpad(F.hour(moment.cast("timestamp_ntz")).cast("string"), 2, "0")
        return F.concat(format_period(moment, "DAY"), F.lit("T"), hour)
    return F.substring_index(
        moment.cast("date").cast("string"), "-", _LABEL_PARTS[grain]
    )


def truncate_to_month(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its calendar month."""
    return F.trunc(moment.cast("date"), "month")


def months_since_epoch(day: Column) -> Column:
    """Count calendar months since January 1970, for windows that must account for missing months."""
    return (F.year(day) - 1970) * 12 + F.month(day) - 1


def truncate_to_quarter(day: Column) -> Column:
    """Truncate a date to the first day of its calendar quarter."""
    return F.trunc(day, "quarter")


def quarter_number(day: Column) -> Column:
    """Count calendar quarters since Q1 1970."""
    return (F.year(day) - 1970) * 4 + F.quarter(day) - 1
