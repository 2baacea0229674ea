"""Date parsing and calendar expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MONTH_FIRST_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d\d(?:\d\d)?\z"
_YEAR_FIRST_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_date(text: Column) -> Column:
    """Parse a date in M/d/yyyy, M/d/yy (year 20yy) or yyyy-MM-dd format; return null otherwise.

    The string is normalized and cast once, which is independent of the session's time parser policy
    and avoids throwing an exception for each format tried.
    """
    year = F.lpad(F.substring_index(text, "/", -1), 4, "20")
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    return (
        F.when(
            text.rlike(_MONTH_FIRST_PATTERN), F.concat(year, F.lit("-"), month_and_day)
        )
        .when(text.rlike(_YEAR_FIRST_PATTERN), text)
        .try_cast("date")
    )


def calendar_fields(date: Column | str) -> dict[str, Column]:
    """Return the ``month`` (1 to 12) and ISO ``week`` (1 to 53) of a date."""
    return {"month": F.month(date), "week": F.weekofyear(date)}


def iso_year(date: Column | str) -> Column:
    """Return the ISO week-numbering year of a date."""
    return F.extract(F.lit("YEAROFWEEK"), date)


def date_key(date: Column) -> Column:
    """Format a date for the JSON report, e.g. ``2021-03-01 00:00:00``."""
    return F.concat(date.cast("string"), F.lit(" 00:00:00"))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to epoch microseconds, regardless of session time zone."""
    elapsed = timestamp.cast("timestamp_ntz") - F.expr("TIMESTAMP_NTZ'1970'")
    return (elapsed.cast("decimal(20, 6)") * 1_000_000).cast("bigint")
