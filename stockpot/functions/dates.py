"""Publication date parsing and TIMESTAMP_NTZ arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from stockpot.functions.expressions import quoted

MICROS_PER_SECOND = 1_000_000

_LEADING_DATE_PATTERN = "^ *+(?!0++-)([0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2})(?![0-9])"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def lenient_date(column: str) -> Column:
    """Parse a leading year-month-day date, ignoring any trailing text.

    Returns null for other formats, year 0 and invalid dates. Short years are not expanded, so 13 is not 2013.
    """
    # Spark parses years of four to seven digits, so prepending three zeros makes every matched year parseable.
    return expr(
        f"try_to_date(concat('000', regexp_extract({quoted(column)}, '{_LEADING_DATE_PATTERN}', 1)))"
    )


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to microseconds since the Unix epoch."""
    return expr(f"({quoted(timestamp_col)} - {_EPOCH}) DIV INTERVAL '0.000001' SECOND")


def floor_to_hour(timestamp_col: str, every: int = 1) -> Column:
    """Round a TIMESTAMP_NTZ down to an hour of the day that is a multiple of ``every``."""
    ts = quoted(timestamp_col)
    return expr(
        f"CAST(date({ts}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({ts}) - hour({ts}) % {every})"
    )
