"""ISO 8601 duration parsing, difficulty classification and duration aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from stockpot.functions.expressions import quoted

EASY_BELOW_MINUTES = 30
HARD_ABOVE_MINUTES = 60
KNOWN_DIFFICULTIES = ("easy", "medium", "hard")
DIFFICULTIES = ("unknown", *KNOWN_DIFFICULTIES)

_AMOUNT_PATTERN = "([0-9]++(?:[.,][0-9]++)?)"
_DATE_PARTS = "".join(f"(?:{_AMOUNT_PATTERN}{unit})?" for unit in "YMWD")
_TIME_PARTS = "".join(f"(?:{_AMOUNT_PATTERN}{unit})?" for unit in "HMS")
_STRICT_DURATION_PATTERN = rf"\AP(?=.){_DATE_PARTS}(?:T(?=.){_TIME_PARTS})?\z"
_STRICT_GROUPS = ("years", "months", "weeks", "days", "hours", "minutes", "seconds")
_PLAIN_DURATION_PATTERN = (
    r"\AP(?:0D)?T(?=.)(?:[0-9]{1,6}H)?(?:[0-9]{1,6}M)?(?:[0-9]{1,6}S)?\z"
)


def _lenient_minutes_sql(column: str) -> str:
    text = quoted(column)

    def component_sql(unit: str) -> str:
        # The leading zero keeps an empty match castable: a failed try_cast costs an exception per row.
        digits = f"concat('0', regexp_extract({text}, '(?<![0-9])([0-9]++){unit}', 1))"
        return (
            f"IF(contains({text}, '{unit}'), coalesce(try_cast({digits} AS INT), 0), 0)"
        )

    return f"({component_sql('H')} * 60D + {component_sql('M')} + {component_sql('S')} / 60D)"


def lenient_minutes(column: str) -> Column:
    """Parse a duration into minutes without raising errors or returning null.

    Hours, minutes and seconds are the first digits directly before an uppercase H, M and S. A component
    that is missing or overflows 32 bits counts as 0. Days and fractions are not supported, so ``P1DT2H``
    returns 120 and ``PT1.5H`` returns 300; use ``strict_minutes`` for the correct value.
    """
    return expr(_lenient_minutes_sql(column))


def total_minutes(
    cook_time_col: str = "cook_time", prep_time_col: str = "prep_time"
) -> Column:
    """Sum the raw cook and prep durations in minutes. A total of 0 means there is no usable duration."""
    return expr(
        f"{_lenient_minutes_sql(cook_time_col)} + {_lenient_minutes_sql(prep_time_col)}"
    )


def difficulty(
    minutes_col: str = "total_cook_time",
    easy_below: float = EASY_BELOW_MINUTES,
    hard_above: float = HARD_ABOVE_MINUTES,
) -> Column:
    """Classify total minutes as unknown (0), easy, medium or hard. Medium includes both thresholds."""
    total = quoted(minutes_col)
    return expr(f"""CASE WHEN {total} = 0 THEN 'unknown'
                 WHEN {total} < {easy_below} THEN 'easy'
                 WHEN {total} <= {hard_above} THEN 'medium'
                 WHEN {total} > {hard_above} THEN 'hard' END""")


def _strict_part_sql(column: str, unit: str) -> str:
    amount = f"regexp_extract({quoted(column)}, r'{_STRICT_DURATION_PATTERN}', {_STRICT_GROUPS.index(unit) + 1})"
    return f"CAST(concat('0', replace({amount}, ',', '.')) AS DOUBLE)"


def is_plain_duration(column: str) -> Column:
    """Check whether a duration has only whole hours, minutes and seconds, so lenient and strict parsing agree."""
    return col(column).rlike(_PLAIN_DURATION_PATTERN)


def is_strict_duration(column: str) -> Column:
    """Check whether the entire string is a valid ISO 8601 duration."""
    return col(column).rlike(_STRICT_DURATION_PATTERN)


def has_calendar_part(column: str) -> Column:
    """Check whether a valid duration has nonzero years or months, which have no fixed length."""
    return expr(
        f"{_strict_part_sql(column, 'years')} + {_strict_part_sql(column, 'months')} > 0"
    )


def strict_minutes(column: str) -> Column:
    """Convert the weeks, days, hours, minutes and seconds of a valid duration to total minutes."""
    weeks, days, hours, minutes, seconds = (
        _strict_part_sql(column, unit) for unit in _STRICT_GROUPS[2:]
    )
    return expr(
        f"{weeks} * 10080 + {days} * 1440 + {hours} * 60 + {minutes} + {seconds} / 60"
    )


def minutes_to_seconds(minutes_col: str = "total_cook_time") -> Column:
    """Convert minutes back to whole seconds.

    Whole numbers sum without floating-point error, so totals are independent of partitioning and
    batching, and a mean exactly halfway between two rounded values is always rounded up.
    """
    return expr(f"rint({quoted(minutes_col)} * 60)")


def sum_minutes(minutes_col: str = "total_cook_time") -> Column:
    """Aggregate function: return the total minutes, summed as whole seconds."""
    return F.sum(minutes_to_seconds(minutes_col)) / 60


def mean_minutes(minutes_col: str = "total_cook_time") -> Column:
    """Aggregate function: return the mean of the non-null minutes, summed as whole seconds."""
    return mean_minutes_from_seconds(
        F.sum(minutes_to_seconds(minutes_col)), F.count(minutes_col)
    )


def mean_minutes_from_seconds(total_seconds: Column, count: Column) -> Column:
    """Compute mean minutes from ``total_seconds`` over ``count`` recipes, or null if ``count`` is 0."""
    return try_divide(total_seconds, count * 60)
