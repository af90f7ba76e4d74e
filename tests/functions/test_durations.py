import pytest
from pyspark.sql import functions as F

from stockpot.functions.durations import (
    difficulty,
    is_strict_duration,
    lenient_minutes,
    mean_minutes,
    strict_minutes,
)
from tests.support import evaluate

LENIENT_CASES = {
    "PT1H30M": 90,
    "PT90M": 90,
    "PT45S": 0.75,
    "P1DT2H": 120,
    "P1M": 1,
    "PT1.5H": 300,
    "PT1H2H": 60,
    "About Me: 7M": 7,
    "PT000000000000005M": 5,
    "PT40000000H": 2_400_000_000,
    "PT2147483647M": 2_147_483_647,
    "PT2147483648M": 0,
    "PT99999999999H5M": 5,
    "pt5m": 0,
    "PT٥M": 0,
    "PT": 0,
    "": 0,
    None: 0,
}


@pytest.mark.parametrize("ansi", [True, False])
def test_lenient_minutes_in_either_ansi_mode(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    assert evaluate(session, lenient_minutes, LENIENT_CASES) == LENIENT_CASES


def test_strict_minutes_parses_weeks_days_and_fractions(spark):
    expected = {
        "P1DT2H": 1560,
        "PT1.5H": 90,
        "PT0,5M": 0.5,
        "P2W": 20_160,
        "PT1H1M30S": 61.5,
    }
    assert evaluate(spark, strict_minutes, expected) == expected


def test_is_strict_duration_requires_full_match_and_ordered_components(spark):
    invalid = ["P", "PT", "P1DT", "PT5M1H", "PT5M\n", " PT5M", "pt5m", "PT.5M", "PT5"]
    expected = dict.fromkeys(
        ["P1Y", "P0D", "PT5M", "P1Y2M3W4DT5H6M7.5S"], True
    ) | dict.fromkeys(invalid, False)
    assert evaluate(spark, is_strict_duration, expected) == expected


def test_medium_difficulty_bounds_are_inclusive(spark):
    totals_df = spark.sql(
        "SELECT explode(array(0D, 29.99D, 30D, 60D, 60.01D, NULL)) AS total_cook_time"
    )
    default_labels = [label for (label,) in totals_df.select(difficulty()).collect()]
    assert default_labels == ["unknown", "easy", "medium", "medium", "hard", None]
    custom_labels = [
        label
        for (label,) in totals_df.select(
            difficulty(easy_below=20, hard_above=30)
        ).collect()
    ]
    assert custom_labels == ["unknown", "medium", "medium", "hard", "hard", None]


@pytest.mark.parametrize("partitions", [1, 7])
def test_mean_minutes_rounds_half_up_regardless_of_partitioning(spark, partitions):
    totals_df = spark.range(10, numPartitions=partitions).selectExpr(
        "IF(id < 3, 61, 60) / 60 AS total_cook_time"
    )
    assert totals_df.agg(F.round(mean_minutes(), 2)).first()[0] == 1.01
