"""Recipe state: latest versions, point-in-time snapshots and history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from stockpot.functions.durations import (
    DIFFICULTIES,
    difficulty,
    lenient_minutes,
    mean_minutes_from_seconds,
    minutes_to_seconds,
)
from stockpot.functions.text import clean_text, fingerprint
from stockpot.logs import stage
from stockpot.operators.preprocess import process_fields, with_difficulty
from stockpot.operators.sequences import RunningAggregate
from stockpot.operators.versions import (
    IS_VERSION,
    filter_valid_versions,
    build_version_sequences,
)
from stockpot.schema import CONTENT_FIELDS, TIME_FIELDS
from stockpot.sources.scratch import new_scratch_path
from stockpot.sources.tables import read_table


def latest_recipe_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's latest version by edit time, with its difficulty and version count."""
    versions = filter_valid_versions(
        read_table(spark, data_dir, "recipe_changes"), ["name", *TIME_FIELDS]
    ).distinct()
    latest = versions.groupBy("url").agg(
        expr("max(struct(changed_at, event_id, name, cook_time, prep_time)) AS last"),
        expr("count(1) AS n_versions"),
    )
    return with_difficulty(latest.select("url", "last.*", "n_versions")).select(
        "url",
        "event_id",
        "changed_at",
        clean_text("name").alias("name"),
        "total_cook_time",
        "difficulty",
        "n_versions",
    )


def build_time_periods(changes: DataFrame) -> DataFrame:
    """Collapse each recipe's versions into numbered validity periods with constant cook and prep times."""
    sequences = build_version_sequences(changes)
    parsed = changes.withColumns(
        {field: lenient_minutes(field) for field in TIME_FIELDS}
    )
    versions = sequences.with_previous(
        sequences.thinned(filter_valid_versions(parsed, TIME_FIELDS)), TIME_FIELDS
    )
    period_starts = versions.filter(
        "NOT (cook_time <=> previous_cook_time AND prep_time <=> previous_prep_time)"
    )
    periods = sequences.with_running(
        period_starts,
        periods_before=RunningAggregate("sum", "1"),
        valid_to=RunningAggregate("min", "changed_at", over="later"),
    )
    return periods.withColumn("total_cook_time", expr("cook_time + prep_time")).select(
        "url",
        expr("periods_before + 1 AS period_no"),
        "event_id",
        expr("changed_at AS valid_from"),
        "valid_to",
        *TIME_FIELDS,
        difficulty().alias("difficulty"),
    )


def recipe_time_history(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each recipe's cooking times to a new table and read it back."""
    history = build_time_periods(read_table(spark, data_dir, "recipe_changes"))
    table_path = table_path or new_scratch_path(spark, "time-history")
    with stage("time history"):
        history.write.parquet(table_path)
    return spark.read.schema(history.schema).parquet(table_path)


def catalog_snapshot_diff(
    spark: SparkSession, data_dir: str, old_day: date, new_day: date
) -> DataFrame:
    """Return the recipes added or changed between two start-of-day snapshots, based on event arrival time.

    A single aggregation computes both snapshots, and versions are compared by content fingerprint.
    """
    if old_day > new_day:
        raise ValueError(f"the old day {old_day} is after the new day {new_day}")
    changes = read_table(spark, data_dir, "recipe_changes")
    arrived_changes = changes.filter(
        f"{IS_VERSION} AND arrived_at < TIMESTAMP_NTZ '{new_day}'"
    )
    versions = process_fields(arrived_changes).withColumn(
        "content", fingerprint(*CONTENT_FIELDS)
    )
    latest = "max(struct(changed_at, event_id, total_cook_time, content))"
    snapshots = versions.groupBy("url").agg(
        expr(f"{latest} FILTER (WHERE arrived_at < TIMESTAMP_NTZ '{old_day}') AS old"),
        expr(f"{latest} AS new"),
    )
    return snapshots.filter("NOT old.content <=> new.content").selectExpr(
        "url",
        "IF(old IS NULL, 'added', 'changed') AS change_kind",
        "old.event_id AS old_event_id",
        "new.event_id AS new_event_id",
        "old.total_cook_time AS old_total_cook_time",
        "new.total_cook_time AS new_total_cook_time",
    )


def daily_available_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recipe count and average cooking time per difficulty for each day with an edit.

    To avoid expanding to one row per recipe per day, each edit is subtracted from its old difficulty
    and added to its new one. The daily totals are running sums of these deltas.
    """
    deltas = _to_difficulty_deltas(_get_daily_states(spark, data_dir))
    daily_deltas = deltas.groupBy("report_day").agg(
        *(
            expr(f"sum(IF(difficulty = '{level}', {measure}, 0)) AS {measure}_{level}")
            for level in DIFFICULTIES
            for measure in ("recipes", "seconds")
        )
    )
    # The unpartitioned window is safe: there is only one row per day.
    running_sums = (
        f"sum({name}) OVER (ORDER BY report_day) AS {name}"
        for name in daily_deltas.columns[1:]
    )
    totals = daily_deltas.selectExpr("report_day", *running_sums)
    stack_args = ", ".join(
        f"'{level}', recipes_{level}, seconds_{level}" for level in DIFFICULTIES
    )
    return (
        totals.selectExpr(
            "report_day",
            f"stack({len(DIFFICULTIES)}, {stack_args}) AS (difficulty, n_recipes, seconds)",
        )
        .filter("report_day IS NOT NULL AND n_recipes > 0")
        .withColumn(
            "avg_total_cooking_time",
            mean_minutes_from_seconds(expr("double(seconds)"), col("n_recipes")),
        )
        .drop("seconds")
    )


def _get_daily_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recipe's end-of-day total time for each day it was edited. Archive rows have a null day."""
    changes = with_difficulty(
        read_table(spark, data_dir, "recipe_changes").filter(IS_VERSION)
    )
    archive = with_difficulty(
        read_table(spark, data_dir, "recipe_archive").filter("url != ''")
    )
    versions = changes.selectExpr(
        "url",
        "date(changed_at) AS report_day",
        "struct(changed_at, event_id) AS recency",
        "total_cook_time",
    ).union(
        archive.selectExpr(
            "url",
            "NULL",
            "struct(CAST(arrival_date AS TIMESTAMP_NTZ), record_id)",
            "total_cook_time",
        )
    )
    return versions.groupBy("url", "report_day").agg(
        expr("max_by(total_cook_time, recency) AS total_cook_time")
    )


def _to_difficulty_deltas(states: DataFrame) -> DataFrame:
    """Convert each state into a +1 delta for its difficulty and a -1 delta for the previous state's."""
    # Skew is bounded: each url has at most one row per day, however often it was edited.
    lagged = states.withColumn(
        "ended",
        expr("lag(total_cook_time) OVER (PARTITION BY url ORDER BY report_day)"),
    )
    deltas = lagged.selectExpr(
        "report_day",
        "stack(2, 1, total_cook_time, -1, ended) AS (recipes, total_cook_time)",
    )
    # Use decimals so that subtracting an extreme duration leaves no floating-point error.
    seconds = (minutes_to_seconds() * col("recipes")).cast("decimal(18, 0)")
    return deltas.filter("total_cook_time IS NOT NULL").withColumns(
        {"difficulty": difficulty(), "seconds": seconds}
    )
