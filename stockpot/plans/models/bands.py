"""Fit difficulty bands to observed cooking times, for comparison with the 30- and 60-minute thresholds."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import exp, expr

from stockpot.functions.durations import difficulty
from stockpot.operators.preprocess import filter_timed_records
from stockpot.sources.scratch import store
from stockpot.sources.tables import read_table


def fitted_difficulty_bands(
    spark: SparkSession, data_dir: str, max_iterations: int = 100
) -> DataFrame:
    """Fit the difficulty bands by k-means on log total time, initialized from the standard bands.

    The archive is scanned once and aggregated to a count per distinct time, which the iterations reuse.
    ``typical_minutes`` is a band's geometric mean. Bands that become empty are dropped.
    """
    records = filter_timed_records(read_table(spark, data_dir, "recipe_archive"))
    time_counts = store(
        records.groupBy("total_cook_time").agg(expr("count(1) AS n")), "time-counts"
    )
    bands = _summarize_bands(time_counts, difficulty())
    sizes = None
    for _ in range(max_iterations):
        # Collects at most three rows. Bands are intervals, so unchanged sizes imply convergence.
        current_bands = sorted(bands.collect(), key=lambda band: band.centre)
        previous_sizes = sizes
        sizes = [(band.difficulty, band.n_records) for band in current_bands]
        if sizes == previous_sizes or len(current_bands) < 2:
            break
        bands = _summarize_bands(time_counts, _nearest_band(current_bands))
    return bands.withColumn("typical_minutes", exp("centre")).drop("centre")


def _summarize_bands(time_counts: DataFrame, band: Column) -> DataFrame:
    return time_counts.groupBy(band.alias("difficulty")).agg(
        expr("sum(n) AS n_records"),
        expr("min(total_cook_time) AS min_minutes"),
        expr("max(total_cook_time) AS max_minutes"),
        expr("sum(n * ln(total_cook_time)) / sum(n) AS centre"),
    )


def _nearest_band(bands: list[Row]) -> Column:
    """Return the label of the band with the nearest centroid, breaking ties toward the easier band."""
    when_clauses = (
        f"WHEN ln(total_cook_time) <= {(easier.centre + harder.centre) / 2}D THEN '{easier.difficulty}'"
        for easier, harder in pairwise(bands)
    )
    return expr(f"CASE {' '.join(when_clauses)} ELSE '{bands[-1].difficulty}' END")
