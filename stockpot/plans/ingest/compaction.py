"""Small-file compaction for zones."""

from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from stockpot.functions.durations import sum_minutes
from stockpot.logs import stage
from stockpot.sources.tables import create_local_table
from stockpot.sources.zones import Zone

TARGET_FILE_BYTES = 100 * 2**20


def compact(zone: Zone, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each date partition that has more files than its size requires, preserving all rows.

    The rewrite does not read already compact partitions, and is safe to interrupt (see ``Zone.replace_days``).
    Returns each partition's record count, distinct url count and total minutes, read back after
    compaction, along with its file counts before and after.
    """
    with stage("compaction"):
        zone.finish_swaps()
        # Safe to collect: one row per execution date.
        file_stats = zone.file_counts().collect()
        target_counts = {
            row.execution_date: max(1, round(row.n_bytes / target_bytes))
            for row in file_stats
        }
        days_to_compact = [
            row.execution_date
            for row in file_stats
            if row.n_files > target_counts[row.execution_date]
        ]
        if days_to_compact:
            zone.replace_days(
                _repartition_for_compaction(
                    zone, {day: target_counts[day] for day in days_to_compact}
                ),
                days_to_compact,
            )
    files_before = create_local_table(
        zone.spark,
        [(row.execution_date, row.n_files) for row in file_stats],
        {"execution_date": "date", "files_before": "bigint"},
    )
    files_after = zone.file_counts().selectExpr(
        "execution_date", "n_files AS files_after"
    )
    record_stats = (
        zone.read()
        .groupBy("execution_date")
        .agg(
            expr("count(1) AS n_records"),
            expr("count(DISTINCT url) AS n_urls"),
            sum_minutes().alias("total_minutes"),
        )
    )
    return record_stats.join(files_before, "execution_date").join(
        files_after, "execution_date"
    )


def _repartition_for_compaction(
    zone: Zone, target_counts: dict[date, int]
) -> DataFrame:
    """Repartition each date's rows evenly into one task per output file, hashing on source file and row index."""
    task_offsets = accumulate(target_counts.values(), initial=0)
    task_ranges = create_local_table(
        zone.spark,
        [
            (day, count, offset)
            for (day, count), offset in zip(target_counts.items(), task_offsets)
        ],
        {"execution_date": "date", "n_files": "int", "first_task": "int"},
    )
    records = zone.read(target_counts).withColumn(
        "place", expr("hash(_metadata.file_name, _metadata.row_index)")
    )
    # Safe to broadcast: one row per execution date.
    joined = records.join(broadcast(task_ranges), "execution_date")
    return joined.repartitionById(
        sum(target_counts.values()), expr("first_task + pmod(place, n_files)")
    )
