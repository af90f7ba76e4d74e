from datetime import date
from pathlib import Path

import pytest

from stockpot.plans.ingest.archive_zone import ARCHIVE_RECORD_SCHEMA, process_archive
from stockpot.plans.ingest.compaction import compact
from stockpot.sources.tables import read_table
from stockpot.sources.zones import Zone
from tests.support import assert_same_rows, collect_rows, fetch_sql_rows


@pytest.fixture
def zone(spark, odd_tables, tmp_path):
    """Return a zone with the archive loaded three times."""
    zone = Zone(spark, str(tmp_path / "zone"), ARCHIVE_RECORD_SCHEMA)
    for load_id in "abc":
        zone.write_load(
            process_archive(read_table(spark, odd_tables, "recipe_archive")), load_id
        )
    return zone


def test_small_partitions_are_compacted_to_one_file_without_data_loss(zone, odd_tables):
    original_rows = collect_rows(zone.read())
    summary_sql = "SELECT arrival_date, 3 * count(*), count(DISTINCT url), 3 * sum(total_cook_time), 3, 1 FROM archive"
    assert_same_rows(
        compact(zone),
        fetch_sql_rows(odd_tables, f"{summary_sql} GROUP BY arrival_date"),
    )
    assert_same_rows(zone.read(), original_rows)

    compacted_files = sorted(zone.read().inputFiles())
    compact(zone)
    assert sorted(zone.read().inputFiles()) == compacted_files


def test_large_partition_is_split_by_target_file_size(zone):
    partition_stats = zone.file_counts().first()
    summary = (
        compact(zone, target_bytes=partition_stats.n_bytes // 2)
        .filter(f"execution_date = '{partition_stats.execution_date}'")
        .first()
    )
    assert (summary.files_before, summary.files_after) == (3, 2)


def test_compaction_counts_and_removes_empty_files(zone):
    day = date(2020, 1, 1)
    for load_id, n_rows in (("full", 1), ("empty", 0), ("also-empty", 0)):
        zone.write_day(zone.read().limit(n_rows), day, load_id)
    summary_df = (
        compact(zone)
        .filter(f"execution_date = '{day}'")
        .select("n_records", "files_before", "files_after")
    )
    assert collect_rows(summary_df) == [(1, 3, 1)]
    assert (
        len(list(Path(zone.folder.path).glob(f"execution_date={day}/*/*.parquet"))) == 1
    )
