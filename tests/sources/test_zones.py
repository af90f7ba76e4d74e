from datetime import date
from pathlib import Path

import pytest

from stockpot.sources.files import Folder
from stockpot.sources.tables import create_local_table
from stockpot.sources.zones import SchemaMismatchError, Zone
from tests.support import assert_same_rows

SCHEMA = {"name": "string", "execution_date": "date"}
FIRST, SECOND, THIRD = (date(2019, 11, day) for day in (1, 2, 3))
STORED_ROWS = [("a", FIRST), ("a", FIRST), (None, SECOND), ("c", THIRD)]


@pytest.fixture
def zone(spark, tmp_path):
    zone = Zone(spark, str(tmp_path / "a zone"), SCHEMA)
    zone.write_load(create_local_table(spark, STORED_ROWS, SCHEMA), "start")
    return zone


def test_empty_zone_is_readable(spark, tmp_path):
    zone = Zone(spark, str(tmp_path / "zone"), SCHEMA)
    assert dict(zone.read().dtypes) == SCHEMA
    zone.write_load(zone.read(), "nothing")
    assert zone.read().count() == 0


def test_write_load_overwrites_only_matching_load_id(spark, zone):
    for name in ("first attempt", "second attempt"):
        zone.write_load(create_local_table(spark, [(name, FIRST)], SCHEMA), "next")
    assert_same_rows(zone.read(), [*STORED_ROWS, ("second attempt", FIRST)])


def test_read_scans_only_requested_partitions(zone):
    partition_df = zone.read([SECOND, date(2000, 1, 1)])
    assert_same_rows(partition_df, [(None, SECOND)])
    assert all(f"execution_date={SECOND}" in file for file in partition_df.inputFiles())


def test_replace_days_preserves_other_partitions_and_matches_direct_parquet_read(
    spark, zone
):
    original_files = zone.read([THIRD]).inputFiles()
    zone.replace_days(
        create_local_table(spark, [("new", FIRST)], SCHEMA), [FIRST, SECOND]
    )
    assert zone.read([THIRD]).inputFiles() == original_files
    for df in (zone.read(), spark.read.parquet(zone.folder.path).select(*SCHEMA)):
        assert_same_rows(df, [("new", FIRST), ("c", THIRD)])


@pytest.mark.parametrize("moves_before_stop", range(4))
def test_interrupted_partition_swap_does_not_lose_or_duplicate_rows(
    zone, monkeypatch, moves_before_stop
):
    remaining_moves = iter(range(moves_before_stop))
    original_move_to = Folder.move_to

    def move_or_fail(folder, target):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move_to(folder, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_or_fail)
        zone.replace_days(zone.read([FIRST, SECOND]), [FIRST, SECOND])
    files_before_read = sorted(Path(zone.folder.path).rglob("*"))
    assert zone.days() == [FIRST, SECOND, THIRD]
    assert_same_rows(zone.read(), STORED_ROWS)
    assert_same_rows(zone.read([SECOND]), [(None, SECOND)])
    assert sorted(Path(zone.folder.path).rglob("*")) == files_before_read
    zone.finish_swaps()
    assert_same_rows(
        zone.spark.read.parquet(zone.folder.path).select(*SCHEMA), STORED_ROWS
    )


def test_check_schema_raises_on_mismatch(spark, zone):
    zone.check_schema()
    with pytest.raises(SchemaMismatchError):
        Zone(spark, zone.folder.path, SCHEMA | {"name": "double"}).check_schema()
