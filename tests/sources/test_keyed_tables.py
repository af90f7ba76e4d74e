import pytest

from stockpot.session import temporary_setting
from stockpot.sources import keyed_tables
from stockpot.sources.keyed_tables import KeyedTable
from stockpot.sources.tables import create_local_table
from tests.support import assert_same_rows, physical_plan

SCHEMA = {"key": "string", "value": "bigint"}


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "a table"), SCHEMA, ["key"], max_updates=2)
    table.create(create_local_table(spark, [("a", 1), ("a", 2), ("b", 3)], SCHEMA))
    return table


def test_upsert_replaces_all_rows_for_matching_keys_across_snapshots(spark, table):
    for rows in ([("a", 4), ("c", 5)], [], [("c", None), ("c", 6)]):
        table.upsert(create_local_table(spark, rows, SCHEMA))
    assert_same_rows(table.read(), [("a", 4), ("b", 3), ("c", None), ("c", 6)])
    assert_same_rows(
        table.read(spark.sql("SELECT 'c' AS key")), [("c", None), ("c", 6)]
    )


def test_upsert_skips_already_applied_version(spark, table):
    for value in (7, 8):
        table.upsert(create_local_table(spark, [("a", value)], SCHEMA), version=5)
    assert table.version() == 5
    assert_same_rows(table.read(), [("a", 7), ("b", 3)])


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, table):
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(4).selectExpr(
                "'a' AS key", "IF(id = 3, raise_error('stopped'), id) AS value"
            )
        )
    assert_same_rows(table.read(), [("a", 1), ("a", 2), ("b", 3)])
    table.upsert(create_local_table(spark, [("a", 9)], SCHEMA))
    assert_same_rows(table.read(), [("a", 9), ("b", 3)])


def test_create_raises_if_table_exists(table):
    with pytest.raises(FileExistsError):
        table.create(table.read())


def test_read_shuffles_only_lookup_keys_and_not_stored_data(spark, table):
    table.upsert(create_local_table(spark, [("c", 5)], SCHEMA))
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        assert "Exchange" not in physical_plan(table.read())
        table_plan, keys_plan = physical_plan(
            table.read(spark.range(9).selectExpr("string(id) AS key"))
        ).split("Exchange")
    assert (table_plan.count("FileScan"), keys_plan.count("FileScan")) == (1, 0)
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("stockpot")
    ]


def test_small_upserts_compact_without_snapshot_rewrite_and_bucket_count_grows_with_table(
    spark, tmp_path, monkeypatch
):
    def make_batch(n_keys: int, value: int):
        return spark.range(n_keys).selectExpr(
            "md5(string(id)) AS key", f"{value} AS value"
        )

    def get_value_counts() -> list[tuple]:
        return sorted(
            KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
            .read()
            .groupBy("value")
            .count()
            .collect()
        )

    monkeypatch.setattr(keyed_tables, "BUCKET_BYTES", 100_000)
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], max_updates=2, min_buckets=2
    )
    table.create(make_batch(5000, 0))
    for version in (1, 2, 3):
        table.upsert(make_batch(4 - version, version))
    assert [folder.name[-10:] for folder in tmp_path.glob("*snapshot*")] == [
        "snapshot-2"
    ]
    assert get_value_counts() == [(0, 4997), (1, 1), (2, 1), (3, 1)]
    table.upsert(make_batch(4999, 4))
    assert max(tmp_path.iterdir()).name.endswith("snapshot-3")
    assert get_value_counts() == [(0, 1), (4, 4999)]
