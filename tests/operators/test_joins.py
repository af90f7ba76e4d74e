import pytest

from stockpot.operators.joins import lookup_join
from stockpot.sources.scratch import store_with_stats
from tests.support import assert_same_rows, physical_plan, collect_rows


@pytest.fixture
def rows(spark):
    return spark.range(600).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 != 0 THEN id END AS key"
    )


@pytest.fixture
def table(spark):
    return spark.range(0, 900, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_lookup_uses_salting_and_matches_plain_join(rows, table, how):
    result_df = lookup_join(rows, store_with_stats(table, "table"), "key", "id", how)
    assert "_salt" in physical_plan(result_df)
    assert_same_rows(result_df, collect_rows(rows.join(table, "key", how)))


def test_small_lookup_is_broadcast_based_on_size_stats(rows, table):
    table_with_stats = store_with_stats(table, "table")
    assert (table_with_stats.n_rows, table_with_stats.n_bytes) == (450, 450 * 32)
    assert "Exchange hashpartitioning" not in physical_plan(
        lookup_join(rows, table_with_stats, "key", "id")
    )
