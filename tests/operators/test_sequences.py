import pytest

from stockpot.operators import sequences
from stockpot.operators.sequences import KeySequences, RunningAggregate
from tests.support import assert_same_rows, physical_plan, collect_rows


@pytest.fixture
def rows(spark, monkeypatch):
    """Return skewed data with half the rows on one hot key, tied times, and some null times and values."""
    monkeypatch.setattr(sequences, "ROWS_PER_SLICE", 50)
    return spark.range(4000).selectExpr(
        "id",
        "IF(id % 2 = 0, 'hot', string(id % 61)) AS key",
        "nullif(pmod(hash(id), 40), 0) AS time",
        "nullif(hash(id, 1) % 9, 3) AS value",
    )


@pytest.mark.parametrize("max_cuts", [0, 5, 1000])
def test_matches_native_window_functions(rows, monkeypatch, max_cuts):
    monkeypatch.setattr(sequences, "MAX_CUTS", max_cuts)
    key_sequences = KeySequences(rows, "key", ("time", "id"))
    result_df = key_sequences.with_running(
        key_sequences.with_previous(rows, ["value"]),
        total=RunningAggregate("sum", "value"),
        lowest=RunningAggregate("min", "id", "later"),
    )
    window = "PARTITION BY key ORDER BY time, id"
    expected_df = rows.selectExpr(
        "*",
        f"lag(value) OVER ({window}) AS previous_value",
        f"coalesce(sum(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS total",
        f"min(id) OVER ({window} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS lowest",
    )
    assert_same_rows(result_df.select(expected_df.columns), collect_rows(expected_df))


def test_hot_key_is_split_into_small_slices(rows):
    slice_sizes_df = (
        KeySequences(rows, "key", ("time", "id"))
        .with_slice(rows)
        .groupBy("key", "_slice")
        .count()
    )
    assert max(size for _, _, size in slice_sizes_df.collect()) < 400


def test_heavily_duplicated_row_is_deduplicated_before_windowing(rows):
    duplicated_df = rows.selectExpr(
        "*", "explode(sequence(0, IF(id = 100, 3000, id % 3))) AS copy"
    ).drop("copy")
    key_sequences = KeySequences(duplicated_df, "key", ("time", "id"))
    reduced_df = key_sequences.thinned(duplicated_df)
    assert reduced_df.filter("id = 100").count() == 1
    expected_df = rows.selectExpr(
        "*", "lag(id) OVER (PARTITION BY key ORDER BY time, id)"
    )
    assert_same_rows(
        key_sequences.with_previous(reduced_df, ["id"]), collect_rows(expected_df)
    )


def test_running_aggregate_materializes_input_to_avoid_recomputation(rows):
    result_df = KeySequences(rows, "key", ("time", "id")).with_running(
        rows, total=RunningAggregate("sum", "value")
    )
    assert "Range (" in physical_plan(rows)
    assert "Range (" not in physical_plan(result_df)
