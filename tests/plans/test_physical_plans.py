"""Check the physical plan properties that determine job performance on large tables."""

import re

import pytest

from stockpot.cli.commands import COMMANDS
from stockpot.operators import itemsets
from stockpot.operators.difficulty import ingredient_report
from stockpot.operators.feed import classify_lines
from stockpot.plans.ingest.archive_zone import store_archive
from stockpot.sources.scratch import store
from stockpot.sources.tables import read_table
from tests.support import physical_plan


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


def get_scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall("ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_ingest_parses_each_line_once_in_jvm_without_shuffle(session, small_tables):
    plan = physical_plan(
        classify_lines(read_table(session, small_tables, "feed_lines"))
    )
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_report_prunes_columns_and_pushes_down_filters(session, odd_tables):
    plan = physical_plan(ingredient_report(store_archive(session, odd_tables).read()))
    assert get_scanned_columns(plan) == {"ingredients", "total_cook_time"}
    assert "StringContains(ingredients,beef)" in plan
    assert "Not(EqualTo(total_cook_time,0.0))" in plan


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        ("difficulty_report", {"ingredients", "cook_time", "prep_time"}),
        ("cooking_time_percentiles", {"cook_time", "prep_time"}),
        ("publications_per_year", {"date_published"}),
        ("keyword_share_by_year", {"ingredients", "date_published"}),
        ("keyword_false_hits", {"ingredients"}),
    ],
)
def test_job_scans_once_and_reads_only_required_columns(
    session, small_tables, job, columns
):
    result_df = COMMANDS[job](session, small_tables)
    result_df.collect()
    final_plan = physical_plan(result_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1
    assert get_scanned_columns(final_plan) == columns


def test_ingredient_pairs_scans_ingredients_once(session, small_tables, monkeypatch):
    plans = []

    def capture_plan_and_store(df, purpose):
        plans.append(physical_plan(df))
        return store(df, purpose)

    monkeypatch.setattr(itemsets, "store", capture_plan_and_store)
    pairs_df = COMMANDS["ingredient_pairs"](session, small_tables)
    assert [(plan.count("FileScan"), get_scanned_columns(plan)) for plan in plans] == [
        (1, {"ingredients"})
    ]
    assert not any("recipe_archive" in file for file in pairs_df.inputFiles())


def test_quickest_recipes_applies_window_group_limit_before_shuffle(
    session, small_tables
):
    plan = physical_plan(
        COMMANDS["quickest_recipes_per_keyword"](session, small_tables)
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_recipe_field_changes_shuffles_once(session, small_tables):
    assert (
        physical_plan(COMMANDS["recipe_field_changes"](session, small_tables)).count(
            "Exchange"
        )
        == 1
    )
