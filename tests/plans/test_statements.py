"""Check each batch job's output against its reference SQL query."""

from datetime import date
from functools import partial

import pytest

from stockpot.cli.commands import BATCH_JOBS
from stockpot.sql import build_job_sql
from tests.support import assert_matches_sql, record, write_tables

JOB_DATE_PARAMS = {
    "catalog_snapshot_diff": {
        "old_day": date(2019, 11, 11),
        "new_day": date(2019, 11, 21),
    },
    "hold_and_release_days": {"accepted_days": [date(2019, 10, 14)]},
    "preprocess_recipes": {"run_date": date(2019, 12, 1)},
    "read_execution_day": {"day": date(2019, 10, 14)},
}
JOBS = {
    job.__name__: partial(job, **JOB_DATE_PARAMS.get(job.__name__, {}))
    for job in BATCH_JOBS
}
JOBS_WITH_SQL = [name for name, job in JOBS.items() if build_job_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]
JOBS_WITH_SIZE_THRESHOLDS = [
    "cooking_time_outliers",
    "difficulty_transitions",
    "edit_outcomes_by_site",
    "frequent_ingredient_sets",
    "ingredient_line_changes",
    "ingredient_pairs",
    "late_arrival_profile",
    "moved_recipe_groups",
    "recipe_field_changes",
    "recipe_time_history",
    "resent_feed_files",
]
JOBS_WITH_INGREDIENT_LIST = [
    "food_group_report",
    "frequent_ingredient_sets",
    "ingredient_pairs",
    "keyword_share_by_year",
]


@pytest.fixture(scope="module")
def long_list_tables(tmp_path_factory):
    """Write tables with a 30,000-keyword hierarchy, giving each record a few common and a few rare keywords."""
    ingredients_by_id = {
        n: " ".join(f"[{n * 7919 % modulus}]" for modulus in (3, 5, 7, 20_011, 29_989))
        for n in range(2000)
    }
    return write_tables(
        tmp_path_factory.mktemp("long-list"),
        recipe_archive=[
            record(
                n,
                ingredients=ingredients_by_id[n],
                cook_time="PT5M",
                date_published="2008-1-1",
            )
            for n in ingredients_by_id
        ],
        ingredient_keywords=[
            {"keyword_id": n, "keyword": f"[{n}]", "parent_id": n // 50}
            for n in range(30_000)
        ],
    )


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, job, tables):
    assert_matches_sql(spark, JOBS[job], request.getfixturevalue(tables))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", JOBS_WITH_SIZE_THRESHOLDS)
def test_large_table_code_paths_match_reference_sql(spark, odd_tables, job):
    assert_matches_sql(spark, JOBS[job], odd_tables)


@pytest.mark.parametrize("job", JOBS_WITH_INGREDIENT_LIST)
def test_large_keyword_list_is_not_truncated(spark, long_list_tables, job):
    assert_matches_sql(spark, JOBS[job], long_list_tables)


@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_jobs_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_tables, job
):
    assert JOBS[job](spark, empty_tables).collect() == []
