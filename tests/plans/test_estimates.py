"""Check sketch-based approximations against exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from stockpot.plans.changes.reach import approx_changed_recipes
from stockpot.plans.ingredients import lines
from stockpot.plans.ingredients.lines import approx_common_ingredient_lines
from stockpot.plans.reports.keywords import approx_time_quantiles
from tests.support import (
    change_event,
    record,
    collect_rows,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def varied_tables(tmp_path_factory):
    """Write tables with more distinct URLs, lines and times than any of the sketches can represent exactly."""
    ids = range(60_000)
    return write_tables(
        tmp_path_factory.mktemp("varied"),
        recipe_archive=[
            record(
                n,
                ingredients=f"salt\n{n} figs\n{n % (1 + n % 150)} eggs",
                cook_time=f"PT{n * n % 50_021}S",
            )
            for n in ids
        ],
        recipe_changes=[
            change_event(n, f"url {n % 41_000}", None, n // 4) for n in ids
        ],
        ingredient_keywords=[
            {"keyword_id": 1, "keyword": "salt"},
            {"keyword_id": 2, "keyword": "77"},
        ],
    )


@pytest.fixture(params=["odd_tables", "varied_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, tables
):
    query = "SELECT keyword, list_sort(list(total_cook_time)) FROM keyword_hits WHERE seconds > 0 GROUP BY keyword"
    times_by_keyword = dict(fetch_sql_rows(tables, query))
    estimates = collect_rows(approx_time_quantiles(spark, tables))
    assert sorted(row[:2] for row in estimates) == sorted(
        (keyword, len(times)) for keyword, times in times_by_keyword.items()
    )
    for keyword, n, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(times_by_keyword[keyword], value) + 1
            max_rank = bisect_right(times_by_keyword[keyword], value)
            assert min_rank <= max_rank
            assert min_rank - 0.01 * n - 1 <= probability * n <= max_rank + 0.01 * n + 1


def test_approx_distinct_recipe_counts_are_within_five_percent(spark, tables):
    urls_by_day = dict(
        fetch_sql_rows(
            tables,
            "SELECT arrived_at::DATE, list(url) FROM recipe_changes WHERE url <> '' GROUP BY 1",
        )
    )
    estimates = collect_rows(approx_changed_recipes(spark, tables))
    assert sorted(row[:2] for row in estimates) == sorted(
        (day, len(urls)) for day, urls in urls_by_day.items()
    )
    for day, _, *counts in estimates:
        for window_days, estimate in zip((1, 7, 1000), counts):
            exact_count = len(
                set().union(
                    *(
                        urls
                        for url_day, urls in urls_by_day.items()
                        if day - timedelta(window_days) < url_day <= day
                    )
                )
            )
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_heavy_hitters_include_all_frequent_lines_and_exclude_rare_lines(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(lines, "TASKS_PER_MERGE", 1)
    lines_sql = r"SELECT trim(unnest(regexp_split_to_array(ingredients, '[\r\n]')), ' ' || chr(9)) AS line FROM archive"
    exact_counts = dict(
        fetch_sql_rows(
            tables,
            f"SELECT line, count(*) FROM ({lines_sql}) WHERE line <> '' GROUP BY line",
        )
    )
    total = sum(exact_counts.values())
    estimates = collect_rows(approx_common_ingredient_lines(spark, tables))
    assert {line for line, _, _ in estimates} >= {
        line for line, count in exact_counts.items() if count >= 0.002 * total
    }
    for line, estimate, total_lines in estimates:
        assert total_lines == total
        assert exact_counts[line] >= 0.001 * total
        assert abs(estimate - exact_counts[line]) <= 0.0005 * total
