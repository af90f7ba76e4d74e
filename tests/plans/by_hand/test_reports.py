from functools import partial
from itertools import product

import pytest

from stockpot.plans.ingest.archive_zone import read_execution_day
from stockpot.plans.ingredients import combinations
from stockpot.plans.records import cleaning, selection
from stockpot.plans.reports import difficulty, keywords, sensitivity
from tests.plans.by_hand.rows import october, timed_record, version
from tests.support import record


def test_medium_difficulty_bounds_are_inclusive(expect):
    archive = [timed_record(n, n) for n in (0, 29, 30, 60)] + [
        timed_record(61, 60, prep_time="PT30S")
    ]
    expected = [
        (0, 0, 0, 0, "unknown"),
        (29, 29, 0, 29, "easy"),
        (30, 30, 0, 30, "medium"),
        (60, 60, 0, 60, "medium"),
    ]
    types = "bigint double double double string"
    expect(
        cleaning.duration_minutes,
        types,
        [*expected, (61, 60, 0.5, 60.5, "hard")],
        recipe_archive=archive,
    )


def test_dates_and_text_are_normalized_per_record(expect):
    archive = [
        record(1, date_published="2019-10-1x", name=" A  B &#66;", description="  ")
    ]
    archive += [record(2, date_published="1/10/2019")]
    expect(
        cleaning.published_dates,
        "bigint date",
        [(1, october(1)), (2, None)],
        recipe_archive=archive,
    )
    expected = [(1, None, None, "ab B", None), (2, None, None, None, None)]
    expect(
        cleaning.clean_recipe_text,
        "bigint string string string string",
        expected,
        recipe_archive=archive,
    )


def test_read_execution_day_returns_only_requested_date(expect):
    types = "bigint double date string string string string double string string double date"
    expected = [(2, 0, None, None, None, None, None, 0, None, None, 0, october(2))]
    expect(
        partial(read_execution_day, day=october(2)),
        types,
        expected,
        recipe_archive=[record(n, n) for n in (1, 2, 3)],
    )


def test_keyword_filter_searches_only_ingredients_and_excludes_zero_times(expect):
    archive = [
        timed_record(1, 5, ingredients="BEEFsteak", url=""),
        timed_record(2, 0, ingredients="beef"),
        timed_record(3, 5, name="beef"),
    ]
    types = "bigint string string double string"
    expected = [(1, None, None, 5, "easy")]
    expect(selection.recipes_with_ingredient, types, expected, recipe_archive=archive)


@pytest.mark.parametrize(
    "job", [difficulty.difficulty_report, difficulty.difficulty_report_csv]
)
def test_report_rounds_half_up_and_includes_week_long_recipes(expect, job):
    archive = [
        timed_record(n, minutes, ingredients="beef")
        for n, minutes in enumerate([*[10] * 7, 11, 0, 10_800])
    ]
    expect(
        job,
        "string double",
        [("hard", 10_800), ("easy", 10.13)],
        recipe_archive=archive,
    )


def test_each_variant_changes_one_rule(expect):
    archive = [
        record(1, ingredients="beef", cook_time="P1DT2H"),
        timed_record(2, 90, ingredients="beefsteak"),
    ]
    expected = [
        ("published", "hard", 2, 105, 0),
        ("whole_word", "hard", 1, 120, 15),
        ("plausible_times", "hard", 1, 90, -15),
        ("strict_durations", "hard", 2, 825, 720),
    ]
    job = partial(sensitivity.difficulty_report_variants, plausible_minutes=90)
    expect(job, "string string bigint double double", expected, recipe_archive=archive)


def test_current_report_does_not_fall_back_to_older_versions(expect):
    archive = [
        timed_record(n, 10, url=url, ingredients="beef")
        for n, url in enumerate(["kept", "kept", "vegan", "slow"])
    ]
    changes = [
        version(1, "vegan", 0, 10),
        version(2, "slow", 0, 90, ingredients="beef"),
        version(3, "kept", None, 0),
    ]
    expected = [("easy", 1, 10), ("hard", 1, 90)]
    tables = {"recipe_archive": archive, "recipe_changes": changes}
    expect(
        difficulty.current_difficulty_report, "string bigint double", expected, **tables
    )


def test_cube_includes_all_subtotals(expect):
    archive = [
        timed_record(1, 10, ingredients="beef", prep_time="PT2M"),
        timed_record(2, 20),
        timed_record(3, 0),
    ]
    metrics = {"yes": (1, 2, 10, 12), "no": (1, 0, 20, 20), "all": (2, 1, 15, 16)}
    expected = [
        (*cell, *metrics[cell[2]])
        for cell in product(("unknown", "all"), ("easy", "all"), metrics)
    ]
    expect(
        difficulty.difficulty_cube,
        "string string string bigint double double double",
        expected,
        recipe_archive=archive,
    )


def test_record_counts_once_per_distinct_keyword(expect):
    archive = [
        timed_record(1, 10, ingredients="egg\neggplant"),
        timed_record(2, 15, ingredients="EGG"),
    ]
    archive += [timed_record(3, 0, ingredients="egg")]
    expected = [("egg", "easy", 2, 12.5), ("eggplant", "easy", 1, 10)]
    vocabulary = ("egg", "Egg", "eggplant", "ham", "")
    expect(
        keywords.difficulty_report_all_keywords,
        "string string bigint double",
        expected,
        vocabulary,
        recipe_archive=archive,
    )


def test_food_groups_include_descendants_through_cycles_and_null_keywords(expect):
    entries = [(1, "meat", 2), (2, None, 1), (3, "steak", 2), (4, "kale", 99)]
    keyword_rows = [
        dict(zip(("keyword_id", "keyword", "parent_id"), entry)) for entry in entries
    ]
    archive = [
        timed_record(1, 10, ingredients="meat steak"),
        timed_record(2, 20, ingredients="meat"),
    ]
    types = "bigint string bigint double"
    expected = [(1, "easy", 2, 15), (2, "easy", 2, 15), (3, "easy", 1, 10)]
    expect(
        keywords.food_group_report,
        types,
        expected,
        recipe_archive=archive,
        ingredient_keywords=keyword_rows,
    )


def test_tied_keywords_share_rank_and_unmatched_keywords_are_included(expect):
    archive = [
        record(n, date_published="2008-01-01", ingredients=text)
        for n, text in enumerate(["egg ham", None])
    ]
    expected = [
        (2008, "egg", 1, 50, 1),
        (2008, "ham", 1, 50, 1),
        (2008, "oil", 0, 0, 3),
    ]
    types = "int string bigint double int"
    archive = [*archive, record(9, ingredients="oil")]
    expect(
        keywords.keyword_share_by_year,
        types,
        expected,
        ("egg", "ham", "oil"),
        recipe_archive=archive,
    )


def test_quickest_recipes_use_latest_versions(expect):
    versions = [
        (1, "untimed", 1),
        (0, "untimed", 2),
        (5, "b", 1),
        (5, "a", 1),
        (6, "c", 1),
    ]
    archive = [
        timed_record(n, minutes, day, url=url, ingredients="egg")
        for n, (minutes, url, day) in enumerate(versions)
    ]
    job = partial(keywords.quickest_recipes_per_keyword, places=2)
    expected = [("egg", 1, 2, "b"), ("egg", 2, 3, "a")]
    types = "string int bigint string string double"
    expect(
        job,
        types,
        [(*row, None, 5) for row in expected],
        ("egg",),
        recipe_archive=archive,
    )


def test_pairs_and_itemsets_count_all_records_and_exclude_substring_pairs(expect):
    archive = [
        record(n, ingredients=text)
        for n, text in enumerate(["eggs ham oil", "eggs ham oil", "ham", None])
    ]
    vocabulary = ("egg", "eggs", "ham", "oil")
    lifts = {"ham": 4 / 3, "oil": 2}
    pairs = [
        (keyword, other, 2, lifts[other])
        for keyword in ("egg", "eggs")
        for other in lifts
    ] + [("ham", "oil", 2, 4 / 3)]
    expect(
        combinations.ingredient_pairs,
        "string string bigint double",
        pairs,
        vocabulary,
        recipe_archive=archive,
    )
    itemsets = [
        *((f"{a}|{b}", 2, 2) for a, b, _, _ in pairs),
        ("egg|ham|oil", 3, 2),
        ("eggs|ham|oil", 3, 2),
    ]
    job = partial(combinations.frequent_ingredient_sets, min_percent=50)
    expect(job, "string int bigint", itemsets, vocabulary, recipe_archive=archive)
