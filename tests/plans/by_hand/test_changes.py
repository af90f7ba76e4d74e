from functools import partial

from stockpot.plans.changes import arrivals, edits, history, identity
from tests.plans.by_hand.rows import MINUTES_PER_DAY, november, timed_record, version
from tests.support import timestamp_at, change_event, record


def test_latest_version_breaks_ties_by_id_and_preserves_nulls(expect):
    changes = [
        version(1, "a", 5, 10, name="Old"),
        *[version(2, "a", 5, 60)] * 2,
        version(3, "a", None, 99),
    ]
    types = "string bigint timestamp_ntz string double string bigint"
    expect(
        history.latest_recipe_versions,
        types,
        [("a", 2, timestamp_at(5), None, 60, "medium", 2)],
        recipe_changes=changes,
    )


def test_time_history_includes_reverts_and_zero_length_periods(expect):
    changes = [
        version(1, "a", 0, 10),
        version(2, "a", 1, 10),
        version(3, "a", 2, 61),
        version(4, "a", 2, 10),
    ]
    expected = [
        ("a", 1, 1, timestamp_at(0), timestamp_at(2), 10, 0, "easy"),
        ("a", 2, 3, timestamp_at(2), timestamp_at(2), 61, 0, "hard"),
        ("a", 3, 4, timestamp_at(2), None, 10, 0, "easy"),
    ]
    types = "string bigint bigint timestamp_ntz timestamp_ntz double double string"
    expect(history.recipe_time_history, types, expected, recipe_changes=changes)


def test_snapshot_diff_uses_exclusive_midnight_cutoff_and_ignores_reverted_changes(
    expect,
):
    events = [
        ("changed", -1, 10),
        ("changed", 0, 20),
        ("added", 0, 5),
        ("too late", MINUTES_PER_DAY, 5),
    ]
    events += [("back", -1, 10), ("back", 1, 20), ("back", 2, 10)]
    changes = [
        change_event(n, url, n, arrival_minute, cook_time=f"PT{minutes}M")
        for n, (url, arrival_minute, minutes) in enumerate(events)
    ]
    job = partial(
        history.catalog_snapshot_diff, old_day=november(3), new_day=november(4)
    )
    expected = [
        ("changed", "changed", 0, 1, 10, 20),
        ("added", "added", None, 2, None, 5),
    ]
    expect(
        job,
        "string string bigint bigint double double",
        expected,
        recipe_changes=changes,
    )


def test_daily_availability_uses_end_of_day_state(expect):
    archive = [
        timed_record(1, 10, url="a"),
        timed_record(2, 20, url="b"),
        timed_record(3, 99, url=""),
    ]
    changes = [
        version(1, "c", 0, 90),
        version(2, "c", MINUTES_PER_DAY - 1, 30),
        version(3, "a", MINUTES_PER_DAY, 60),
    ]
    daily_metrics = [
        (3, "easy", 2, 15),
        (3, "medium", 1, 30),
        (4, "easy", 1, 20),
        (4, "medium", 2, 45),
    ]
    expected = [(november(day), *metrics) for day, *metrics in daily_metrics]
    types = "date string bigint double"
    expect(
        history.daily_available_recipes,
        types,
        expected,
        recipe_archive=archive,
        recipe_changes=changes,
    )


def test_field_changes_compare_normalized_values_and_report_raw_values(expect):
    changes = [
        change_event(1, "a", 0, 9, cook_time="PT90M", name="Pie", description="Good "),
        change_event(2, "a", 1, 8, cook_time="PT1H30M", name="PIE", image=""),
    ]
    expected = [(2, "description", "a", 1, "Good ", None)]
    expect(
        edits.recipe_field_changes,
        "bigint string string bigint string string",
        expected,
        recipe_changes=changes,
    )


def test_ingredient_lines_are_compared_as_sets(expect):
    texts = ["Salt\nEgg", "egg\r\n\tsalt\nsalt", "egg\noil", None]
    changes = [version(n, "a", n, 1, ingredients=text) for n, text in enumerate(texts)]
    expected = [(2, "salt", "a", "removed"), (2, "oil", "a", "added")]
    expected += [(3, "egg", "a", "removed"), (3, "oil", "a", "removed")]
    expect(
        edits.ingredient_line_changes,
        "bigint string string string",
        expected,
        recipe_changes=changes,
    )


def test_transitions_count_edits_and_distinct_recipes(expect):
    changes = [
        version(n, "a", n, minutes) for n, minutes in enumerate([29, 30, 29, 60, 60])
    ] + [version(9, "b", 0, 5)]
    expected = [
        ("easy", "medium", 2, 1, 16),
        ("medium", "easy", 1, 1, -1),
        ("medium", "medium", 1, 1, 0),
    ]
    expect(
        edits.difficulty_transitions,
        "string string bigint bigint double",
        expected,
        recipe_changes=changes * 2,
    )


def test_edit_outcomes_count_no_ops_and_reverts(expect):
    changes = [
        version(n, "https://www.A.example/1", n, minutes)
        for n, minutes in enumerate([1, 2, 1, 1, 3])
    ]
    expected = [("a.example", 4, 1, 1, 50)]
    expect(
        edits.edit_outcomes_by_site,
        "string bigint bigint bigint double",
        expected,
        recipe_changes=changes,
    )


def test_late_and_out_of_order_checks_use_strict_comparisons(expect):
    changes = [
        change_event(1, "a", 0, 0),
        change_event(1, "a", 0, 0),
        change_event(2, "a", -MINUTES_PER_DAY, 0),
        change_event(3, "a", -MINUTES_PER_DAY, 1),
    ]
    changes += [
        change_event(4, "a", None, 2),
        change_event(5, "", 9, 3),
        change_event(6, "", 0, 4),
    ]
    types = "date bigint bigint bigint bigint bigint double"
    expected = [(november(3), 6, 1, 1, 1, 1, 86_460)]
    expect(arrivals.late_arrival_profile, types, expected, recipe_changes=changes)


def test_urls_are_grouped_transitively_without_matching_on_nulls(expect):
    pie = {"name": "Pie", "ingredients": "egg"}
    tart = {"name": "Tart", "ingredients": "egg"}
    archive = [
        record(1, url="c", **pie),
        record(2, url="b", **pie),
        *(record(3, url=url, name="Pie") for url in "de"),
    ]
    changes = [
        change_event(1, "b", None, 0, **tart),
        change_event(2, "Z", 0, 0, **tart),
    ]
    expected = [*((url, "Z", 3) for url in "Zbc"), ("d", "d", 1), ("e", "e", 1)]
    expect(
        identity.moved_recipe_groups,
        "string string bigint",
        expected,
        recipe_archive=archive,
        recipe_changes=changes,
    )
