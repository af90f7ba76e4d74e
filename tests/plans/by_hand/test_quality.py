"""Data quality job tests. The malformed lines are synthetic test data."""

from stockpot.plans.ingest.reconciliation import reconcile_ingest
from stockpot.plans.quality import deliveries, feed, records, times
from stockpot.plans.records.cleaning import read_recipe_json
from stockpot.schema import RECIPE_FIELDS
from tests.plans.by_hand.rows import november, october, timed_record
from tests.support import timestamp_at, feed_line, record

TEXTS = ['{"cookTime": 1, "cookTime": "PT5M", "Url": 3}', " ", "{}"]
TEXTS += ['{"url": "a", "name": "cu', 't"}', '{"a": 1,}', "502"]
LINES = [feed_line(n, text, arrived=n) for n, text in enumerate(TEXTS)]


def test_every_line_gets_a_parse_status_and_counts_reconcile(expect):
    statuses = ["parsed", "blank", "parsed", *["malformed"] * 4]
    expected = [
        (n, status, None if n else "PT5M", *[None] * 8)
        for n, status in enumerate(statuses)
    ]
    expect(read_recipe_json, "bigint" + " string" * 10, expected, feed_lines=LINES)
    types = "date bigint bigint bigint bigint double boolean"
    expect(
        reconcile_ingest, types, [(november(3), 7, 1, 1, 5, 5, True)], feed_lines=LINES
    )


def test_corrupt_lines_get_one_cause_and_only_terminated_strings_are_recovered(expect):
    causes = ["no_content", "end_lost", "start_lost", "bad_syntax", "not_an_object"]
    expected = [(november(3), cause, 1, n) for n, cause in enumerate(causes, 2)]
    expect(
        deliveries.quarantine_causes,
        "date string bigint bigint",
        expected,
        feed_lines=LINES,
    )
    expect(
        feed.salvage_broken_lines,
        "bigint string string",
        [(3, "url", "a")],
        feed_lines=LINES,
    )


def test_schema_drift_uses_last_duplicate_key_and_is_case_sensitive(expect):
    expected = [
        ("cookTime", "string", 1, timestamp_at(0), timestamp_at(0), True),
        ("Url", "number", 1, timestamp_at(0), timestamp_at(0), False),
    ]
    expect(
        feed.feed_schema_drift,
        "string string bigint timestamp_ntz timestamp_ntz boolean",
        expected,
        feed_lines=LINES,
    )


def test_file_completeness_assigns_first_matching_status(expect):
    files = [
        (None, 1, "undeclared"),
        (0, 0, "complete"),
        (2, 0, "missing"),
        (2, 1, "short"),
        (0, 1, "surplus"),
    ]
    manifest = [
        {"file_id": n, "file_path": "p", "declared_lines": file[0]}
        for n, file in enumerate(files)
    ]
    lines = [feed_line(n, "", file_id=n) for n in (0, 3, 4, 9)]
    expected = [
        *((n, "p", *file) for n, file in enumerate(files)),
        (9, None, None, 1, "unlisted"),
    ]
    expect(
        feed.feed_file_completeness,
        "bigint string bigint bigint string",
        expected,
        feed_lines=lines,
        feed_files=manifest,
    )


def test_duplicate_files_require_same_lines_in_same_order(expect):
    files = {1: ("ab", 5), 2: ("ab", 0), 3: ("ab", 0), 4: ("ba", 9), 5: ("abb", 9)}
    lines = [
        feed_line(10 * file_id + offset, text, time, file_id)
        for file_id, (content, time) in files.items()
        for offset, text in enumerate(content)
    ]
    expect(
        feed.resent_feed_files,
        "bigint bigint bigint",
        [(1, 2, 2), (3, 2, 2)],
        feed_lines=lines,
    )


def test_file_is_late_when_delay_exceeds_one_hour(expect):
    lines = [
        feed_line(n, "", time, file_id)
        for n, (file_id, time) in enumerate([(1, 60), (2, 61), (2, 61), (3, 9)])
    ]
    manifest = [
        {"file_id": n, "file_path": "p", "sent_at": timestamp_at(0)} for n in (1, 2)
    ]
    types = "date bigint bigint bigint bigint double double"
    expected = [(november(3), 3, 1, 1, 2, 3630, 3660)]
    expect(
        deliveries.feed_delivery_delays,
        types,
        expected,
        feed_lines=lines,
        feed_files=manifest,
    )


def test_daily_arrivals_are_compared_to_weekday_baseline(expect):
    volume_cases = {
        2: (0, 0, "no_arrivals"),
        3: (1, 0, "low_volume"),
        4: (2, 0, None),
        5: (9, 0, "high_volume"),
    }
    days = (
        dict.fromkeys(range(1, 22), (4, 0, None))
        | volume_cases
        | {6: (5, 1, None), 7: (4, 1, "times_lost")}
    )
    archive = [
        timed_record(n, int(n >= n_zero), day)
        for day, (n_records, n_zero, _) in days.items()
        for n in range(n_records)
    ]
    expected = [
        (october(day), n, 4, 100 * n_zero / n if n else None, 0, finding)
        for day, (n, n_zero, finding) in days.items()
    ]
    expect(
        deliveries.arrival_day_checks,
        "date bigint double double double string",
        expected,
        recipe_archive=archive,
    )


def test_field_completeness_uses_raw_values(expect):
    archive = [
        record(n, name=name)
        for n, name in enumerate([None, "", "  ", "\t", "🍲a", "🍲A", "🍲A"])
    ]
    metrics_by_field = dict.fromkeys(RECIPE_FIELDS, (7, 0, 0, 0, None)) | {
        "name": (1, 2, 4, 3, 2)
    }
    expected = [
        (october(1), field, *metrics) for field, metrics in metrics_by_field.items()
    ]
    expect(
        records.field_completeness,
        "date string bigint bigint bigint bigint int",
        expected,
        recipe_archive=archive,
    )


def test_validation_rules_are_evaluated_independently(expect):
    dates = ["2019-10-01", "2019-10-02", " "]
    archive = [
        timed_record(n, 5, name="n", ingredients="i", url="u", date_published=text)
        for n, text in enumerate(dates)
    ]
    violations = [(1, "future_date"), (2, "bad_date"), (3, "zero_time")]
    violations += [
        (3, f"no_{field}") for field in ("name", "ingredients", "url", "date")
    ]
    expected = [(*violation, october(1)) for violation in violations]
    expect(
        records.record_rule_violations,
        "bigint string date",
        expected,
        recipe_archive=[*archive, record(3, name=" ")],
    )


def test_duplicates_are_detected_after_normalization(expect):
    archive = [
        timed_record(2, 90, 1, name="Pie", url="a"),
        record(1, 5, cook_time="PT1H30M", name="pie", url="a"),
    ]
    archive += [timed_record(3, 90, name="Pie", url="A"), record(4), record(5, url="")]
    expected = [
        (1, "a", 2, october(1), october(5)),
        (4, None, 2, october(1), october(1)),
    ]
    expect(
        records.repeated_records,
        "bigint string bigint date date",
        expected,
        recipe_archive=archive,
    )


def test_keyword_match_is_false_positive_if_every_occurrence_is_adjacent_to_a_letter(
    expect,
):
    archive = [
        record(n, ingredients=text)
        for n, text in enumerate(["eggplant", "éegg", "2egg", "eggs, egg"])
    ]
    expected = [("egg", 4, 2, 2), ("ham", 0, 0, 0)]
    expect(
        records.keyword_false_hits,
        "string bigint bigint bigint",
        expected,
        ("egg", "ham"),
        recipe_archive=archive,
    )


def test_duration_audit_flags_invalid_calendar_and_misparsed_values(expect):
    archive = [
        record(n, cook_time=text)
        for n, text in enumerate(["PT", "P1M", "PT1.5H", "P0DT5M", ""])
    ]
    findings = [
        ("PT", "invalid", 0, None),
        ("P1M", "calendar", 1, None),
        ("PT1.5H", "misread", 300, 90),
    ]
    expected = [(n, "cook_time", *finding) for n, finding in enumerate(findings)]
    expect(
        times.strict_duration_audit,
        "bigint string string string double double",
        expected,
        recipe_archive=archive,
    )


def test_outliers_are_strictly_above_upper_iqr_fence(expect):
    archive = [
        timed_record(n, minutes)
        for n, minutes in enumerate([0, 10, 10, 15, 15, 20, 20, 50, 51])
    ]
    expect(
        times.cooking_time_outliers,
        "bigint string double double",
        [(8, "unknown", 51, 50)],
        recipe_archive=archive,
    )


def test_drift_is_measured_against_previous_seven_days(expect):
    archive = [
        timed_record(1, 10, day=1),
        timed_record(2, 10, day=8),
        timed_record(3, 0, day=8),
        timed_record(4, 90, day=9),
    ]
    expected = [
        (october(1), 1, 0, None),
        (october(8), 2, 1, 0.5),
        (october(9), 1, 2, 1),
    ]
    expect(
        times.daily_difficulty_drift,
        "date bigint bigint double",
        expected,
        recipe_archive=archive,
    )
