"""End-to-end application tests on real directories. The malformed lines are synthetic."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from stockpot.plans.ingest.application import (
    Application,
    LoadModeConflictError,
    CorruptionThresholdError,
    run_application,
)
from stockpot.plans.ingest.reconciliation import reconcile
from stockpot.schema import VALIDATED_RECORD_SCHEMA, to_ddl
from stockpot.sources.streams import BatchLimit
from stockpot.sources.tables import create_local_table
from tests.support import assert_same_rows, json_line, collect_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2019, 11, day) for day in (4, 5, 6))
MALFORMED_LINE = '{"name": "cut o'


def beef_recipe_line(minutes: int) -> str:
    return json_line(ingredients="1 lb Beef", cook_time=f"PT{minutes}M")


def write_input_file(root: Path, name: str, *lines: str) -> Path:
    file = root / "input" / name
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_text("\n".join(lines), encoding="utf-8")
    return file


def read_report_lines(root: Path) -> list[str]:
    (file,) = (root / "output" / "difficulty_report").glob("*.csv")
    return file.read_text().splitlines()


def assert_zones(
    application: Application, validated: list[tuple], corrupted: list[tuple]
) -> None:
    assert_same_rows(
        application.zones.validated.read().select("total_cook_time", "execution_date"),
        validated,
    )
    assert_same_rows(
        application.zones.corrupted.read().select("corrupt_record", "execution_date"),
        corrupted,
    )


def test_run_ingests_incrementally_and_reports_on_all_files(spark, tmp_path):
    write_input_file(
        tmp_path,
        "a.json",
        beef_recipe_line(10),
        beef_recipe_line(10),
        "",
        MALFORMED_LINE,
        beef_recipe_line(90),
    )
    assert collect_rows(run_application(spark, str(tmp_path), MONDAY)) == [
        ("hard", 90),
        ("easy", 10),
    ]

    backdated_file = write_input_file(
        tmp_path, "b.json", "{}", beef_recipe_line(11) + "\r", beef_recipe_line(60)
    )
    os.utime(backdated_file, (1e9, 1e9))
    for run_date in (TUESDAY, WEDNESDAY):
        run_application(spark, str(tmp_path), run_date, "BEEF")
        assert read_report_lines(tmp_path) == [
            "difficulty,avg_total_cooking_time",
            "hard,90.0",
            "medium,60.0",
            "easy,10.33",
        ]
    assert_zones(
        Application(spark, str(tmp_path)),
        validated=[
            (10, MONDAY),
            (10, MONDAY),
            (90, MONDAY),
            (11, TUESDAY),
            (60, TUESDAY),
        ],
        corrupted=[(MALFORMED_LINE, MONDAY), (None, TUESDAY)],
    )
    corrupted_rows = (
        Application(spark, str(tmp_path))
        .zones.corrupted.read()
        .select("reason", "source_file")
        .collect()
    )
    assert {reason: Path(file).name for reason, file in corrupted_rows} == {
        "malformed": "a.json",
        "empty": "b.json",
    }
    assert_same_rows(
        Application(spark, str(tmp_path)).reconcile(), [(8, 1, 5, 2, 181, True)]
    )


def test_empty_input_folder_produces_header_only_report(spark, tmp_path):
    (tmp_path / "input").mkdir()
    assert collect_rows(run_application(spark, str(tmp_path))) == []
    assert read_report_lines(tmp_path) == ["difficulty,avg_total_cooking_time"]


def test_ingest_failure_is_logged_and_raised_without_publishing_report(
    spark, tmp_path, caplog
):
    with pytest.raises(AnalysisException):
        run_application(spark, str(tmp_path))
    assert "application: failed" in caplog.text
    assert not (tmp_path / "output" / "difficulty_report").exists()


def test_exceeding_corruption_threshold_preserves_previous_report(spark, tmp_path):
    write_input_file(tmp_path, "a.json", beef_recipe_line(10), MALFORMED_LINE)
    run_application(spark, str(tmp_path), MONDAY, max_corrupted_percent=50)
    write_input_file(
        tmp_path, "b.json", beef_recipe_line(20), MALFORMED_LINE, MALFORMED_LINE
    )
    with pytest.raises(CorruptionThresholdError, match="2 of the 3 lines"):
        run_application(spark, str(tmp_path), TUESDAY, max_corrupted_percent=50)
    assert read_report_lines(tmp_path)[1:] == ["easy,10.0"]


def test_partially_written_batch_is_replayed_exactly_once_on_later_run_date(
    spark, tmp_path, monkeypatch
):
    for minutes in (1, 2, 3):
        os.utime(
            write_input_file(
                tmp_path, f"{minutes}.json", beef_recipe_line(minutes), MALFORMED_LINE
            ),
            (1e9 + minutes, 1e9 + minutes),
        )
    application = Application(spark, str(tmp_path), BatchLimit(files=1))
    remaining_writes = [application.zones.corrupted.write_day]

    def fail_after_first_write(df, day, load):
        if not remaining_writes:
            raise InterruptedError("stopped")
        remaining_writes.pop()(df, day, load)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(application.zones.corrupted, "write_day", fail_after_first_write)
        application.ingest(MONDAY)
    committed_files = set(application.zones.corrupted.read().inputFiles())
    with pytest.raises(RuntimeError, match="run it again first"):
        application.compact()

    application.ingest(TUESDAY)
    expected_dates = [MONDAY, MONDAY, TUESDAY]
    assert_zones(
        application,
        validated=list(zip((1, 2, 3), expected_dates)),
        corrupted=[(MALFORMED_LINE, day) for day in expected_dates],
    )
    assert committed_files < set(application.zones.corrupted.read().inputFiles())
    assert_same_rows(
        application.compact().select("files_before", "files_after"), [(2, 1), (1, 1)]
    )


def test_backfill_overwrites_only_requested_partitions_in_both_zones(spark, tmp_path):
    application = Application(spark, str(tmp_path))
    write_input_file(tmp_path, "2019/11/04/a.json", beef_recipe_line(1), MALFORMED_LINE)
    write_input_file(tmp_path, "2019/11/06/a.json", beef_recipe_line(2), MALFORMED_LINE)
    write_input_file(tmp_path, "2019/11/07/a.json", beef_recipe_line(3))
    assert application.backfill(MONDAY, WEDNESDAY) == [MONDAY, WEDNESDAY]

    write_input_file(tmp_path, "2019/11/04/a.json", beef_recipe_line(4))
    write_input_file(
        tmp_path, "2019/11/06/a.json", beef_recipe_line(5), beef_recipe_line(5)
    )
    application.backfill(TUESDAY, WEDNESDAY)
    assert_zones(
        application,
        validated=[(1, MONDAY), (5, WEDNESDAY), (5, WEDNESDAY)],
        corrupted=[(MALFORMED_LINE, MONDAY)],
    )


def test_reconciliation_flags_missing_and_extra_lines(spark, tmp_path):
    application = Application(spark, str(tmp_path))
    write_input_file(
        tmp_path, "2019/11/04/a.json", beef_recipe_line(7), " ", MALFORMED_LINE
    )
    write_input_file(tmp_path, "2019/11/06/a.json", beef_recipe_line(2))
    application.backfill(MONDAY, WEDNESDAY)
    source_rows = [
        (beef_recipe_line(7), MONDAY),
        (" ", MONDAY),
        (MALFORMED_LINE, MONDAY),
        (beef_recipe_line(1), TUESDAY),
    ]
    lines_df = create_local_table(
        spark, source_rows, {"raw_line": "string", "execution_date": "date"}
    )
    assert_same_rows(
        reconcile(lines_df, application.zones),
        [
            (MONDAY, 3, 1, 1, 1, 7, True),
            (TUESDAY, 1, 0, 0, 0, 0, False),
            (WEDNESDAY, 0, 0, 1, 0, 2, False),
        ],
    )


def test_backfill_after_incremental_ingest_raises_before_writing(spark, tmp_path):
    application = Application(spark, str(tmp_path))
    for folder, minutes, run_date in (
        ("2019/11/04", 1, TUESDAY),
        ("2019/11/05", 2, WEDNESDAY),
    ):
        write_input_file(tmp_path, f"{folder}/a.json", beef_recipe_line(minutes))
        application.ingest(run_date)
    with pytest.raises(LoadModeConflictError, match="filled by the ingest"):
        application.backfill(TUESDAY, TUESDAY)
    assert_zones(application, validated=[(1, TUESDAY), (2, WEDNESDAY)], corrupted=[])


def test_incremental_run_after_backfill_raises_before_writing(spark, tmp_path):
    write_input_file(tmp_path, "2019/11/04/a.json", beef_recipe_line(1))
    Application(spark, str(tmp_path)).backfill(MONDAY, MONDAY)
    with pytest.raises(LoadModeConflictError, match="filled by backfills"):
        run_application(spark, str(tmp_path), TUESDAY)
    assert_zones(
        Application(spark, str(tmp_path)), validated=[(1, MONDAY)], corrupted=[]
    )


def test_byte_order_mark_is_stripped_from_any_line(spark, tmp_path):
    for name, line in {
        "sound": beef_recipe_line(1),
        "broken": MALFORMED_LINE,
        "blank": " ",
    }.items():
        write_input_file(tmp_path, f"{name}.json", f"\ufeff{line}", f"\ufeff{line}")
    application = Application(spark, str(tmp_path))
    application.ingest(MONDAY)
    assert_zones(
        application,
        validated=[(1, MONDAY)] * 2,
        corrupted=[(MALFORMED_LINE, MONDAY)] * 2,
    )
    assert_same_rows(application.reconcile(), [(6, 2, 2, 2, 2, True)])


@pytest.mark.usefixtures("as_if_large")
def test_salvage_is_idempotent_and_skips_duplicates_of_valid_records(spark, tmp_path):
    valid_line = json_line(name="Stew", image="", cook_time="PT1H", url="a")
    matching_lines = [
        '{"name": "STEW ", "cookTime": "PT60M", "url": "b',
        '{"image": "", "url": "a", "na',
    ]
    unrecoverable_lines = [
        MALFORMED_LINE,
        '{"name": " ", "cookTime": "",',
        'off", "url": "u"}',
    ]
    new_lines = [
        '{"name": "Stew", "cookTime": "PT2H", "u',
        '{"name": "Pie", ',
        '{"name": "pie", "image": "", ',
    ]
    write_input_file(
        tmp_path,
        "a.json",
        *matching_lines,
        *unrecoverable_lines,
        *new_lines,
        new_lines[0],
        valid_line,
        valid_line,
    )
    application = Application(spark, str(tmp_path))
    application.ingest(MONDAY)
    assert [application.salvage(day) for day in (TUESDAY, TUESDAY, WEDNESDAY)] == [
        2,
        0,
        0,
    ]
    assert_same_rows(
        application.zones.validated.read().select(
            "name", "total_cook_time", "execution_date"
        ),
        [
            ("stew", 60, MONDAY),
            ("stew", 60, MONDAY),
            ("stew", 120, TUESDAY),
            ("pie", 0, TUESDAY),
        ],
    )
    assert_same_rows(application.reconcile(), [(11, 0, 2, 9, 120, True)])


def test_schema_evolution_applies_to_new_loads_and_preserves_old_files_and_readers(
    spark, tmp_path
):
    rated_line = '{"name": "Stew", "rating": 4.50, "origin": " Wales ", "Rating": 1}'
    application = Application(spark, str(tmp_path))
    write_input_file(tmp_path, "a.json", rated_line)
    application.ingest(MONDAY)
    old_files = set(application.zones.validated.read().inputFiles())
    application.widen(["rating"])
    application.widen(["origin", "rating"])
    for invalid_key in ("Rating", "cookTime", "name", "load", "a b"):
        with pytest.raises(ValueError, match=invalid_key):
            application.widen([invalid_key])

    write_input_file(
        tmp_path, "b.json", rated_line, '{"name": "Pie", "origin": ""}', '{"rating": 5}'
    )
    restarted_app = Application(spark, str(tmp_path))
    restarted_app.ingest(TUESDAY)
    validated_df = restarted_app.zones.validated.read()
    expected = [
        ("stew", None, None, MONDAY),
        ("stew", "4.50", " Wales ", TUESDAY),
        ("pie", None, None, TUESDAY),
    ]
    assert_same_rows(validated_df.select("name", *validated_df.columns[-3:]), expected)
    assert old_files < set(validated_df.inputFiles())
    assert (
        len(
            spark.read.schema(to_ddl(VALIDATED_RECORD_SCHEMA))
            .parquet(restarted_app.zones.validated.folder.path)
            .collect()
        )
        == 3
    )
    assert_same_rows(restarted_app.reconcile(), [(4, 0, 3, 1, 0, True)])
