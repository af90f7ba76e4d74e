"""Test each streaming job across multiple micro-batches and restarts, replaying the last batch of the first run."""

import os
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stockpot.sources.streams import BatchLimit, stream_table
from stockpot.streaming.archive_comparison import compare_with_archive
from stockpot.streaming.corruption import watch_corruption
from stockpot.streaming.difficulty_alerts import alert_difficulty_changes
from stockpot.streaming.difficulty_report import maintain_difficulty_report
from stockpot.streaming.edit_sessions import track_edit_sessions
from stockpot.streaming.event_log import log_events_once
from stockpot.streaming.hourly_changes import count_hourly_changes
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    timestamp_at,
    change_event,
    feed_line,
    make_df,
    json_line,
    record,
)

MINUTES_PER_DAY = 1440
EASY, MEDIUM, HARD = ({"cook_time": f"PT{minutes}M"} for minutes in (10, 40, 70))
VALID_LINE = json_line(name="stew")
# Synthetic example of truncated JSON.
MALFORMED_LINE = '{"name": "cut o'


class IncrementalJobRunner:
    """Runs a streaming job repeatedly against the same job directory, writing one input file per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: Path,
        table: str,
        job: Callable[[DataFrame, str], DataFrame],
    ):
        self.spark = spark
        self.table = table
        self.job = job
        self.landing = root / "landing"
        self.folder = root / "job"
        self.landing.mkdir()
        self.n_batches = 0

    def run(self, *batches: list[dict]) -> DataFrame:
        for rows in batches:
            self.n_batches += 1
            batch_path = self.landing / f"{self.n_batches}.parquet"
            pq.write_table(make_arrow_table(self.table, rows), batch_path)
            os.utime(batch_path, (self.n_batches, self.n_batches))
        return self.job(
            stream_table(
                self.spark, str(self.landing), self.table, BatchLimit(files=1)
            ),
            str(self.folder),
        )

    def run_and_stop(self, *batches: list[dict]) -> None:
        """Run the job and inject a failure after the last batch writes its output but before it is committed."""
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(
            writer: DataStreamWriter, process_batch: Callable
        ) -> DataStreamWriter:
            def process_and_fail_last_batch(batch_df: DataFrame, batch_id: int) -> None:
                process_batch(batch_df, batch_id)
                if batch_id == self.n_batches - 1:
                    raise InterruptedError("stopped")

            return original_foreach_batch(writer, process_and_fail_last_batch)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            self.run(*batches)


def test_difficulty_report_counts_each_line_exactly_once(spark, tmp_path):
    easy_line, hard_line = (
        json_line(ingredients="Beef", **durations) for durations in (EASY, HARD)
    )
    runner = IncrementalJobRunner(
        spark, tmp_path, "feed_lines", maintain_difficulty_report
    )
    runner.run_and_stop(
        [feed_line(1, easy_line), feed_line(2, MALFORMED_LINE)],
        [feed_line(3, easy_line), feed_line(4, VALID_LINE)],
    )
    assert_same_rows(
        spark.read.csv(str(runner.folder / "report"), header=True),
        [("easy", "2", "10.0")],
    )
    report_df = runner.run(
        [
            feed_line(5, hard_line),
            feed_line(6, json_line(ingredients="beefsteak", prep_time="PT11M")),
        ]
    )
    assert_same_rows(report_df, [("easy", 3, 10.33), ("hard", 1, 70)])


def test_corruption_counts_each_line_in_four_windows_and_alerts_only_above_threshold(
    spark, tmp_path
):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    runner = IncrementalJobRunner(spark, tmp_path, "feed_lines", watch_corruption)
    runner.run_and_stop(
        [feed_line(n, VALID_LINE, 0) for n in range(9)],
        [feed_line(9, "{}", 359), feed_line(10, " ", 359)],
    )
    windows_df = runner.run([feed_line(11, MALFORMED_LINE, 360)])
    shared_windows = [
        (timestamp_at(start), 11, 2, 200 / 11, True) for start in (-720, -360, 0)
    ]
    assert_same_rows(
        windows_df,
        [
            (timestamp_at(-1080), 10, 1, 10, False),
            *shared_windows,
            (timestamp_at(360), 1, 1, 100, True),
        ],
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_corruption_counts_lines_days_out_of_order(spark, tmp_path):
    batches = [
        [feed_line(n, VALID_LINE, day * MINUTES_PER_DAY)]
        for n, day in enumerate([9, 9, 0])
    ]
    windows_df = IncrementalJobRunner(
        spark, tmp_path, "feed_lines", watch_corruption
    ).run(*batches)
    expected = [
        (timestamp_at(day * MINUTES_PER_DAY - offset), n)
        for day, n in ((0, 1), (9, 2))
        for offset in (0, 360, 720, 1080)
    ]
    assert_same_rows(windows_df.select("window_start", "n_lines"), expected)


def test_hourly_changes_counts_event_days_out_of_order_exactly_once(spark, tmp_path):
    delayed_event = change_event(3, "a", 0, 1, **EASY)
    batches = [
        [change_event(1, "a", 9 * MINUTES_PER_DAY, 9 * MINUTES_PER_DAY)],
        [change_event(2, "a", 9 * MINUTES_PER_DAY, 9 * MINUTES_PER_DAY)],
        [delayed_event],
        [delayed_event],
    ]
    hourly_df = IncrementalJobRunner(
        spark, tmp_path, "recipe_changes", count_hourly_changes
    ).run(*batches)
    assert_same_rows(
        hourly_df,
        [
            (timestamp_at(9 * MINUTES_PER_DAY), "unknown", 2, 0),
            (timestamp_at(0), "easy", 1, 10),
        ],
    )


@pytest.mark.parametrize("large", [False, True])
def test_records_are_compared_with_the_latest_archived_version(
    spark, tmp_path, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    archive_rows = [
        record(1, day=2, url="a", name="Stew", cook_time="PT90M"),
        record(2, day=1, url="a", **EASY),
    ]
    archive_df = make_df(spark, "recipe_archive", archive_rows)
    runner = IncrementalJobRunner(
        spark,
        tmp_path,
        "feed_lines",
        lambda lines_df, folder: compare_with_archive(lines_df, folder, archive_df),
    )
    runner.run_and_stop(
        [
            feed_line(1, json_line(url="a", name="STEW ", cook_time="PT1H30M")),
            feed_line(2, VALID_LINE),
        ]
    )
    raw_lines = [
        json_line(url="a", **EASY),
        json_line(url="A"),
        json_line(url="A"),
        MALFORMED_LINE,
    ]
    assert_same_rows(
        runner.run([feed_line(n, raw_line) for n, raw_line in enumerate(raw_lines, 3)]),
        [
            (1, "a", "unchanged", 1, 0),
            (3, "a", "changed", 1, -80),
            *((n, "A", "new", None, None) for n in (4, 5)),
        ],
    )


def test_event_log_deduplicates_by_event_id(spark, tmp_path):
    first_event = change_event(1, "a", 0, 0, name="Stew")
    same_payload_event = change_event(2, "a", 0, 0, name="Stew")
    empty_event = change_event(3, None, None, MINUTES_PER_DAY)
    runner = IncrementalJobRunner(spark, tmp_path, "recipe_changes", log_events_once)
    runner.run_and_stop([empty_event], [first_event, first_event, empty_event])
    assert_same_rows(
        runner.run([same_payload_event, first_event, empty_event]).select(
            "event_id", "name", "execution_date"
        ),
        [
            (1, "stew", date(2019, 11, 3)),
            (2, "stew", date(2019, 11, 3)),
            (3, None, date(2019, 11, 4)),
        ],
    )


def test_alerts_only_when_newer_edit_changes_difficulty(spark, tmp_path):
    hard_event = change_event(2, "a", 20, 2, **HARD)
    runner = IncrementalJobRunner(
        spark, tmp_path, "recipe_changes", alert_difficulty_changes
    )
    runner.run_and_stop(
        [change_event(1, "a", 10, 1, **EASY)],
        [hard_event, hard_event, change_event(3, "a", 15, 3, **MEDIUM)],
    )
    next_batch = [
        change_event(7, "a", 30, 7),
        change_event(6, "a", 20, 6, **HARD),
        change_event(5, "b", 0, 5),
        change_event(4, "a", None, 4),
        hard_event,
    ]
    assert_same_rows(
        runner.run(next_batch),
        [
            (2, "a", timestamp_at(20), "easy", "hard"),
            (7, "a", timestamp_at(30), "hard", "unknown"),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_alerts_match_sequential_processing(spark, tmp_path):
    difficulties = [("easy", EASY), ("hard", HARD), ("hard", HARD)]
    events = [
        change_event(n, "hot", n - n * n % 7, n // 2, **difficulties[n % 3][1])
        for n in range(200)
    ]
    expected, current = [], events[0]
    for incoming in events[1:]:
        if incoming["changed_at"] >= current["changed_at"]:
            old_difficulty, new_difficulty = (
                difficulties[event["event_id"] % 3][0] for event in (current, incoming)
            )
            if old_difficulty != new_difficulty:
                expected.append(
                    (
                        incoming["event_id"],
                        "hot",
                        incoming["changed_at"],
                        old_difficulty,
                        new_difficulty,
                    )
                )
            current = incoming
    runner = IncrementalJobRunner(
        spark, tmp_path, "recipe_changes", alert_difficulty_changes
    )
    assert_same_rows(runner.run(events[:91], events[91:]), expected)


def test_hourly_changes_deduplicates_and_quarantines_late_and_null_timestamp_events(
    spark, tmp_path
):
    future_event = change_event(1, None, 30 * MINUTES_PER_DAY, 0, **HARD)
    on_time_event = change_event(2, "a", 59, 59, **EASY)
    boundary_event = change_event(4, "a", 0, MINUTES_PER_DAY, cook_time="PT15M")
    late_event = change_event(5, "a", 0, MINUTES_PER_DAY + 1, name="Kept Whole")
    runner = IncrementalJobRunner(
        spark, tmp_path, "recipe_changes", count_hourly_changes
    )
    runner.run_and_stop(
        [future_event, on_time_event],
        [on_time_event, change_event(3, "a", None, 60), boundary_event, late_event],
    )
    hourly_df = runner.run(
        [boundary_event, late_event, change_event(6, "a", 60, MINUTES_PER_DAY + 2)]
    )
    assert_same_rows(
        hourly_df,
        [
            (timestamp_at(30 * MINUTES_PER_DAY), "hard", 1, 70),
            (timestamp_at(0), "easy", 2, 12.5),
            (timestamp_at(60), "unknown", 1, 0),
        ],
    )
    quarantined_df = spark.read.parquet(str(runner.folder / "set_aside"))
    assert_same_rows(
        quarantined_df.select("event_id", "name"), [(3, None), (5, "Kept Whole")]
    )


def test_late_edit_merges_two_sessions(spark, tmp_path):
    first_edit = change_event(9, "a", 0, 0)
    runner = IncrementalJobRunner(
        spark, tmp_path, "recipe_changes", track_edit_sessions
    )
    runner.run_and_stop(
        [first_edit, change_event(1, "b", 0, 0), change_event(2, "b", 30.01, 31)],
        [change_event(3, "a", 60, 60), first_edit],
    )
    sessions_df = runner.run(
        [
            change_event(4, "a", 30, 9 * MINUTES_PER_DAY),
            first_edit,
            change_event(5, "", 1, 1),
            change_event(6, "a", None, 1),
        ]
    )
    assert_same_rows(
        sessions_df,
        [
            ("a", timestamp_at(0), timestamp_at(60), 3, 3),
            ("b", timestamp_at(0), timestamp_at(0), 1, 1),
            ("b", timestamp_at(30.01), timestamp_at(30.01), 1, 2),
        ],
    )
