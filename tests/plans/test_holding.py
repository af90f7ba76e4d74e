from datetime import date

import pytest

from stockpot.plans.ingest.holding import QuarantinedArchive
from tests.support import assert_same_rows, make_df, record

# Cook times for the anomalous days. All other days in the four weeks have two ten-minute records.
ANOMALOUS_DAYS = {3: ["PT10M"] * 5, 9: ["", "PT10M"], 14: [""] * 5, 20: ["PT10M"] * 4}
COOK_TIMES_BY_DAY = {
    day: ANOMALOUS_DAYS.get(day, ["PT10M"] * 2) for day in range(1, 29)
}


def expected_summary(quarantine_reasons: dict[int, str]) -> list[tuple]:
    zone_by_day = {
        day: "held" if day in quarantine_reasons else "validated"
        for day in COOK_TIMES_BY_DAY
    }
    return [
        (
            date(2019, 10, day),
            zone_by_day[day],
            len(t),
            10 * t.count("PT10M"),
            quarantine_reasons.get(day),
        )
        for day, t in COOK_TIMES_BY_DAY.items()
    ]


def test_failing_partitions_are_quarantined_and_interrupted_release_can_be_retried(
    spark, tmp_path, monkeypatch
):
    records = [
        record(day, day, cook_time=time)
        for day, times in COOK_TIMES_BY_DAY.items()
        for time in times
    ]
    archive = QuarantinedArchive(spark, str(tmp_path))
    archive.store(make_df(spark, "recipe_archive", records))
    quarantine_reasons = {3: "unusual_volume", 9: "lost_times"}
    assert_same_rows(
        archive.summary(),
        expected_summary(quarantine_reasons | {14: "lost_times,unusual_volume"}),
    )

    def failing_remove_days(days):
        raise InterruptedError

    accepted_days = [date(2019, 10, 14), date(2019, 10, 1)]
    original_files = set(archive.validated.read().inputFiles())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(archive.held, "remove_days", failing_remove_days)
        archive.release(accepted_days)
    for _ in range(2):
        QuarantinedArchive(spark, str(tmp_path)).release(accepted_days)
    assert_same_rows(archive.summary(), expected_summary(quarantine_reasons))
    assert original_files < set(archive.validated.read().inputFiles())

    archive.store(
        make_df(spark, "recipe_archive", [*records, record(99, 20, cook_time="PT10M")])
    )
    assert archive.held.days() == [date(2019, 10, day) for day in (3, 9, 20)]
    assert (
        archive.validated.read().count() + archive.held.read().count()
        == len(records) + 1
    )
