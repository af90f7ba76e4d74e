import pytest

from stockpot.sources.csv_reports import read_report, write_report
from stockpot.sources.tables import create_local_table
from tests.support import collect_rows

SCHEMA = {"keyword": "string", "minutes": "double"}


def test_report_overwrites_previous_report_and_round_trips_in_sorted_order(
    spark, tmp_path
):
    expected = [
        (" ham ", 0.1),
        ('say "when", \\', 2.0),
        ("two\nlines", 2.4e9),
        ("#味噌", 1e20),
    ]
    for rows in ([("earlier", 1.0)], expected[::-1]):
        write_report(create_local_table(spark, rows, SCHEMA), str(tmp_path), "minutes")
    assert collect_rows(read_report(spark, str(tmp_path), SCHEMA)) == expected


@pytest.mark.parametrize("target", ["", "recipes.csv"])
def test_non_report_files_are_not_overwritten(spark, tmp_path, target):
    (tmp_path / "recipes.csv").write_text("kept")
    with pytest.raises(FileExistsError):
        write_report(
            create_local_table(spark, [], SCHEMA), str(tmp_path / target), "minutes"
        )
    assert (tmp_path / "recipes.csv").read_text() == "kept"
