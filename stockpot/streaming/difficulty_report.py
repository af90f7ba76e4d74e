"""Update the difficulty report incrementally as feed lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from stockpot.operators.difficulty import DEFAULT_KEYWORD, average_by_difficulty
from stockpot.operators.feed import parse_lines
from stockpot.operators.preprocess import filter_timed_records, filter_by_ingredient
from stockpot.schema import Schema
from stockpot.sources.csv_reports import read_report, write_report
from stockpot.sources.files import Folder
from stockpot.streaming.runs import run_available_now

RUNNING_REPORT_SCHEMA: Schema = {
    "difficulty": "string",
    "n_records": "bigint",
    "avg_total_cooking_time": "double",
}


def maintain_difficulty_report(
    lines: DataFrame, folder: str, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Write the report as CSV to ``<folder>/report`` after each batch, and return the latest report.

    The streaming state holds a count and a sum per difficulty, so earlier input is never reprocessed.
    """
    report_df = average_by_difficulty(
        filter_timed_records(filter_by_ingredient(parse_lines(lines), keyword))
    )
    report_path = (Folder(lines.sparkSession, folder) / "report").create().path

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        write_report(batch_df, report_path, desc("avg_total_cooking_time"))

    run_available_now(
        report_df,
        "running report",
        f"{folder}/checkpoint",
        write_batch,
        mode="complete",
        state_partitions=2,
    )
    return read_report(lines.sparkSession, report_path, RUNNING_REPORT_SCHEMA)
