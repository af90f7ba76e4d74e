"""Run a streaming query until all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stockpot.logs import stage
from stockpot.session import temporary_setting


def run_available_now(
    stream_df: DataFrame,
    name: str,
    checkpoint: str,
    handle_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Call ``handle_batch`` on each available micro-batch and await termination. Failures are logged and re-raised.

    Each batch writes one file per state partition. Jobs with only a few aggregates in their state should
    set ``state_partitions`` well below the thousands of shuffle partitions used on a large cluster.
    """
    with stage(name):
        writer = stream_df.writeStream.outputMode(mode).option(
            "checkpointLocation", checkpoint
        )
        with temporary_setting(
            stream_df.sparkSession, "spark.sql.shuffle.partitions", state_partitions
        ):
            query = writer.trigger(availableNow=True).foreachBatch(handle_batch).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
