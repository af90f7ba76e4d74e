"""Ingest new JSON files as processed records into the validated and corrupted zones."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockpot.logs import log
from stockpot.operators.feed import classify_lines
from stockpot.sources.feed import FeedZones, stream_lines
from stockpot.sources.files import Folder
from stockpot.sources.streams import BatchLimit
from stockpot.streaming.runs import run_available_now

_CLAIMS_FOLDER = "loads"


def ingest_feed(
    spark: SparkSession,
    input_folder: str,
    checkpoint: str,
    zones: FeedZones,
    run_date: date | None = None,
    limit: BatchLimit = BatchLimit(),
) -> None:
    """Ingest files not yet recorded in the checkpoint, routing each non-blank line to exactly one zone.

    Records are written to the partition for ``run_date``, which defaults to today.
    """
    run_date = run_date or date.today()
    claims_dir = Folder(spark, checkpoint) / _CLAIMS_FOLDER

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        execution_date, load = _claim_load(claims_dir / str(batch_id), run_date)
        log.info("ingest: batch %d is load %s of %s", batch_id, load, execution_date)
        zones.write_day(batch_df, execution_date, load)

    classified_df = classify_lines(
        stream_lines(spark, input_folder, limit), zones.validated.added_columns()
    )
    run_available_now(classified_df, "ingest", checkpoint, write_batch)


def has_started_batch(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether any ingestion batch has started."""
    return (Folder(spark, checkpoint) / _CLAIMS_FOLDER).exists()


def has_unfinished_batch(spark: SparkSession, checkpoint: str) -> bool:
    """Return whether the last run left an uncommitted batch, which the next run will replay."""
    checkpoint_dir = Folder(spark, checkpoint)
    claimed_ids = [
        int(batch_dir.name)
        for batch_dir in (checkpoint_dir / _CLAIMS_FOLDER).children()
    ]
    return (
        bool(claimed_ids)
        and not (checkpoint_dir / "commits" / str(max(claimed_ids))).exists()
    )


def _claim_load(batch_dir: Folder, run_date: date) -> tuple[date, str]:
    """Persist and return a batch's execution date and load name before it writes any data.

    A replay reuses the claim and overwrites the first attempt, even if it runs on a later day. The
    load name is random because batch IDs restart at 0 with a new checkpoint.
    """
    claims = batch_dir.children()
    claim = (
        claims[0]
        if claims
        else (batch_dir / f"{run_date.isoformat()}_batch-{uuid.uuid4().hex}").create()
    )
    day, load = claim.name.split("_")
    return date.fromisoformat(day), load
