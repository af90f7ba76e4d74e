"""Recipe versioning. Recipes are keyed by exact url; each archive record or change event is a version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stockpot.operators.sequences import KeySequences

ARCHIVE_ORDER = ("arrival_date", "record_id")
VERSION_ORDER = ("changed_at", "event_id")
IS_VERSION = "url != '' AND changed_at IS NOT NULL"


def get_latest_per_url(
    df: DataFrame, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the ``order`` and ``columns`` values of the latest row for each url.

    Uses an aggregate instead of a window to avoid skew: with partial aggregation, even a url that
    accounts for a third of all rows shuffles only one row per task.
    """
    latest = expr(
        f"max_by(struct({', '.join([*order, *columns])}), struct({', '.join(order)})) AS last"
    )
    return df.groupBy("url").agg(latest).select("url", "last.*")


def get_latest_archive_records(archive: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep each recipe's archive record of latest arrival, then highest id."""
    return get_latest_per_url(archive.filter("url != ''"), ARCHIVE_ORDER, columns)


def get_latest_events(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each recipe's latest change event by edit time, breaking ties by highest id."""
    return get_latest_per_url(changes.filter(IS_VERSION), VERSION_ORDER, columns)


def filter_valid_versions(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter to events with a url and an edit time. Redelivered events remain as exact duplicates."""
    return changes.filter(IS_VERSION).select("url", *VERSION_ORDER, *columns)


def build_version_sequences(changes: DataFrame) -> KeySequences:
    """Build a ``KeySequences`` over each recipe's versions in edit order."""
    return KeySequences(changes.filter(IS_VERSION), "url", VERSION_ORDER)


def pair_with_previous_version(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pair each version with its predecessor, whose id and ``columns`` are added as ``previous_<name>``.

    Deduplicating redelivered events and computing the lag share a single shuffle.
    """
    sequences = build_version_sequences(changes)
    versions = sequences.thinned(filter_valid_versions(changes, columns))
    return sequences.with_previous(versions, ["event_id", *columns]).filter(
        "previous_event_id IS NOT NULL"
    )
