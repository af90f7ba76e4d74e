"""Recover intact fields from quarantined lines and re-ingest them into the validated zone."""

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, lit, try_element_at

from stockpot.functions.expressions import evaluate_once
from stockpot.functions.json_lines import intact_fields
from stockpot.logs import log, stage
from stockpot.operators.feed import with_content_flag
from stockpot.operators.joins import lookup_join
from stockpot.schema import JSON_KEYS, PROCESSED_RECIPE_SCHEMA
from stockpot.sources.feed import FeedZones
from stockpot.sources.scratch import store, store_with_stats

# Recipe fields, ordered from most to least selective.
_FIELDS = "ingredients description image url name date_published recipe_yield cook_time prep_time".split()
_HASHES = f"array({', '.join(f'xxhash64({index}, {field})' for index, field in enumerate(_FIELDS))}) AS hashes"
_INTACT_HASHES = "transform(hashes, (hash, place) -> IF(getbit(intact, place) = 1, hash, 0)) AS intact_hashes"


def reingest_salvaged(zones: FeedZones, run_date: date | None = None) -> int:
    """Append records salvaged from malformed lines under ``run_date`` (default: today) and return their count.

    A record is skipped if it has no content or matches a validated record on all its intact fields,
    meaning the line was resent in full or already salvaged. This makes the job idempotent.
    New records are deduplicated, and existing data is never modified.
    """
    with stage("salvaging quarantined lines"):
        candidates = store(
            _salvage_records(zones.corrupted.read()), "salvage-candidates"
        )
        unmatched = candidates.join(
            _get_validated_hashes(candidates, zones.validated.read()),
            "intact_hashes",
            "left_anti",
        )
        new_records = store_with_stats(
            unmatched.select(*PROCESSED_RECIPE_SCHEMA).distinct(), "salvaged"
        )
        if new_records.n_rows:
            partition_date = run_date or date.today()
            load_id = f"salvage-{uuid.uuid4().hex}"
            zones.validated.write_day(new_records.rows, partition_date, load_id)
            zones.salvaged.write_day(new_records.rows, partition_date, load_id)
    log.info("salvaged %d records", new_records.n_rows)
    return new_records.n_rows


def _salvage_records(corrupted: DataFrame) -> DataFrame:
    """Return distinct processed records from malformed lines, with an ``intact`` bitmask of the recovered fields."""
    members = corrupted.filter("reason = 'malformed'").select(
        evaluate_once(intact_fields("corrupt_record")).alias("members")
    )
    raw_records = members.select(
        *(
            try_element_at("members", lit(key)).alias(field)
            for field, key in JSON_KEYS.items()
        )
    )
    intact_mask_sql = " + ".join(
        f"IF({field} IS NULL, 0, {2**index})" for index, field in enumerate(_FIELDS)
    )
    records = with_content_flag(
        raw_records.withColumn("intact", expr(intact_mask_sql))
    ).filter("has_content")
    deduplicated = records.select(*PROCESSED_RECIPE_SCHEMA, "intact").distinct()
    return deduplicated.selectExpr("*", _HASHES).selectExpr("*", _INTACT_HASHES)


def _get_validated_hashes(candidates: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the ``intact_hashes`` of validated records after applying the candidates' field bitmasks.

    The join key, ``anchor``, is the hash of a candidate's most selective intact field. Records join to the
    distinct bitmasks per anchor, not to individual candidates, so fan-out is bounded even if many share a URL.
    """
    anchor_masks = candidates.selectExpr(
        "array_remove(intact_hashes, 0L)[0] AS anchor", "intact"
    )
    # Nine fields allow at most 511 bitmasks per anchor.
    masks_by_anchor = store_with_stats(
        anchor_masks.groupBy("anchor").agg(collect_set("intact").alias("ways")),
        "salvage-anchors",
    )
    exploded_hashes = validated.selectExpr(_HASHES).selectExpr(
        "hashes", "explode(hashes) AS anchor"
    )
    hashes_with_masks = lookup_join(
        exploded_hashes, masks_by_anchor, "anchor", spread_by="hashes"
    ).selectExpr("hashes", "explode(ways) AS intact")
    return hashes_with_masks.selectExpr(_INTACT_HASHES).distinct()
