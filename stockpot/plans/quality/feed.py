"""Feed checks: schema drift, missing and duplicate files, and recoverable fields in malformed lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, inline, lit

from stockpot.functions.json_lines import (
    intact_fields,
    json_type,
    deduplicate_members,
    mask_string_values,
    extract_top_level_members,
)
from stockpot.functions.text import fingerprint
from stockpot.operators.feed import parse_lines
from stockpot.operators.joins import lookup_join
from stockpot.operators.sequences import KeySequences, RunningAggregate
from stockpot.schema import JSON_KEYS
from stockpot.sources.scratch import store, store_with_stats
from stockpot.sources.tables import read_table


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON key and value type in the feed, and whether the fixed schema expects it.

    Lines are pre-aggregated by shape (the line with string values masked), so only the few distinct shapes are parsed.
    """
    time_range_aggs = expr("min(first_seen) AS first_seen"), expr(
        "max(last_seen) AS last_seen"
    )
    lines = read_table(spark, data_dir, "feed_lines").withColumn(
        "shape", mask_string_values("raw_line")
    )
    shapes = (
        lines.selectExpr("shape", "arrived_at AS first_seen", "arrived_at AS last_seen")
        .groupBy("shape")
        .agg(expr("count(1) AS n_lines"), *time_range_aggs)
    )
    observed_fields = (
        shapes.withColumn("members", extract_top_level_members("shape"))
        .select("*", inline(deduplicate_members("members")).alias("json_key", "value"))
        .groupBy("json_key", json_type("value").alias("json_type"))
        .agg(expr("sum(n_lines) AS n_lines"), *time_range_aggs)
    )
    is_expected = col("json_key").isin(*JSON_KEYS.values()) & col("json_type").isin(
        "string", "null"
    )
    return observed_fields.withColumn("expected", is_expected)


def salvage_broken_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the intact recipe fields from malformed lines that start as a JSON object."""
    lines = parse_lines(read_table(spark, data_dir, "feed_lines"))
    malformed_lines = lines.filter("status = 'malformed'")
    return malformed_lines.select(
        "line_id", explode(intact_fields("raw_line")).alias("json_key", "raw_value")
    )


def feed_file_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file's landed line count with the count declared in the sender's manifest."""
    landed_files = (
        read_table(spark, data_dir, "feed_lines")
        .groupBy("file_id")
        .agg(expr("count(1) AS landed_lines"))
    )
    manifest = read_table(spark, data_dir, "feed_files").withColumn("listed", lit(True))
    status_sql = """CASE WHEN listed IS NULL THEN 'unlisted'
                     WHEN declared_lines IS NULL THEN 'undeclared'
                     WHEN landed_lines = declared_lines THEN 'complete'
                     WHEN landed_lines = 0 THEN 'missing'
                     WHEN landed_lines < declared_lines THEN 'short'
                     ELSE 'surplus' END AS status"""
    files = manifest.join(landed_files, "file_id", "full").fillna(0, "landed_lines")
    return files.selectExpr(
        "file_id", "file_path", "declared_lines", "landed_lines", status_sql
    )


def resent_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that exactly duplicate an earlier file, causing the same lines to be ingested twice."""
    file_digests = store(
        compute_file_digests(read_table(spark, data_dir, "feed_lines")), "file-digests"
    )
    digest_groups = file_digests.groupBy("digest").agg(
        expr("min_by(file_id, struct(arrived_at, file_id)) AS original_file_id"),
        expr("count(1) AS n_files"),
    )
    originals = store_with_stats(
        digest_groups.filter("n_files > 1").drop("n_files"), "original-files"
    )
    duplicates = lookup_join(
        file_digests, originals, "digest", spread_by="file_id"
    ).filter("file_id != original_file_id")
    return duplicates.select("file_id", "original_file_id", "n_lines")


def compute_file_digests(lines: DataFrame) -> DataFrame:
    """Return each file's ``n_lines``, earliest ``arrived_at`` and an order-sensitive 240-bit ``digest`` of its lines.

    Each line is hashed with its position and the hashes are combined by XOR. XOR is commutative and
    associative, which allows partial aggregation without collecting a whole file into one partition.
    """
    sequences = KeySequences(lines, "file_id", ("line_no", "line_id"))
    line_fingerprints = lines.select(
        "file_id",
        "line_no",
        "line_id",
        "arrived_at",
        fingerprint("raw_line").alias("line"),
    )
    positional_hashes = sequences.with_running(
        line_fingerprints, position=RunningAggregate("sum", "1")
    ).withColumn(
        "hash", expr("sha2(concat(line, CAST(string(position) AS BINARY)), 256)")
    )
    xor_chunks_sql = ", ".join(
        f"bit_xor(bigint(conv(substr(hash, {start}, 15), 16, 10)))"
        for start in (1, 16, 31, 46)
    )
    return positional_hashes.groupBy("file_id").agg(
        expr("count(1) AS n_lines"),
        expr("min(arrived_at) AS arrived_at"),
        expr(f"concat_ws('-', count(1), {xor_chunks_sql}) AS digest"),
    )
