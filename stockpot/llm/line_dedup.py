"""Remove boilerplate lines, identified by the number of distinct sites they appear on.

A line repeated a million times on one site may be content; a line shared by many sites is a cookie
notice, a menu or a license. Distinct sites per line are estimated with HyperLogLog sketches, which merge in
a regular aggregation, so even the most common line shuffles only one small row per task. Exact counts are
computed only for lines whose estimate is too close to the threshold.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    min_by,
    posexplode,
    sha2,
    size,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stockpot.functions.expressions import quoted
from stockpot.llm.tasks import with_struct_fields
from stockpot.operators.joins import lookup_join
from stockpot.sources.scratch import store, store_with_stats

# Ordinary duplicates rarely appear on more than three sites, while a rare license line may appear on only four.
MIN_SITES = 4

_TRIM_CHARS = " \t\r"
_STANDARD_ERRORS = 6
_POSITION_MASK = 2**32 - 1


def remove_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from each ``text``, and add ``n_lines_removed``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. Blank
    lines are kept. Rows with a null site are cleaned but do not count toward ``min_sites``. Null text stays null,
    and text that is all boilerplate becomes empty. All rows and other columns are preserved, including duplicates
    and rows with a null ``doc_id``; an existing ``n_lines_removed`` column is replaced.
    """
    cleaned = _strip_boilerplate_lines(docs, site_col, min_sites, sketch_bits)
    return cleaned.select(
        *_restore_input_columns(docs.drop("n_lines_removed")), "n_lines_removed"
    )


def drop_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = 10,
    min_article_chars: int = 300,
) -> DataFrame:
    """Remove lines as ``remove_boilerplate`` does, but add no column and drop rows that the removal leaves blank.

    A text of at least ``min_article_chars`` characters that would be removed entirely is treated as a syndicated article.
    One copy is kept unchanged: the one with the smallest ``doc_id``, with nulls ordered last.
    """
    cleaned = _strip_boilerplate_lines(docs, site_col, min_sites, sketch_bits)
    is_all_boilerplate = (col("n_lines_removed") > 0) & ~col("text").rlike(r"\S")
    duplicate_articles = cleaned.filter(
        is_all_boilerplate & (length("doc.text") >= min_article_chars)
    )
    canonical_doc = min_by(
        "doc", struct(col("doc.doc_id").isNull(), "doc.doc_id")
    ).alias("doc")
    deduplicated_articles = (
        duplicate_articles.groupBy(sha2("doc.text", 256))
        .agg(canonical_doc)
        .select("doc.*")
    )
    return (
        cleaned.filter(~is_all_boilerplate)
        .select(_restore_input_columns(docs))
        .union(deduplicated_articles)
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` that occurs with at least ``min_sites`` distinct ``site`` values.

    Lines whose estimate is within six standard errors plus one site of the threshold are counted exactly.
    """
    occurrences = occurrences.filter(col("site").isNotNull())
    margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias(
        "estimate"
    )
    candidates = store(
        occurrences.groupBy("line")
        .agg(estimate)
        .filter(col("estimate") >= min_sites - margin),
        "spread",
    )

    is_above_margin = col("estimate") > min_sites + margin
    borderline_lines = store_with_stats(
        candidates.filter(~is_above_margin).select("line"), "doubtful-lines"
    )
    line_sites = (
        lookup_join(occurrences, borderline_lines, "line", spread_by="row")
        .select("line", "site")
        .distinct()
    )
    confirmed_lines = (
        line_sites.groupBy("line").count().filter(col("count") >= min_sites)
    )
    return (
        candidates.filter(is_above_margin)
        .select("line")
        .union(confirmed_lines.select("line"))
    )


def _strip_boilerplate_lines(
    docs: DataFrame, site_col: str, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the cleaned ``text`` and ``n_lines_removed``, nesting the input row in ``doc`` to avoid name collisions."""
    row_hash = xxhash64("doc_id", "text").alias("row")
    site_hash = when(
        col(quoted(site_col)).isNotNull(), xxhash64(quoted(site_col))
    ).alias("site")
    lines = docs.select(row_hash, site_hash, "text").select(
        "row", "site", posexplode(split("text", "\n"))
    )
    non_blank_lines = lines.filter(_trim_line(col("col")) != "")
    occurrences = store(
        non_blank_lines.select(
            "row", "site", "pos", _hash_line(col("col")).alias("line")
        ),
        "lines",
    )

    boilerplate = store_with_stats(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits), "boilerplate"
    )
    matches = lookup_join(occurrences, boilerplate, "line", spread_by="row")
    line_ids_to_remove = collect_set(_make_line_id(col("line"), col("pos"))).alias(
        "unwanted"
    )
    removals = store_with_stats(
        matches.groupBy("row").agg(line_ids_to_remove), "removals"
    )
    keyed_docs = docs.select(
        row_hash, spark_partition_id().alias("task"), struct("*").alias("doc")
    )
    docs_with_removals = lookup_join(
        keyed_docs, removals, "row", spread_by="task", how="left"
    )
    cleaned = transform(array(split("doc.text", "\n")), _remove_unwanted_lines)[0]
    unchanged = _make_result_struct(col("doc.text"), lit(0))
    return with_struct_fields(
        docs_with_removals, when(col("unwanted").isNull(), unchanged).otherwise(cleaned)
    )


def _remove_unwanted_lines(lines: Column) -> Column:
    retained_ids = array_except(
        transform(
            lines, lambda line, position: _make_line_id(_hash_line(line), position)
        ),
        "unwanted",
    )
    retained_lines = transform(
        retained_ids,
        lambda line_id: lines[line_id.bitwiseAND(_POSITION_MASK).cast("int")],
    )
    return _make_result_struct(array_join(retained_lines, "\n"), size("unwanted"))


def _make_line_id(line_hash: Column, position: Column) -> Column:
    """Build a line ID from the upper 32 bits of the line's hash and its position in the text."""
    return line_hash.bitwiseAND(~_POSITION_MASK) + position


def _restore_input_columns(docs: DataFrame) -> list[Column]:
    return [
        col(name) if name.lower() == "text" else col("doc")[name].alias(name)
        for name in docs.columns
    ]


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _hash_line(line: Column) -> Column:
    return xxhash64(_trim_line(line))


def _make_result_struct(text: Column, n_removed: Column) -> Column:
    return struct(text.alias("text"), n_removed.cast("long").alias("n_lines_removed"))
