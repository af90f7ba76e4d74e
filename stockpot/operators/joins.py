"""Joins that choose a strategy from measured table sizes and salt hot keys to handle skew."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc, expr, rand, xxhash64

from stockpot.sources.scratch import SizedTable

BROADCAST_BYTES = 64 * 2**20
DRAWN_SHARE = 0.01
FREQUENT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 4096
SALTS = 1024


def lookup_join(
    df: DataFrame, lookup: SizedTable, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join with a lookup table that has unique keys, using a broadcast join if it is small, else ``salted_join``."""
    if lookup.n_bytes <= BROADCAST_BYTES:
        return df.join(broadcast(lookup.rows), key, how)
    return salted_join(df, lookup.rows, key, spread_by, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Perform a skew-tolerant inner or left join with a lookup table that has unique keys.

    Hot keys are detected by sampling. Their rows are hashed on ``spread_by`` into ``SALTS`` buckets, and the
    matching lookup row is replicated to each bucket. Sampling affects only performance, not the result.
    """
    hot_key_hashes = _find_hot_key_hashes(df, key)
    if not hot_key_hashes:
        return df.join(lookup, key, how)
    n_salts = (
        f"IF(xxhash64({key}) IN ({', '.join(map(str, hot_key_hashes))}), {SALTS}L, 1L)"
    )
    salted = df.withColumn("_salt", expr(f"pmod(xxhash64({spread_by}), {n_salts})"))
    replicated = lookup.withColumn(
        "_salt", expr(f"explode(sequence(0L, {n_salts} - 1))")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _find_hot_key_hashes(df: DataFrame, key: str) -> list[int]:
    counts = (
        df.select(xxhash64(key).alias("hash"))
        .filter(rand(seed=0) < DRAWN_SHARE)
        .groupBy("hash")
        .count()
    )
    hot_keys = counts.filter(col("count") >= FREQUENT_KEY_ROWS * DRAWN_SHARE)
    return [
        row.hash
        for row in hot_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ]
