"""Splitting regions of the Jaccard metric space into Voronoi cells with triangle-inequality windows.

A few documents make poor pivots for texts: nearly every text is at distance 1 from all of them,
and so lies in every window. Here every member of a region founds a pivot, the *pool* of the
shingles that it is the first to hold. The distance of a set x from a pivot p is its Jaccard
distance from the nearest subset of the pool, d(x, p) = 1 - |x ∩ pool| / |x|. Like any distance from
a set of points it obeys the triangle inequality: |d(x, p) - d(y, p)| <= d(x, y). Pools are
disjoint, so asking once for the owner of each shingle gives the distances from all pivots.

With r the largest distance of a link, and 1 - r - ``MARGIN`` the reach of a pivot:

- A set's *home* is the cell of its nearest pivot, or the outer cell if it is out of every pivot's reach.
- A partner at home with pivot q forces d(x, q) <= d(x, nearest) + 2r and d(x, q) <= reach + r. That is
  the window of q, and x *visits* each earlier cell in whose window it lies.

So every linked pair meets in exactly one cell in which they are not both visitors. Shingles that
most of a region holds cannot split it, and are in no pool.

The owners are found in two shuffles of packed blocks: from batches of texts to buckets of
shingles, and back. A batch offers each shingle once, however many of its texts hold it. Shingles go
by short keys; a collision merges them into one pool, which costs no link.
"""

from collections.abc import Iterator
from enum import IntEnum
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from stockpot.llm.arrays import (
    to_binary_array,
    splitmix64_finalize,
    offsets,
    pack_columns,
    concat_ranges,
    run_slices,
    find_runs,
    unpack,
)
from stockpot.llm.shingles import ShingleSets
from stockpot.llm.tasks import compute_num_groups, to_record_batch
from stockpot.llm.texts import text_slices

MARGIN = 0.1
OUTER_CELL = 2**63 - 1
TEXT_BYTES_PER_BUCKET = 8 * 2**20

_MEMBER_BITS = 12
_KEY_BITS = 28
_MAX_BUCKETS = 2 ** (63 - _KEY_BITS - _MEMBER_BITS)
_ROUNDING_TOLERANCE = 1e-9
_BLOCKS_SCHEMA = "bucket long, batch long, kind long, block binary"
_ASSIGNMENTS_SCHEMA = (
    "doc_id long, text_hash long, region long, digest binary, n_shingles long, n_pooled long, "
    "cell long, is_visitor boolean"
)


class _BlockKind(IntEnum):
    OFFERS = 0  # For a bucket: a batch's keys, each with its first holder, further holders and group.
    OWNERS = 1  # For a batch: the first holder, group, owner and all holders of the keys that other batches offered.
    MEMBERS = 2  # A batch's own note of its members.
    GROUPS = (
        3  # A batch's own note of who holds each key that several of its members hold.
    )


def assign_to_cells(
    members: DataFrame, n_bytes: int, width: int, radius: float
) -> DataFrame:
    """Give a row for each ``cell`` of its ``region`` in which a member is at home or ``is_visitor``.

    Members have ``doc_id``, ``text`` (``n_bytes`` in all), ``region`` and ``region_size``. Rows also describe the
    member: a ``text_hash``, the ``digest`` of its set, its ``n_shingles``, and how many are in pools, ``n_pooled``.
    """

    def choose_cells(blocks: pa.Table) -> pa.Table:
        return _choose_cells(blocks, radius)

    n_buckets = min(
        compute_num_groups(members.sparkSession, n_bytes, TEXT_BYTES_PER_BUCKET),
        _MAX_BUCKETS,
    )
    numbers = (col(name).cast("long") for name in ("doc_id", "region", "region_size"))
    # In a fixed order, a task that runs again makes the very same batches.
    ordered = members.select(*numbers, xxhash64("text").alias("text_hash"), "text")
    ordered = ordered.sortWithinPartitions("region", "doc_id", "text_hash")
    offers = ordered.mapInArrow(
        partial(_emit_shingles, width=width, n_buckets=n_buckets), _BLOCKS_SCHEMA
    )
    owners = offers.groupBy("bucket").applyInArrow(_find_shingle_owners, _BLOCKS_SCHEMA)
    return owners.groupBy("batch").applyInArrow(choose_cells, _ASSIGNMENTS_SCHEMA)


def _unpack_blocks_of_kind(
    blocks: pa.Table, kind: _BlockKind, dtype: type = np.int64
) -> list[np.ndarray]:
    wanted = blocks["block"].filter(blocks["kind"].to_numpy() == kind)
    return [unpack(block).astype(dtype, copy=False) for block in wanted.to_pylist()]


def _emit_shingles(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    # A member, and the pivot that it founds, has the number of its batch plus its place in the batch.
    batch = TaskContext.get().partitionId() << 32
    for members in (
        rows[part]
        for rows in batches
        for part in text_slices(rows["text"], most_texts=2**_MEMBER_BITS)
    ):
        sets = ShingleSets.of(members["text"], width)
        keys = splitmix64_finalize(
            sets.values
            ^ np.repeat(members["region"].to_numpy().view(np.uint64), sets.sizes)
        )
        keys = (keys % np.uint64(n_buckets << _KEY_BITS)).view(np.int64)
        postings = np.sort(keys << _MEMBER_BITS | sets.holders())
        keys = postings >> _MEMBER_BITS
        holders = postings & (2**_MEMBER_BITS - 1)
        firsts, n_holders = find_runs(keys)
        is_shared = n_holders > 1
        offers = (holders[firsts], n_holders - 1, np.cumsum(is_shared) * is_shared)

        keys, rows = keys[firsts], []
        for bucket, run in run_slices(keys >> _KEY_BITS):
            steps = np.diff(keys[run], prepend=bucket << _KEY_BITS)
            rows.append(
                (
                    bucket,
                    batch,
                    _BlockKind.OFFERS,
                    pack_columns(steps, *(column[run] for column in offers)),
                )
            )
        sharers = concat_ranges(firsts[is_shared], n_holders[is_shared])
        opens_group = sharers == np.repeat(firsts[is_shared], n_holders[is_shared])
        facts = (
            members[name].to_numpy()
            for name in ("doc_id", "text_hash", "region", "region_size")
        )
        any_bucket = int(splitmix64_finalize(np.array([batch]))[0]) % n_buckets
        rows.append(
            (
                any_bucket,
                batch,
                _BlockKind.GROUPS,
                pack_columns(opens_group, holders[sharers]),
            )
        )
        rows.append(
            (
                any_bucket,
                batch,
                _BlockKind.MEMBERS,
                pack_columns(*facts, sets.sizes, *sets.digests().T),
            )
        )
        yield to_record_batch(rows, _BLOCKS_SCHEMA)
        batch += len(members)


def _find_shingle_owners(blocks: pa.Table) -> pa.Table:
    """Tell the batches that offered the same key who holds it first, and how many do. Their notes pass through."""
    blocks = blocks.sort_by("batch")
    is_offer, offers = blocks[
        "kind"
    ].to_numpy() == _BlockKind.OFFERS, _unpack_blocks_of_kind(
        blocks, _BlockKind.OFFERS, np.int32
    )
    if not offers:
        return blocks
    for offer in offers:
        np.cumsum(offer[0], out=offer[0])
    batches = np.repeat(
        blocks["batch"].to_numpy()[is_offer], [offer.shape[1] for offer in offers]
    )
    keys, holders, n_further, groups = np.concatenate(offers, axis=1)
    del offers

    by_key = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    firsts, n_batches = find_runs(by_key >> 32)
    firsts = firsts[n_batches > 1]
    n_batches = n_batches[n_batches > 1]
    contested = by_key[concat_ranges(firsts, n_batches)] & (2**32 - 1)
    starts = offsets(n_batches)[:-1]
    owners = np.repeat(
        batches[contested[starts]] + holders[contested[starts]], n_batches
    )
    n_holders = np.repeat(np.add.reduceat(n_further[contested] + 1, starts), n_batches)

    order = np.argsort(contested)
    replies = np.stack([holders[contested], groups[contested], owners, n_holders])[
        :, order
    ]
    rows = [
        (0, batch, _BlockKind.OWNERS, pack_columns(*replies[:, run]))
        for batch, run in run_slices(batches[contested[order]])
    ]
    return pa.concat_tables(
        [blocks.filter(~is_offer), pa.table(to_record_batch(rows, _BLOCKS_SCHEMA))]
    )


def _get_shared_postings(blocks: pa.Table, batch: int) -> np.ndarray:
    """Give the member, the owner and the number of holders for each shingle of a member that others hold too."""
    opens_group, sharers = _unpack_blocks_of_kind(blocks, _BlockKind.GROUPS)[0]
    sharer_groups = np.cumsum(opens_group) - 1
    per_group = np.stack(
        [batch + sharers[opens_group == 1], np.bincount(sharer_groups)]
    )
    replies = np.concatenate(
        [
            np.empty((4, 0), np.int64),
            *_unpack_blocks_of_kind(blocks, _BlockKind.OWNERS),
        ],
        axis=1,
    )
    holders = replies[0]
    groups = replies[1]
    answers = replies[2:]
    per_group[:, groups[groups > 0] - 1] = answers[:, groups > 0]
    alone = np.vstack([holders, answers])[:, groups == 0]
    return np.hstack([alone, np.vstack([sharers, per_group[:, sharer_groups]])])


def _choose_cells(blocks: pa.Table, radius: float) -> pa.Table:
    batch = blocks["batch"][0].as_py()
    facts = _unpack_blocks_of_kind(blocks, _BlockKind.MEMBERS)[0]
    doc_ids, text_hashes, regions, region_sizes, sizes = facts[:5]
    everyone = np.arange(len(sizes))

    sharers, owners, n_holders = _get_shared_postings(blocks, batch)
    n_private = sizes - np.bincount(sharers, minlength=len(sizes))
    is_pooled = 2 * n_holders <= region_sizes[sharers]
    pivots, codes = np.unique(
        np.append(owners[is_pooled], batch + everyone), return_inverse=True
    )
    pairs, pair_codes = np.unique(
        codes << _MEMBER_BITS | np.append(sharers[is_pooled], everyone),
        return_inverse=True,
    )
    overlaps = np.bincount(pair_codes, np.append(np.ones(is_pooled.sum()), n_private))
    members = pairs & (2**_MEMBER_BITS - 1)
    pivots = pivots[pairs >> _MEMBER_BITS]
    distances = 1 - overlaps / np.maximum(sizes[members], 1)

    reach = 1 - radius - MARGIN
    nearest = np.ones(len(sizes))
    homes = np.full(len(sizes), OUTER_CELL)
    np.minimum.at(nearest, members, distances)
    is_home = (distances == nearest[members]) & (distances <= reach)
    np.minimum.at(homes, members[is_home], pivots[is_home])
    in_window = (
        distances
        <= np.minimum(nearest[members] + 2 * radius, reach + radius)
        + _ROUNDING_TOLERANCE
    )
    visits = in_window & (pivots < homes[members])

    placed = np.append(everyone, members[visits])
    columns = {
        "doc_id": doc_ids[placed],
        "text_hash": text_hashes[placed],
        "region": regions[placed],
        "digest": to_binary_array(facts[5:].T[placed].ravel(), np.full(len(placed), 2)),
        "n_shingles": sizes[placed],
        "n_pooled": np.bincount(members, overlaps).astype(np.int64)[placed],
        "cell": np.append(homes, pivots[visits]),
        "is_visitor": np.arange(len(placed)) >= len(sizes),
    }
    return pa.table(columns)
