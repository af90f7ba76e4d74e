"""Ordered windows per key that don't send a frequent key to a single task.

``Window.partitionBy("url")`` sorts all rows of a url in one task, and one site puts the same url on
all its records. Here the rows of a frequent key are cut into consecutive slices, the window runs
per slice, and what a slice needs from its neighbours is handed over. Results equal those of the
plain window wherever the cuts fall.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    from_json,
    get,
    lit,
    rand,
    to_json,
    when,
)

from stockpot.sources.scratch import store

ROWS_PER_SLICE = 20_000
MAX_CUTS = 32_768

_SLICE = "_slice"
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_MERGE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression ``value`` over the rows before, or after, a row of the same key.

    The row itself is not included. Over no rows, a sum is 0 and the others are null.
    """

    aggregate: Literal["sum", "max", "min"]
    value: str
    over: Literal["earlier", "later"] = "earlier"

    def window(self, value: str, partition: Sequence[str], order: Sequence[str]) -> str:
        """Write the aggregate as a SQL window expression."""
        # Later rows are earlier rows in reverse: a frame that shrinks would take quadratic time.
        direction = "ASC" if self.over == "earlier" else "DESC"
        return f"""{self.aggregate}({value}) OVER (
            PARTITION BY {", ".join(partition)} ORDER BY {", ".join(f"{column} {direction}" for column in order)}
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


class KeySequences:
    """The rows of each ``key`` (text or a number, never null), in an ``order`` in which only exact copies tie.

    Making one scans the key and order columns of ``rows`` and draws about every ``ROWS_PER_SLICE``th
    row as a cut, but no more than ``MAX_CUTS``. What is drawn affects only the speed.
    """

    def __init__(self, rows: DataFrame, key: str, order: Sequence[str]):
        self.key = key
        self.order = list(order)
        self._position = f"struct({', '.join([key, *order])})"
        positions = rows.select(key, *order)
        self._position_type = positions.schema.simpleString()
        picks = self._draw(positions)
        # A key that was drawn just once is small enough to stay whole.
        draws = Counter(drawn.key for drawn in picks)
        self._frequent_keys = [value for value, count in draws.items() if count > 1]
        self._cuts = [drawn.position for drawn in picks if draws[drawn.key] > 1]
        self._much_copied = [drawn.hash for drawn in picks if drawn.times > 1]

    def thinned(self, rows: DataFrame) -> DataFrame:
        """Merge the copies of the rows that have so many that their slice would grow large."""
        if not self._much_copied:
            return rows
        is_much_copied = expr(f"xxhash64({self._position})").isin(self._much_copied)
        return rows.filter(~is_much_copied).union(
            rows.filter(is_much_copied).distinct()
        )

    def with_previous(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Keep each row once, and add ``previous_<column>`` from the row before, null on the first row of a key."""
        # A cut row ends its slice and also opens the next, so each pair of neighbours meets once.
        sliced = self.with_slice(rows).withColumnRenamed(_SLICE, "_own_slice")
        slices = expr("array(_own_slice)")
        if self._cuts:
            is_cut = get(self._cut_array(), "_own_slice") == expr(self._position)
            slices = when(is_cut, expr("array(_own_slice, _own_slice + 1)")).otherwise(
                slices
            )
        window = (
            f"OVER (PARTITION BY {self.key}, {_SLICE} ORDER BY {', '.join(self.order)})"
        )
        place = f"struct({', '.join(self.order)})"
        previous = (
            f"lag({column}) {window} AS previous_{column}" for column in columns
        )
        return (
            sliced.withColumn(_SLICE, explode(slices))
            .selectExpr(
                "*", *previous, f"lag({place}) {window} <=> {place} AS _is_copy"
            )
            .filter(f"{_SLICE} = _own_slice AND NOT _is_copy")
            .drop(_SLICE, "_own_slice", "_is_copy")
        )

    def with_running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add running aggregates under the given names to rows without copies. They need not be those drawn from."""
        # With cuts the rows are needed twice: for the totals of each slice, and for the windows.
        sliced = (
            store(self.with_slice(rows), "slices")
            if self._cuts
            else self.with_slice(rows)
        )
        totals = (
            sliced.filter(self._is_frequent())
            .groupBy(self.key, _SLICE)
            .agg(
                *(
                    expr(f"{running.aggregate}({running.value}) AS {name}")
                    for name, running in columns.items()
                )
            )
        )
        carried = totals.withColumns(
            {
                name: expr(running.window(name, [self.key], [_SLICE]))
                for name, running in columns.items()
            }
        )
        combined = {}
        for name, running in columns.items():
            within_slice = running.window(running.value, [self.key, _SLICE], self.order)
            combined[name] = expr(
                _MERGE_TEMPLATES[running.aggregate].format(name, within_slice)
            )
        # One row per slice of a frequent key: fewer than twice MAX_CUTS.
        return (
            sliced.join(broadcast(carried), [self.key, _SLICE], "left")
            .withColumns(combined)
            .drop(_SLICE)
        )

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice: for a frequent key the number of cuts before the row, otherwise 0."""
        if not self._cuts:
            return rows.withColumn(_SLICE, lit(0))
        cuts = self._cut_array()
        position = expr(self._position)
        steps = [2**power for power in reversed(range(len(self._cuts).bit_length()))]

        def bisect(passed: Column, step: Column) -> Column:
            return when(
                get(cuts, passed + step - 1) < position, passed + step
            ).otherwise(passed)

        cuts_before = F.aggregate(lit(steps), lit(0), bisect)
        return rows.withColumn(
            _SLICE, when(self._is_frequent(), cuts_before).otherwise(0)
        )

    def _draw(self, positions: DataFrame) -> list[Row]:
        """Draw rows at random. Give each ``position`` once, in order and as JSON, with the ``times`` it was drawn."""
        drawn = positions.withColumn("_lot", rand(seed=0)).filter(
            col("_lot") < 1 / ROWS_PER_SLICE
        )
        counted = drawn.groupBy(positions.columns).agg(
            expr("min(_lot) AS _lot"), expr("count(1) AS _times")
        )
        chosen = counted.orderBy("_lot").limit(MAX_CUTS).orderBy(positions.columns)
        return chosen.select(
            col(self.key).alias("key"),
            to_json(expr(self._position), _TIMESTAMP_OPTIONS).alias("position"),
            expr(f"xxhash64({self._position}) AS hash"),
            col("_times").alias("times"),
        ).collect()

    def _cut_array(self) -> Column:
        return from_json(
            lit(f"[{','.join(self._cuts)}]"),
            f"array<{self._position_type}>",
            _TIMESTAMP_OPTIONS,
        )

    def _is_frequent(self) -> Column:
        return col(self.key).isin(self._frequent_keys)
