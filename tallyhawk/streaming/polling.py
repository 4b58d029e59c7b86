"""Incrementally load a ledger that has no change feed: poll for new ids and refetch ids known to have changed."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.operators.keyed import key_range
from tallyhawk.operators.merge import KeyedTable
from tallyhawk.operators.ordering import with_row_numbers
from tallyhawk.sources.frames import create_small_df
from tallyhawk.sources.tables import Store
from tallyhawk.sources.workspace import checkpoint

_CURSOR_SCHEMA = "consumer string, entry_id bigint, saved_at timestamp_ntz"

# Reads the source rows with lower < id <= upper; None leaves that side unbounded.
RangeReader = Callable[[int | None, int | None], DataFrame]


def make_range_reader(source_df: DataFrame) -> RangeReader:
    return partial(key_range, source_df, "entry_id")


class Cursor:
    """A consumer's high-water mark: the highest id merged. Positions are append-only, so a crash never loses one."""

    def __init__(self, store: Store, consumer: str):
        self.consumer = consumer
        self._positions = store.log("cursors", _CURSOR_SCHEMA)

    def position(self) -> int | None:
        if not self._positions.exists():
            return None
        return (
            self._positions.read()
            .filter(F.col("consumer") == self.consumer)
            .agg(F.max("entry_id"))
            .first()[0]
        )

    def save(self, entry_id: int, now: datetime) -> None:
        self._positions.append(
            create_small_df(
                self._positions.spark, [(self.consumer, entry_id, now)], _CURSOR_SCHEMA
            )
        )


def poll_inserts(
    read_range: RangeReader,
    lake: KeyedTable,
    cursor: Cursor,
    poll_size: int,
    now: datetime,
    start: int | None = None,
) -> int | None:
    """Upsert all source rows above the cursor in id order and return the new cursor position.

    A consumer without a saved cursor starts after ``start``, or from the beginning. Each poll reads
    one id range, which a database source splits across connections. The cursor is saved after the merge,
    so a failure in between only repeats an idempotent merge.
    """
    saved_position = cursor.position()
    position = start if saved_position is None else saved_position
    for upper_bound in _compute_poll_upper_bounds(
        read_range(position, None), poll_size
    ):
        lake.merge(read_range(position, upper_bound))
        cursor.save(upper_bound, now)
        position = upper_bound
    return position


def refetch_keys(
    source_df: DataFrame, lake: KeyedTable, keys_df: DataFrame
) -> DataFrame:
    """Refresh the lake rows for the given ``entry_id`` values from the source, without advancing any cursor.

    Returns the refreshed rows, with their previous values in ``old_net_amount`` and ``old_period_year``.
    Keys missing from either the lake or the source ledger are skipped.
    """
    distinct_keys_df = keys_df.select("entry_id").distinct()
    old_df = lake.read().join(distinct_keys_df, "entry_id", "left_semi")
    old_df = old_df.selectExpr(
        "entry_id", "net_amount AS old_net_amount", "period_year AS old_period_year"
    )
    fetched_df = checkpoint(source_df.join(old_df, "entry_id"))
    lake.merge(fetched_df.select(*source_df.columns))
    return fetched_df.select(*old_df.columns).join(lake.read(), "entry_id")


def _compute_poll_upper_bounds(backlog_df: DataFrame, poll_size: int) -> list[int]:
    """Return the last id of each poll, ascending. Computing them in one pass avoids sorting the backlog per poll."""
    numbered_df = with_row_numbers(
        backlog_df.select("entry_id"), ["entry_id"], "position"
    )
    bounds_df = numbered_df.groupBy(F.expr(f"(position - 1) div {poll_size}")).agg(
        F.max("entry_id").alias("last")
    )
    return sorted(row["last"] for row in bounds_df.collect())
