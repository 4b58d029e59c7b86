"""Upserts into a partitioned Parquet table that rewrite only the affected partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.operators.keyed import latest_per_key
from tallyhawk.sources.tables import Store, partition_path
from tallyhawk.sources.workspace import checkpoint_with_metrics

SEQUENCE_COLUMN = "change_seq"

_BLOCK_COLUMN = "id_block"
_NUM_BLOCKS = 1 << 20

# About one file of ledger entries.
ROWS_PER_BLOCK = 250_000


def compute_block_id(key: str, keys_per_block: int) -> Column:
    return F.expr(f"cast(pmod({key} div {keys_per_block}, {_NUM_BLOCKS}) AS int)")


class KeyedTable:
    """A table with one row per numeric key, maintained by upserting full row images.

    Each partition is subpartitioned into blocks of ``keys_per_block`` consecutive keys, and block IDs
    wrap around after about a million blocks. A batch reads only the blocks containing its keys. New keys
    are appended as new files; a block is rewritten, once per batch, only if one of its rows is updated.
    If omitted, ``keys_per_block`` is estimated from the initial load. It is saved as the table's ``mark``.

    Each row stores the ``change_seq`` of its latest change, so out-of-order and duplicate changes are
    detected and ignored.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        key: str,
        partition_by: tuple[str, ...] = (),
        keys_per_block: int | None = None,
    ):
        self.key = key
        self.keys_per_block = keys_per_block
        self.table = store.table(
            name,
            f"{schema}, {SEQUENCE_COLUMN} bigint, {_BLOCK_COLUMN} int",
            (*partition_by, _BLOCK_COLUMN),
        )

    def read(self, with_sequence: bool = False) -> DataFrame:
        rows = self.table.read().drop(_BLOCK_COLUMN)
        return rows if with_sequence else rows.drop(SEQUENCE_COLUMN)

    def exists(self) -> bool:
        return self.table.was_created()

    def replace(self, rows: DataFrame, keys: DataFrame | None = None) -> int:
        """Overwrite the table and return the row count. ``keys`` is an optional cheaper source of the same keys."""
        self._choose_width(rows if keys is None else keys)
        return self.table.replace(
            self._clustered(self._placed(rows)), str(self.keys_per_block)
        )

    def merge(self, changes: DataFrame) -> int:
        """Upsert the latest change for each key and return the number of rows inserted or updated.

        Changes without a ``change_seq`` are treated as current and always applied.
        """
        return self.prepare(changes).apply()

    def prepare(self, changes: DataFrame) -> PreparedMerge:
        """Plan the merge without writing to the table."""
        self._choose_width(changes)
        latest = latest_per_key(self._placed(changes), [self.key], [SEQUENCE_COLUMN])
        latest, metrics = checkpoint_with_metrics(
            latest, blocks=F.collect_set(_BLOCK_COLUMN)
        )
        existing = self.table.read_for_update(**{_BLOCK_COLUMN: metrics["blocks"]})
        existing_keys = existing.select(
            self.key,
            F.col(SEQUENCE_COLUMN).alias("_stored_seq"),
            self._partition().alias("_leaves"),
        )
        upserts, metrics = checkpoint_with_metrics(
            latest.join(existing_keys, self.key, "left").filter(
                f"coalesce({SEQUENCE_COLUMN} > _stored_seq, true)"
            ),
            size=F.count("*"),
            replaced=F.collect_set("_leaves"),
            checksum=F.bit_xor(F.xxhash64(self.key, SEQUENCE_COLUMN)),
        )
        new_images = upserts.withColumn(
            SEQUENCE_COLUMN, F.coalesce(SEQUENCE_COLUMN, "_stored_seq")
        ).drop("_stored_seq", "_leaves")
        affected = existing.filter(self._partition().isin(metrics["replaced"]))
        return PreparedMerge(
            self,
            new_images,
            affected,
            set(metrics["replaced"]),
            metrics["size"],
            str(metrics["checksum"]),
        )

    def rewrite(self, rows: DataFrame, replaced_partitions: set[str]) -> None:
        self.table.rewrite(
            self._clustered(rows), replaced_partitions, str(self.keys_per_block)
        )

    def _choose_width(self, rows: DataFrame) -> None:
        """Load or estimate ``keys_per_block``. Keys are sparse; density uses the interquartile range to ignore outliers."""
        if saved_width := self.table.mark():
            self.keys_per_block = int(saved_width)
        elif self.keys_per_block is None:
            count, quartiles = rows.agg(
                F.count("*"), F.percentile_approx(self.key, [0.25, 0.75], 100)
            ).first()
            keys_per_row = (
                2 * (quartiles[1] - quartiles[0]) // count if quartiles else 1
            )
            self.keys_per_block = min(max(keys_per_row, 1) * ROWS_PER_BLOCK, 2**62)

    def _placed(self, rows: DataFrame) -> DataFrame:
        if SEQUENCE_COLUMN not in rows.columns:
            rows = rows.withColumn(SEQUENCE_COLUMN, F.lit(None).cast("bigint"))
        return rows.withColumn(
            _BLOCK_COLUMN, compute_block_id(self.key, self.keys_per_block)
        )

    def _partition(self) -> Column:
        return partition_path(self.table.partition_by)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by partition to avoid small files. AQE splits large partitions across write tasks."""
        return rows.hint("rebalance", *self.table.partition_by)


@dataclass(frozen=True)
class PreparedMerge:
    """A planned merge that is ready to apply.

    Attributes:
        images: The new row images to insert or update.
        affected: The existing rows in the ``replaced`` partitions, which are those with an updated row.
        checksum: Identifies this change set, since each change is applied only once.
    """

    target: KeyedTable
    images: DataFrame
    affected: DataFrame
    replaced: set[str]
    size: int
    checksum: str

    def old_images(self) -> DataFrame:
        return self.affected.join(
            self.images.select(self.target.key), self.target.key, "left_semi"
        )

    def apply(self) -> int:
        if self.size:
            unchanged = self.affected.join(
                self.images.select(self.target.key), self.target.key, "left_anti"
            )
            self.target.rewrite(unchanged.unionByName(self.images), self.replaced)
        return self.size
