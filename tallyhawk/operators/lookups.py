"""Join strategy selection for derived lookup tables whose size the optimizer cannot estimate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallyhawk.sources.workspace import checkpoint_with_metrics

# Spark's row format uses 8 bytes per field, plus per-row overhead and extra space for strings and wide decimals.
_FIELD_BYTES = 8
_ROW_BYTES = 32
_SIZE_UNITS = "kmgt"

# Size limits for lookups where broadcasting avoids shuffling the entire ledger.
_LEDGER_THRESHOLD_MULTIPLIER = 25
_MAX_HEAP_FRACTION = 0.1


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and add a join hint based on its measured size.

    Lookups within ``spark.sql.autoBroadcastJoinThreshold`` are broadcast. Larger ones use a sort-merge
    join, where adaptive query execution (AQE) splits skewed partitions. AQE can only do this when
    neither side is already partitioned by the join key, which the checkpoint also ensures.
    """
    checkpointed, can_broadcast = checkpoint_and_check_broadcast(rows)
    return checkpointed.hint("broadcast" if can_broadcast else "merge")


def as_ledger_lookup(rows: DataFrame) -> DataFrame:
    """Prepare a lookup for a broadcast or shuffle hash join, to avoid sorting the much larger ledger."""
    checkpointed, can_broadcast = checkpoint_and_check_broadcast(rows, for_ledger=True)
    return checkpointed.hint("broadcast" if can_broadcast else "shuffle_hash")


def checkpoint_and_check_broadcast(
    rows: DataFrame, for_ledger: bool = False
) -> tuple[DataFrame, bool]:
    """Return the checkpointed rows and whether they are small enough to broadcast.

    The ledger is much larger than its lookups, so ``for_ledger`` allows a multiple of the broadcast
    threshold, provided it stays within a small fraction of the driver and executor heaps.
    """
    if not all(isinstance(field.dataType, AtomicType) for field in rows.schema):
        raise ValueError("the size of nested columns cannot be measured")
    length_exprs = [
        f"coalesce(octet_length(`{field.name}`), 0)"
        for field in rows.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    row_bytes = " + ".join(
        [f"{_ROW_BYTES + _FIELD_BYTES * len(rows.columns)}L", *length_exprs]
    )
    checkpointed, metrics = checkpoint_with_metrics(
        rows, size=F.expr(f"coalesce(sum({row_bytes}), 0)")
    )
    return checkpointed, metrics["size"] <= _broadcast_limit(
        rows.sparkSession, for_ledger
    )


def _broadcast_limit(spark: SparkSession, for_ledger: bool) -> float:
    threshold = _to_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    if not for_ledger:
        return threshold
    roles = (
        ["driver"]
        if spark.sparkContext.master.partition("[")[0] == "local"
        else ["driver", "executor"]
    )
    heap_sizes = (spark.conf.get(f"spark.{role}.memory", "1g") for role in roles)
    min_heap_bytes = min(
        _to_bytes(f"{size}m" if size.isdigit() else size) for size in heap_sizes
    )
    return max(
        threshold,
        min(
            _LEDGER_THRESHOLD_MULTIPLIER * threshold,
            _MAX_HEAP_FRACTION * min_heap_bytes,
        ),
    )


def _to_bytes(size: str) -> int:
    size = size.strip().lower().removesuffix("b")
    if size[-1] in _SIZE_UNITS:
        return int(size[:-1]) * 1024 ** (_SIZE_UNITS.index(size[-1]) + 1)
    return int(size)
