"""Row numbers, ranks and running sums that avoid sorting an entire group in one task.

Rows are split into range partitions of similar size. A window function numbers each partition
independently, and the totals from preceding partitions are then added as offsets. Only the group that
crosses a partition's lower boundary needs an offset, so there is at most one offset row per partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions import ColumnOrName
from tallyhawk.sources.workspace import checkpoint_with_metrics

_SLICE_COLUMN = "_slice"


def top_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], k: int, output_column: str
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    top_k = rows.orderBy(*order_by).limit(k)
    return top_k.withColumn(
        output_column, F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def top_rows_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    output_column: str,
) -> DataFrame:
    """Return the top ``k`` rows per group. Spark also applies this limit before the shuffle."""
    numbered = rows.withColumn(
        output_column, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return numbered.filter(F.col(output_column) <= k).withColumn(
        output_column, F.col(output_column).cast("bigint")
    )


def with_row_numbers(
    rows: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_column: str,
    by: Sequence[str] = (),
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Number each group's rows from 1. ``running_sums`` maps output columns to the source columns to sum."""
    partitioned, needs_offsets = _slice(rows, [*by, *order_by])
    aggs = {output_column: F.count("*")} | {
        name: F.sum(source) for name, source in (running_sums or {}).items()
    }
    window = (
        Window.partitionBy(_SLICE_COLUMN, *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = partitioned.withColumns(
        {name: agg.over(window) for name, agg in aggs.items()}
    )
    return (
        _add_slice_offsets(numbered, partitioned, by, aggs)
        if needs_offsets
        else numbered
    ).drop(_SLICE_COLUMN)


def with_rank(rows: DataFrame, measure: str, output_column: str, key: str) -> DataFrame:
    """Rank all rows by descending measure; ties share a rank and leave gaps.

    ``key`` uniquely identifies rows, so a large set of tied rows can be split across partitions.
    """
    partitioned, needs_offsets = _slice(rows, [F.desc(measure), key])
    window = Window.partitionBy(_SLICE_COLUMN).orderBy(F.desc(measure))
    ranked = partitioned.withColumn(output_column, F.rank().over(window).cast("bigint"))
    if needs_offsets:
        with_offsets = _add_slice_offsets(
            ranked, partitioned, [], {output_column: F.count("*")}
        )
        ranked = _add_slice_offsets(
            with_offsets, partitioned, [measure], {output_column: -F.count("*")}
        )
    return ranked.drop(_SLICE_COLUMN)


def _slice(rows: DataFrame, order_by: Sequence[ColumnOrName]) -> tuple[DataFrame, bool]:
    # Range boundaries are sampled, so checkpoint the result to give every consumer the same partitions.
    partitioned = rows.repartitionByRange(*order_by).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )
    checkpointed, metrics = checkpoint_with_metrics(
        partitioned, last_slice=F.max(_SLICE_COLUMN)
    )
    # AQE coalesces small inputs into one partition, in which case the window needs no further shuffle.
    return (
        (checkpointed, True)
        if metrics["last_slice"]
        else (checkpointed.coalesce(1), False)
    )


def _add_slice_offsets(
    numbered: DataFrame,
    partitioned: DataFrame,
    by: Sequence[str],
    aggs: Mapping[str, Column],
) -> DataFrame:
    """Offset each column in ``aggs`` by its group's total over all preceding partitions."""
    partition_totals = partitioned.groupBy(_SLICE_COLUMN, *by).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = F.struct(_SLICE_COLUMN, *by)
    offsets = partition_totals.select(
        join_key.alias("_place"),
        *(
            F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in aggs
        ),
    ).dropna("all", subset=[f"_earlier_{name}" for name in aggs])
    # At most one row per partition, so the broadcast is bounded by the number of shuffle partitions.
    joined = numbered.withColumn("_place", join_key).join(
        F.broadcast(offsets), "_place", "left"
    )
    sums = {
        name: F.expr(f"coalesce({name} + _earlier_{name}, {name}, _earlier_{name})")
        for name in aggs
    }
    typed_sums = {
        name: value.cast(numbered.schema[name].dataType) for name, value in sums.items()
    }
    return joined.withColumns(typed_sums).select(*numbered.columns)
