"""Operators on keyed rows: latest record, most frequent value, upsert and insert-if-absent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_COPIES_PER_TASK = 100_000


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, with any ``extra_aggs`` appended.

    Uses an aggregation instead of a window, so skewed keys are partially aggregated before the
    shuffle and streaming DataFrames are supported.
    """
    values = F.struct(*(name for name in rows.columns if name not in key))
    latest = rows.groupBy(*key).agg(
        F.max_by(values, F.struct(*order_by)).alias("_latest"), *extra_aggs
    )
    output_columns = (
        name if name in key else f"_latest.{name}" for name in rows.columns
    )
    return latest.selectExpr(*output_columns, *latest.columns[len(key) + 1 :])


def key_range(
    rows: DataFrame, key: str, above: int | None, through: int | None
) -> DataFrame:
    """Filter to rows where ``above < key <= through``. Pass None to leave either end unbounded."""
    rows = rows if above is None else rows.filter(F.col(key) > above)
    return rows if through is None else rows.filter(F.col(key) <= through)


def most_frequent(value_column: str, count_column: str) -> Column:
    """Aggregate pre-counted values to their mode, ignoring nulls and breaking ties by smallest value."""
    return F.min(
        F.when(
            F.isnotnull(value_column), F.struct(F.negative(count_column), value_column)
        )
    )[value_column]


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> list[Column]:
    """Build a null-safe equality join condition on ``columns``."""
    return [left[name].eqNullSafe(right[name]) for name in columns]


def upsert(
    existing: DataFrame,
    updates: DataFrame,
    key: str,
    batch_column: str,
    keep_if_null: Sequence[str] = (),
    keep_first: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``existing`` in ``batch_column`` order, using a single shuffle.

    Each batch must have one row per key. Columns are overwritten, except that ``keep_if_null`` columns
    are never overwritten with null and ``keep_first`` columns are only set on insert.
    """
    combined = existing.unionByName(updates, allowMissingColumns=True)
    # Existing rows have a null batch. Wrapping it in a struct makes it sort first instead of being skipped.
    order = F.struct(batch_column)

    def merge_column(name: str) -> Column:
        if name in keep_first:
            return F.min_by(name, order)
        return F.max_by(
            name, F.when(F.isnotnull(name), order) if name in keep_if_null else order
        )

    merged = combined.groupBy(key).agg(
        *(merge_column(name).alias(name) for name in existing.columns if name != key)
    )
    return merged.select(*existing.columns)


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose natural key is not in ``existing``."""
    return incoming.join(
        existing, null_safe_join_condition(incoming, existing, natural_key), "left_anti"
    )


def with_surrogate_keys(
    rows: DataFrame, existing: DataFrame, id_column: str
) -> DataFrame:
    """Assign unique surrogate keys above the existing maximum. Keys have gaps and are stable only once written."""
    max_id = existing.agg(F.max(id_column)).first()[0] or 0
    return rows.withColumn(
        id_column, F.monotonically_increasing_id() + F.lit(max_id + 1)
    )


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, splitting large counts across tasks."""
    chunks = rows.filter(F.col(count_column) > 0).withColumn(
        "_made",
        F.expr(f"explode(sequence(0L, {count_column} - 1, {_MAX_COPIES_PER_TASK}L))"),
    )
    repartitioned = chunks.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    copy_index = F.expr(
        f"explode(sequence(1L, least({count_column} - _made, {_MAX_COPIES_PER_TASK}L)))"
    )
    return repartitioned.withColumn("_copy", copy_index).drop(
        count_column, "_made", "_copy"
    )
