"""Generic data quality rules. Each returns the violating rows, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.operators.lookups import checkpoint_and_check_broadcast


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their row count (``copies``) and any ``extra_aggs``."""
    return (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("copies"), *extra_aggs)
        .filter("copies > 1")
    )


def find_duplicate_long_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Find duplicates among long, mostly unique keys, prefiltering on a 64-bit hash to reduce the shuffle."""
    hashed = df.select(*key_cols, F.xxhash64(*key_cols).alias("_hash"))
    duplicate_hashes, can_broadcast = checkpoint_and_check_broadcast(
        find_duplicate_keys(hashed, ["_hash"]).select("_hash"), for_ledger=True
    )
    return find_duplicate_keys(
        (
            hashed.join(F.broadcast(duplicate_hashes), "_hash", "left_semi")
            if can_broadcast
            else df
        ),
        key_cols,
    )


def find_null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.isnull(column))


def find_orphan_keys(
    child_df: DataFrame,
    column: str,
    parent_df: DataFrame,
    parent_column: str | None = None,
) -> DataFrame:
    """Return non-null foreign keys in ``column`` that are missing from ``parent_df``, with their ``row_count``."""
    key_counts = (
        child_df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(
        parent_df.select(F.col(parent_column or column).alias(column)),
        column,
        "left_anti",
    )


def label_violations(
    df: DataFrame, conditions: Mapping[str, Column], label_col: str
) -> DataFrame:
    """Return each row once per matching condition, with the condition's name in ``label_col``, in a single pass."""
    labels = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
    has_violation = F.coalesce(
        *(F.when(condition, True) for condition in conditions.values())
    )
    return df.filter(has_violation).withColumn(label_col, F.explode(labels))


def find_constraint_violations(
    df: DataFrame, constraints: Mapping[str, str]
) -> DataFrame:
    """Return each row once per SQL predicate it violates. As with a CHECK constraint, a null result passes."""
    return label_violations(
        df,
        {name: ~F.expr(rule) for name, rule in constraints.items()},
        "constraint_name",
    )
