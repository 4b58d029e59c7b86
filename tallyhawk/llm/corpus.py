"""Helpers to read corpus tables, materialize intermediate results and filter documents by ID."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.sources import files
from tallyhawk.sources.workspace import as_parquet, get_checkpoint_dir

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# About 100 MB as a hash table.
MAX_BROADCAST_IDS = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield ``as_parquet`` bound to a temporary directory that is deleted on exit."""
    with files.scratch_folder(spark, get_checkpoint_dir(spark)) as temp_dir:
        yield partial(as_parquet, within=temp_dir)


def filter_by_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return rows whose key is in ``ids``, using a null-safe semi join."""
    return _join_on_ids(rows, ids, key, "left_semi")


def exclude_ids(rows: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return rows whose key is not in ``ids``, using a null-safe anti join."""
    return _join_on_ids(rows, ids, key, "left_anti")


def _join_on_ids(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    """Count the distinct IDs, then broadcast a small set to avoid shuffling text, or sort-merge join a large one."""
    distinct_ids_df = as_parquet(ids.select(F.col(key).alias("listed_id")).distinct())
    hinted_ids_df = distinct_ids_df.hint(
        "broadcast" if distinct_ids_df.count() <= MAX_BROADCAST_IDS else "merge"
    )
    return rows.join(
        hinted_ids_df, rows[key].eqNullSafe(hinted_ids_df["listed_id"]), how
    )
