"""Bronze ledger table: raw records stored as strings with a content hash, partitioned by file year.

The source has no primary key and republishes entire years, so data is loaded by year and
reloading a year overwrites its partition.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.errors import EmptyInputError
from tallyhawk.functions.dates import timestamp_literal
from tallyhawk.functions.identity import row_hash
from tallyhawk.functions.money import total
from tallyhawk.functions.text import read_amount
from tallyhawk.sources.ledger_files import CSV_NAME
from tallyhawk.sources.schemas import LEDGER_FIELDS
from tallyhawk.sources.tables import Store, Table

STORED_FIELDS = tuple(name for name in LEDGER_FIELDS if name != "person_id")

BRONZE_SCHEMA = ", ".join(
    [
        "entry_hash string, file_year int, source_file string",
        *(f"{name} string" for name in STORED_FIELDS),
        "loaded_at timestamp_ntz",
    ]
)

_PROFILED_LINES_PER_TASK = 250_000


def bronze_table(store: Store) -> Table:
    return store.table("bronze", BRONZE_SCHEMA, ["file_year"])


def to_bronze(raw_df: DataFrame) -> DataFrame:
    """Add a row hash, then drop the spender's personal tax ID, which is never persisted."""
    derived_cols = {"entry_hash": row_hash(LEDGER_FIELDS)}
    if "source_file" not in raw_df.columns:
        derived_cols["source_file"] = F.expr(
            f"replace('{CSV_NAME}', '%d', string(file_year))"
        )
    return raw_df.withColumns(derived_cols).selectExpr(
        "entry_hash", "file_year", "source_file", *STORED_FIELDS, "loaded_at"
    )


def load_years(
    store: Store,
    raw_df: DataFrame,
    years: Iterable[int],
    loaded_at: datetime | None = None,
) -> int:
    """Overwrite the bronze partitions for the given file years and return the number of rows written.

    If provided, ``loaded_at`` overrides each row's existing load timestamp.

    Raises:
        EmptyInputError: If a year has no input rows. Its partition is preserved; other years are still loaded.
    """
    years = sorted(set(years))
    filtered_df = raw_df.filter(F.col("file_year").isin(years))
    timestamped_df = (
        filtered_df.withColumn("loaded_at", timestamp_literal(loaded_at))
        if loaded_at
        else filtered_df
    )
    write_result = bronze_table(store).replace_partitions(to_bronze(timestamped_df))
    if empty_years := [
        year for year in years if f"file_year={year}" not in write_result.partitions
    ]:
        raise EmptyInputError(
            f"no ledger lines for {empty_years}; the stored rows of these years were kept"
        )
    return write_result.rows


def list_file_years(df: DataFrame) -> list[int]:
    return sorted(year for (year,) in df.select("file_year").distinct().collect())


def compute_yearly_totals(bronze_df: DataFrame) -> DataFrame:
    """Return the row count and the sum of parseable net amounts per file year."""
    return bronze_df.groupBy("file_year").agg(
        F.count("*").alias("raw_rows"),
        total(read_amount("net_amount")).alias("raw_net"),
    )


def profile_years(bronze_df: DataFrame) -> DataFrame:
    """Compute metrics per file year to detect rows dropped or duplicated by a load.

    Hashes are nearly unique, so map-side aggregation would hold almost every row a task reads.
    Instead, rows are hash-partitioned first, with the partition count scaled to the row count to keep tasks small.
    """
    key_cols = "file_year", "entry_hash"
    parsed_df = bronze_df.select(
        *key_cols, read_amount("net_amount").alias("net_amount"), "loaded_at"
    )
    repartitioned_df = parsed_df.repartition(
        bronze_df.count() // _PROFILED_LINES_PER_TASK + 1, *key_cols
    )
    hash_stats_df = repartitioned_df.groupBy(*key_cols).agg(
        F.count("*").alias("copies"),
        F.sum("net_amount").alias("net_amount"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return hash_stats_df.groupBy("file_year").agg(
        F.sum("copies").alias("row_count"),
        F.count("entry_hash").alias("distinct_hashes"),
        F.min("entry_hash").alias("min_hash"),
        F.max("entry_hash").alias("max_hash"),
        total("net_amount").alias("net_total"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
