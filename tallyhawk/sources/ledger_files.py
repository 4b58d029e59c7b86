"""Readers for the published ledger files: one CSV, or ZIP archives of CSV, per year.

Values are read as unmodified strings. Only empty fields become null.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.errors import MissingInputError
from tallyhawk.session import map_concurrently
from tallyhawk.sources import files
from tallyhawk.sources.frames import union_all
from tallyhawk.sources.large_csv import Dialect, read_csv, read_zipped_csv
from tallyhawk.sources.schemas import LEDGER_FIELDS

# Source file name patterns and field delimiter. Either name may also be a directory of part files.
CSV_NAME = "Ano-%d.csv"
ZIP_NAME = "Ano-%d.csv.zip"
SEPARATOR = ";"

_DIALECT = Dialect(LEDGER_FIELDS, SEPARATOR)


def read_csv_years(
    spark: SparkSession, folder: str, years: Iterable[int], multiline: bool = True
) -> DataFrame:
    """Read the yearly CSV files, adding ``file_year`` and ``source_file`` columns.

    If no value contains a line break, ``multiline=False`` saves a pass over the files.
    """

    def read_year(year: int) -> DataFrame:
        path = _require_path_exists(spark, f"{folder}/{CSV_NAME % year}")
        return _with_source_metadata(
            read_csv(spark, path, _DIALECT, multiline), year, CSV_NAME
        )

    return union_all(map_concurrently(spark, read_year, sorted(set(years))))


def read_zip_years(spark: SparkSession, folder: str, years: Iterable[int]) -> DataFrame:
    """Read the first member of each yearly archive, adding ``file_year`` and ``source_file`` columns.

    ZIP archives are not splittable, so the rows are rebalanced across all cores after decompression.
    """

    def read_year(year: int) -> DataFrame:
        path = _require_path_exists(spark, f"{folder}/{ZIP_NAME % year}")
        return _with_source_metadata(
            read_zipped_csv(spark, path, _DIALECT), year, ZIP_NAME
        )

    return union_all(map(read_year, sorted(set(years)))).hint("rebalance")


def _require_path_exists(spark: SparkSession, path: str) -> str:
    if not files.exists(spark, path):
        raise MissingInputError(f"there is no {path}")
    return path


def _with_source_metadata(df: DataFrame, year: int, name_pattern: str) -> DataFrame:
    return df.withColumns(
        {"file_year": F.lit(year), "source_file": F.lit(name_pattern % year)}
    )
