"""Catalogs for reading input tables by name."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.errors import MissingInputError
from tallyhawk.sources import files
from tallyhawk.sources.schemas import INPUT_SCHEMAS

# Quotes are escaped by doubling, and malformed records fail the read. The default
# charToEscapeQuoteEscaping would drop NUL characters from values that contain quotes.
CSV_DIALECT = {"mode": "FAILFAST", "escape": '"', "charToEscapeQuoteEscaping": '"'}

# Extends the dialect for whole files with header validation and multiline values.
STRICT_CSV = {**CSV_DIALECT, "header": True, "enforceSchema": False, "multiLine": True}


class Catalog(Protocol):
    def read(self, name: str) -> DataFrame:
        """Read the named input table with its declared schema."""


@dataclass(frozen=True)
class FileCatalog:
    """A catalog backed by a directory of ``<name>.parquet`` or, for manually maintained tables, ``<name>.csv``."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(INPUT_SCHEMAS[name])
        stem = f"{self.folder}/{name}"
        if files.exists(self.spark, f"{stem}.parquet"):
            return reader.parquet(f"{stem}.parquet")
        if files.exists(self.spark, f"{stem}.csv"):
            return reader.csv(f"{stem}.csv", **STRICT_CSV)
        raise MissingInputError(f"there is neither {stem}.parquet nor {stem}.csv")
