"""Publish the metric views as temp views for SQL queries and as files for consumers outside Spark."""

from collections.abc import Collection, Mapping, Sequence
from itertools import product

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhawk.functions.money import MONEY_TYPE, total
from tallyhawk.session import map_concurrently
from tallyhawk.sources.catalog import STRICT_CSV
from tallyhawk.sources.frames import union_all
from tallyhawk.sources.tables import Store, Table, WriteResult
from tallyhawk.warehouse.models import Warehouse

FORMATS = ("parquet", "csv")

# Spark's CSV writer trims leading and trailing whitespace by default.
_LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class _CsvTable(Table):
    """A directory of CSV files with headers. Old files are deleted only after the new ones are fully written."""

    def _put(
        self, df: DataFrame, path: str, partition_by: Sequence[str]
    ) -> WriteResult:
        observation = Observation()
        df.observe(observation, F.count("*").alias("rows")).write.csv(
            path, mode="overwrite", **_LOSSLESS_CSV_OPTIONS
        )
        return WriteResult(observation.get["rows"], frozenset())

    def _scan(self, path: str, partitions: Collection[str] = ()) -> DataFrame:
        return self.spark.read.csv(path, self._schema, lineSep="\n", **STRICT_CSV)


def register_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register the metric views as temp views for ``spark.sql`` and return them keyed by name."""
    views = warehouse.metric_views()
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def export_views(
    views: Mapping[str, DataFrame], store: Store
) -> dict[tuple[str, str], DataFrame]:
    """Overwrite ``parquet/<view>`` and ``csv/<view>``, and return the written data keyed by view and format.

    Each view is computed once: its CSV is written from its Parquet export.
    """

    def export_view(name: str) -> dict[str, DataFrame]:
        parquet_df = store.folder("parquet").save(name, views[name])
        csv_table = _CsvTable(store.spark, store.folder("csv").folder(name).root)
        csv_table.replace(parquet_df)
        return {"parquet": parquet_df, "csv": csv_table.read()}

    exports = dict(
        zip(views, map_concurrently(store.spark, export_view, views), strict=True)
    )
    return {
        (name, file_format): exports[name][file_format]
        for name, file_format in product(views, FORMATS)
    }


def summarise_export(exports: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """Return the row count and total spend for each exported view and format."""
    return union_all(
        df.agg(
            F.lit(name).alias("view_name"),
            F.lit(file_format).alias("file_format"),
            F.count("*").alias("row_count"),
            (
                total("spend")
                if "spend" in df.columns
                else F.lit(None).cast(MONEY_TYPE)
            ).alias("spend_total"),
        )
        for (name, file_format), df in exports.items()
    )
