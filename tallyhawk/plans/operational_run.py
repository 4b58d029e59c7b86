"""Operational pipeline: load the published files into the six tables and the lake, then run the owner audit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.money import count_and_spend, total
from tallyhawk.operational.lake import lake_table, reload_lake
from tallyhawk.operational.load import OperationalModel, load_lines
from tallyhawk.operational.reports import monthly_rollup
from tallyhawk.ownership.chains import store_ownership
from tallyhawk.ownership.spend import aggregate_by_root, aggregate_spend_by_owner
from tallyhawk.session import run_concurrently
from tallyhawk.settings import Settings
from tallyhawk.sources.catalog import Catalog
from tallyhawk.sources.frames import combine_aggregates
from tallyhawk.sources.tables import Store


def run_operational_audit(
    catalog: Catalog,
    store: Store,
    settings: Settings,
    years: Sequence[int] | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Run every stage for the given file years (default: all) and return a one-row summary of the stored tables.

    ``lines`` holds the raw file lines and defaults to ``ledger_raw``. A failed stage raises, and its
    downstream stages do not start. Rerun the pipeline to recover from a failure.
    """
    spark = store.spark
    model = OperationalModel(store)
    if lines is None:
        lines = catalog.read("ledger_raw")
    if years is not None:
        lines = lines.filter(F.col("file_year").isin(*years))
    _, ownership_paths = run_concurrently(
        spark,
        lambda: load_lines(model, lines, settings.now),
        lambda: store_ownership(catalog, store, settings.ownership_depth),
    )
    ledger = model.ledger.read()
    rollup, _ = run_concurrently(
        spark,
        lambda: store.save("ledger_rollup", monthly_rollup(ledger)),
        lambda: reload_lake(model, store, settings.expected_years),
    )
    lake = lake_table(store).read()
    root_spend = aggregate_by_root(lake.groupBy("vendor_doc").agg(*count_and_spend()))
    owner_spend = store.save(
        "owner_spend",
        aggregate_spend_by_owner(root_spend, ownership_paths.filter("is_final")),
    )
    tables_to_count = {
        "spender_count": model.spenders.read(),
        "category_count": model.categories.read(),
        "payee_count": model.payees.read(),
        "rollup_rows": rollup,
        "lake_rows": lake,
        "path_rows": ownership_paths,
        "paid_owners": owner_spend,
    }
    return combine_aggregates(
        ledger.agg(
            F.count("*").alias("entry_count"), total("net_amount").alias("net_total")
        ),
        *(
            table.agg(F.count("*").alias(name))
            for name, table in tables_to_count.items()
        ),
    )
