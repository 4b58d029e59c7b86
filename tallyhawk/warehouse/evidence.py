"""Supporting evidence for alerts: top categories, top vendors and the largest raw entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.money import MONEY_TYPE, share, total
from tallyhawk.functions.text import empty_as_null
from tallyhawk.operators.lookups import prepare_lookup
from tallyhawk.operators.ordering import top_rows_per_group
from tallyhawk.warehouse.concentration import (
    category_excess,
    vendor_order,
    aggregate_by_vendor,
)

TRACED_FIELDS = ("net_amount", "document_id", "document_url")


def alert_drilldown(alerts: DataFrame, shares: DataFrame, k: int = 10) -> DataFrame:
    """Return each alerted spender's top ``k`` categories by excess and top ``k`` vendors by spend."""
    ranks = prepare_lookup(alerts.select("spender_id", "deviation_rank"))
    alerted_shares = shares.join(ranks, "spender_id", "left_semi")
    category_order = [F.desc("excess"), "category_code", "state_code"]
    categories = top_rows_per_group(
        category_excess(alerted_shares),
        ["spender_id"],
        category_order,
        k,
        "item_position",
    )
    vendors = top_rows_per_group(
        aggregate_by_vendor(alerted_shares),
        ["spender_id"],
        vendor_order(),
        k,
        "item_position",
    )
    running_spend = F.expr(
        "sum(spend) OVER (PARTITION BY spender_id ORDER BY item_position)"
    )
    items = categories.selectExpr(
        "spender_id",
        "'category' AS item_kind",
        "item_position",
        "cast(category_code AS string) AS item_key",
        "spend",
        "excess",
        "category_share AS item_share",
    ).unionByName(
        vendors.withColumn(
            "item_share", share(running_spend, "spender_spend")
        ).selectExpr(
            "spender_id",
            "'vendor' AS item_kind",
            "item_position",
            "vendor_key AS item_key",
            "spend",
            f"cast(NULL AS {MONEY_TYPE}) AS excess",
            "item_share",
        )
    )
    return items.join(ranks, "spender_id").select(
        "spender_id",
        "item_kind",
        "item_position",
        "deviation_rank",
        "item_key",
        "spend",
        "excess",
        "item_share",
    )


def with_raw_fields(bronze: DataFrame) -> DataFrame:
    """Copy the traced fields to ``raw_*`` columns so that staging preserves their source values."""
    return bronze.withColumns(
        {f"raw_{name}": empty_as_null(name) for name in TRACED_FIELDS}
    )


def metric_trace(alerts: DataFrame, ranked_entries: DataFrame, k: int = 5) -> DataFrame:
    """Reconcile each alerted spender's mart spend against their entries and return the ``k`` largest raw entries."""
    mart_totals = prepare_lookup(
        alerts.selectExpr("spender_id", "deviation_sum", "spend AS mart_spend")
    )
    alerted_entries = ranked_entries.join(mart_totals, "spender_id")
    entry_totals = alerted_entries.groupBy("spender_id").agg(
        total("net_amount").alias("entry_spend")
    )
    sort_order = [F.desc("net_amount"), "entry_hash", "file_year"]
    top_entries = top_rows_per_group(
        alerted_entries, ["spender_id"], sort_order, k, "entry_position"
    )
    return top_entries.join(entry_totals, "spender_id").selectExpr(
        "spender_id",
        "entry_position",
        "deviation_sum",
        "mart_spend",
        "entry_spend",
        "mart_spend = entry_spend AS reconciles",
        "entry_hash",
        "net_amount",
        "file_year",
        *(f"raw_{name}" for name in TRACED_FIELDS),
    )
