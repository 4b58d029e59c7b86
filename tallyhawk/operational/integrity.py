"""Validate unique, foreign key and check constraints on the file-backed operational tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.alerts.decisions import VERDICTS
from tallyhawk.quality.rules import (
    find_constraint_violations,
    find_duplicate_keys,
    find_orphan_keys,
)
from tallyhawk.sources.catalog import Catalog
from tallyhawk.sources.frames import union_all

UNIQUE_KEYS = (
    ("spenders", ("spender_id",)),
    ("payees", ("payee_id",)),
    ("payees", ("vendor_doc", "vendor_name")),
    ("expense_entries", ("entry_id",)),
)
FOREIGN_KEYS = (
    ("expense_entries", "spender_id", "spenders"),
    ("expense_entries", "payee_id", "payees"),
    ("expense_entries", "category_code", "category_rules"),
)
CONSTRAINTS = {
    "expense_entries": {
        "valid_month": "period_month BETWEEN 1 AND 12",
        "valid_year": "period_year >= 2000",
    },
    "audit_decisions": {"known_verdict": f"verdict IN {VERDICTS}"},
}


def build_constraint_report(catalog: Catalog) -> DataFrame:
    """Return the number of violating rows for each unique, foreign key and check constraint."""
    report = union_all(
        counts.select(
            F.lit(table).alias("table_name"),
            "constraint_name",
            F.zeroifnull("rows").alias("violations"),
        )
        for table, counts in _count_violations(catalog)
    )
    return report.withColumn("passed", F.expr("violations = 0"))


def _count_violations(catalog: Catalog) -> Iterator[tuple[str, DataFrame]]:
    for table, key in UNIQUE_KEYS:
        duplicates = find_duplicate_keys(catalog.read(table), key)
        yield table, duplicates.selectExpr(
            f"'unique_{'_'.join(key)}' AS constraint_name", "sum(copies) AS rows"
        )
    for table, column, parent_table in FOREIGN_KEYS:
        orphans = find_orphan_keys(
            catalog.read(table), column, catalog.read(parent_table)
        )
        yield table, orphans.selectExpr(
            f"'known_{column}' AS constraint_name", "sum(row_count) AS rows"
        )
    for table, rules in CONSTRAINTS.items():
        violations = find_constraint_violations(catalog.read(table), rules)
        counts = violations.agg(
            *(
                F.count_if(F.col("constraint_name") == name).alias(name)
                for name in rules
            )
        )
        yield table, counts.unpivot([], list(rules), "constraint_name", "rows")
