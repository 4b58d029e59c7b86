"""Run data quality checks and write failing rows to audit tables. Errors block publication; warnings do not."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from decimal import Decimal
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhawk.session import map_concurrently
from tallyhawk.sources.tables import Store
from tallyhawk.sources.workspace import checkpoint
from tallyhawk.warehouse.models import Warehouse

AUDIT_FOLDER = "audit"


class Severity(StrEnum):
    ERROR = "error"
    WARN = "warn"


@dataclass(frozen=True)
class Check:
    """A named query for failing rows. The check passes if it returns at most ``tolerance`` rows (zero by default)."""

    name: str
    failing_rows: Callable[[Warehouse], DataFrame]
    severity: Severity = Severity.ERROR
    tolerance: Callable[[Warehouse], Decimal] | None = None


class CheckResult(NamedTuple):
    check_name: str
    severity: Severity
    violations: int
    passed: bool

    @property
    def blocks(self) -> bool:
        return self.severity is Severity.ERROR and not self.passed


def run_checks(
    checks: Iterable[Check], warehouse: Warehouse, audit_store: Store
) -> list[CheckResult]:
    """Run the checks concurrently. Each overwrites the table named after it in ``audit_store`` with its failing rows."""

    def run_check(check: Check) -> CheckResult:
        violations = audit_store.table(check.name).replace(
            check.failing_rows(warehouse)
        )
        max_violations = (
            check.tolerance(warehouse) if check.tolerance and violations else 0
        )
        return CheckResult(
            check.name,
            Severity(check.severity),
            violations,
            violations <= max_violations,
        )

    return map_concurrently(warehouse.spark, run_check, checks)


def store_failures(
    store: Store, check_name: str, df: DataFrame, failing: str | None = None
) -> DataFrame:
    """Write the rows matching the ``failing`` predicate (default: all) to the check's audit table and return all rows."""
    audit_store = store.folder(AUDIT_FOLDER)
    if failing is None:
        return audit_store.save(check_name, df)
    report = checkpoint(df)
    audit_store.table(check_name).replace(report.filter(failing))
    return report
