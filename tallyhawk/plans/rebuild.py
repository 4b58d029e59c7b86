"""Rebuild the marts behind a data quality gate, so the last valid marts are still served when checks fail."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from tallyhawk.quality import entries
from tallyhawk.quality.gate import Check, CheckResult, Severity, run_checks
from tallyhawk.sources.tables import Store
from tallyhawk.warehouse.models import Warehouse

logger = logging.getLogger(__name__)


def _resolution_check(check_name: str) -> Check:
    return Check(
        check_name,
        lambda models: entries.find_unresolved_entries(
            models.fact, models.category_rules, check_name
        ),
    )


LOAD_CHECKS = (
    Check("rejects", lambda models: models.rejects),
    Check("repeated_hash", lambda models: models.repeated_hashes),
    _resolution_check("missing_version"),
    _resolution_check("missing_vendor"),
    _resolution_check("unclassified_category"),
    Check(
        "forbidden_negative",
        lambda models: entries.find_forbidden_negatives(
            models.fact, models.category_rules
        ),
    ),
    Check(
        "inconsistent_amounts",
        lambda models: entries.find_inconsistent_entries(models.fact),
        tolerance=lambda models: models.settings.max_inconsistent_share
        * models.fact.count(),
    ),
    Check(
        "party_drift", lambda models: entries.party_drift(models.fact), Severity.WARN
    ),
)


@dataclass(frozen=True)
class RebuildResult:
    outcomes: list[CheckResult]

    @property
    def blocked_by(self) -> list[str]:
        return [outcome.check_name for outcome in self.outcomes if outcome.blocks]

    @property
    def published(self) -> bool:
        return not self.blocked_by


def rebuild_marts(
    warehouse: Warehouse, audit_store: Store, checks: Sequence[Check] = LOAD_CHECKS
) -> RebuildResult:
    """Run the checks and overwrite all marts unless an error-severity check fails.

    Save the fact table first, since every check and mart reads it.
    """
    result = RebuildResult(run_checks(checks, warehouse, audit_store))
    if result.published:
        warehouse.publish()
    else:
        logger.warning(
            "marts not rebuilt; failed checks: %s; their rows are in %s",
            result.blocked_by,
            audit_store.root,
        )
    return result
