"""Source freshness and mart SLA checks."""

from collections.abc import Iterable
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions import is_true
from tallyhawk.functions.dates import SECONDS_PER_HOUR, seconds_since
from tallyhawk.quality.gate import Severity
from tallyhawk.sources.catalog import Catalog
from tallyhawk.sources.frames import union_all


class FreshnessRule(NamedTuple):
    name: str
    table: str
    loaded_at: str
    warn_after: timedelta
    error_after: timedelta


FRESHNESS_RULES = (
    FreshnessRule(
        "ledger", "ledger_raw", "loaded_at", timedelta(hours=26), timedelta(hours=48)
    ),
    FreshnessRule(
        "history", "history_responses", "run_at", timedelta(days=7), timedelta(days=30)
    ),
)


def check_source_freshness(
    catalog: Catalog, now: datetime, rules: Iterable[FreshnessRule] = FRESHNESS_RULES
) -> DataFrame:
    """Return each source's last load time, age and outcome (pass, warn or error). An empty source is an error."""

    def evaluate_rule(rule: FreshnessRule) -> DataFrame:
        age_seconds = seconds_since("last_loaded", now)
        outcome = (
            F.when(age_seconds <= int(rule.warn_after.total_seconds()), "pass")
            .when(
                age_seconds <= int(rule.error_after.total_seconds()),
                Severity.WARN.value,
            )
            .otherwise(Severity.ERROR.value)
        )
        latest_load = catalog.read(rule.table).agg(
            F.max(rule.loaded_at).alias("last_loaded")
        )
        return latest_load.select(
            F.lit(rule.name).alias("source_name"),
            "last_loaded",
            (age_seconds.cast("double") / SECONDS_PER_HOUR).alias("age_hours"),
            outcome.alias("outcome"),
        )

    return union_all(map(evaluate_rule, rules))


def find_sla_breaches(freshness_report: DataFrame) -> DataFrame:
    """Return the consumer tables built from data older than the SLA allows, or from no data."""
    return freshness_report.filter(~is_true("within_sla"))
