"""Consumer-facing metrics. Each is defined once here to keep dashboards consistent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.dates import SECONDS_PER_HOUR, whole_seconds_since
from tallyhawk.functions.money import MONEY_TYPE, rounded_quotient
from tallyhawk.settings import Settings
from tallyhawk.sources.frames import combine_aggregates
from tallyhawk.warehouse.schemas import column_names


def named_ranking(ranking: DataFrame, party_history: DataFrame) -> DataFrame:
    """Enrich the ranking with each spender's current name, state and party, and their party history."""
    return ranking.join(party_history, "spender_id", "left")


def spender_profile(enriched_ranking: DataFrame, hhi: DataFrame) -> DataFrame:
    """Add each spender's vendor concentration (HHI) to the enriched ranking."""
    return enriched_ranking.join(hhi.select("spender_id", "hhi"), "spender_id", "left")


def in_alert(settings: Settings) -> Column:
    """Return whether a spender ranks within the alert threshold, including all ties at the cutoff."""
    return F.col("deviation_rank") <= settings.alert_rank


def spender_metrics(profile: DataFrame, settings: Settings) -> DataFrame:
    """Add the display label and the alert flag."""
    label = F.expr(
        "concat(spender_name, ' (', coalesce(current_party, '—'), '-', state_code, ')')"
    )
    flagged = profile.withColumns({"label": label, "in_alert": in_alert(settings)})
    return flagged.selectExpr(*column_names("spender_metrics"))


def data_window(monthly_deviations: DataFrame, freshness: DataFrame) -> DataFrame:
    """Return a single row with the range of comparable months, the latest period and the latest load timestamp."""
    period_range = monthly_deviations.filter("is_comparable").agg(
        F.min("period").alias("window_start"),
        F.max("period").alias("window_end"),
        F.size(F.collect_set("period")).cast("bigint").alias("window_months"),
    )
    latest_load = freshness.agg(
        F.max("latest_period").alias("latest_period"),
        F.max("newest_load").alias("data_as_of"),
    )
    return combine_aggregates(period_range, latest_load)


def metric_basis(
    reporting_window: DataFrame, misattribution: DataFrame, breaks: DataFrame
) -> DataFrame:
    """Return a single row with the data window, the total misattributed spend and the earliest series break."""
    # Spend overstated for one party is understated for another, so the absolute errors double-count each amount.
    misattributed_spend = rounded_quotient(
        F.sum(F.abs("spend_error")), F.lit(2), 2
    ).cast(MONEY_TYPE)
    first_break = F.min(F.struct("break_start", "category_code"))
    return combine_aggregates(
        reporting_window,
        misattribution.agg(misattributed_spend.alias("misattributed_spend")),
        breaks.filter("break_start IS NOT NULL").agg(
            first_break["category_code"].alias("break_category"),
            first_break["break_start"].alias("break_start"),
        ),
    )


def metric_context(basis: DataFrame, settings: Settings) -> DataFrame:
    """Return a single row of metadata to display with any metric. Data age is computed at read time."""
    age_seconds = whole_seconds_since("data_as_of", settings.now)
    freshness_columns = {
        "age_hours": age_seconds / SECONDS_PER_HOUR,
        "within_sla": age_seconds <= settings.sla_hours * SECONDS_PER_HOUR,
    }
    return basis.withColumns(freshness_columns).selectExpr(
        *column_names("metric_context")
    )
