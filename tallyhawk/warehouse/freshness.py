"""Data freshness and SLA reporting for the marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.dates import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    whole_seconds_since,
)
from tallyhawk.functions.money import rounded_quotient
from tallyhawk.settings import Settings
from tallyhawk.warehouse.scope import Periods

CONSUMER_TABLES = [
    "monthly_deviation",
    "spender_deviation",
    "party_deviation",
    "spend_concentration",
]


def load_span(entries: DataFrame) -> DataFrame:
    """Return a single row with the newest and oldest load timestamps and the latest accounting month."""
    return entries.agg(
        F.max("loaded_at").alias("newest_load"),
        F.min("loaded_at").alias("oldest_load"),
        F.max("period").alias("latest_period"),
    )


def freshness_report(
    load_stats: DataFrame, closed: Periods, settings: Settings
) -> DataFrame:
    """Return one row per consumer table with its data age at build time. The SLA check uses the unrounded age."""
    age_seconds = whole_seconds_since("newest_load", settings.now)
    return load_stats.select(
        F.explode(F.lit(CONSUMER_TABLES)).alias("consumer_table"),
        timestamp_literal(settings.now).alias("built_at"),
        "newest_load",
        "oldest_load",
        rounded_quotient(age_seconds, F.lit(SECONDS_PER_HOUR), 2)
        .cast("decimal(18,2)")
        .alias("age_hours"),
        (age_seconds <= settings.sla_hours * SECONDS_PER_HOUR).alias("within_sla"),
        "latest_period",
        F.lit(closed.last).cast("date").alias("latest_closed"),
    )
