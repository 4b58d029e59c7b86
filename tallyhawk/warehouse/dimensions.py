"""The dimensions of the star schema: spender, vendor, category and calendar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.functions import is_true
from tallyhawk.functions.dates import timestamp_literal
from tallyhawk.functions.identity import (
    doc_kind,
    member_version_key,
    office_version_key,
    vendor_key,
)
from tallyhawk.operators.keyed import most_frequent
from tallyhawk.operators.temporal import (
    BEGINNING_OF_TIME,
    END_OF_TIME,
    collapse_versions,
)
from tallyhawk.settings import Settings
from tallyhawk.warehouse.scope import Periods


def build_member_versions(events: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per interval in which a member's party and state are unchanged.

    A member's events all come from one response, so each window partition is bounded by the size of one source row.
    """
    versions = collapse_versions(
        events,
        "registry_id",
        ["party", "state_code"],
        "event_at",
        ["term", "event_position"],
    )
    return versions.withColumn(
        "version_key", member_version_key("registry_id", "version_no")
    ).selectExpr(
        "version_key",
        "registry_id",
        "version_no",
        "spender_name",
        "party",
        "state_code",
        "false AS is_office",
        "event_at AS started_at",
        "note AS opening_note",
        "valid_from",
        "valid_to",
        "is_current",
        "version_count",
    )


def spender_dimension(entries: DataFrame, versions: DataFrame) -> DataFrame:
    """Return all versions of members with entries, plus one always-valid row per office account."""
    accounts = entries.groupBy(
        "registry_id", F.when(F.col("is_office"), F.col("spender_id")).alias("_office")
    ).agg(
        F.min("spender_id").alias("spender_id"),
        F.min("spender_name").alias("spender_name"),
    )
    members = accounts.select("registry_id", "spender_id").join(versions, "registry_id")
    offices = accounts.filter("_office IS NOT NULL").select(
        office_version_key("spender_id").alias("version_key"),
        "spender_id",
        "spender_name",
        timestamp_literal(BEGINNING_OF_TIME).alias("valid_from"),
        timestamp_literal(END_OF_TIME).alias("valid_to"),
        *(F.lit(True).alias(name) for name in ("is_office", "is_current")),
        *(F.lit(1).alias(name) for name in ("version_no", "version_count")),
    )
    spenders = members.unionByName(offices, allowMissingColumns=True)
    return spenders.selectExpr(
        "version_key", "spender_id", *versions.drop("version_key").columns
    )


def vendor_dimension(entries: DataFrame) -> DataFrame:
    """Return one row per vendor, using its most frequent spelling as the canonical name."""
    name_variants = entries.groupBy("vendor_doc", "vendor_name").agg(
        F.count("*").alias("entry_count"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
    )
    vendors = name_variants.groupBy(
        vendor_key("vendor_doc", "vendor_name").alias("vendor_key"), "vendor_doc"
    ).agg(
        most_frequent("vendor_name", "entry_count").alias("vendor_name"),
        F.count("vendor_name").alias("spelling_count"),
        F.min("first_period").alias("first_period"),
        F.max("last_period").alias("last_period"),
    )
    return vendors.filter("vendor_doc IS NOT NULL OR spelling_count > 0").select(
        "vendor_key",
        F.md5("vendor_key").alias("vendor_hash"),
        "vendor_doc",
        doc_kind("vendor_doc").alias("doc_kind"),
        "vendor_name",
        "spelling_count",
        "first_period",
        "last_period",
    )


def category_dimension(entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the categories found in the ledger, joined to their manually maintained rules."""
    name_variants = entries.groupBy("category_code", "category_name").count()
    names = name_variants.groupBy("category_code").agg(
        most_frequent("category_name", "count").alias("category_name")
    )
    return with_category_rules(names, rules)


def with_category_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Left join the category rules. A category without a rule has a null group and does not allow credits."""
    joined = df.join(rules.drop("category_name"), "category_code", "left")
    return joined.withColumn("allows_negative", is_true("allows_negative"))


def calendar_dimension(
    spark: SparkSession, closed: Periods, comparable: Periods, settings: Settings
) -> DataFrame:
    """Return one row per day, with the closed and comparable flags of its accounting month."""
    days = spark.range(
        (settings.calendar_end - settings.calendar_start).days + 1, numPartitions=1
    ).select(
        F.date_add(F.lit(settings.calendar_start), F.col("id").cast("int")).alias(
            "calendar_day"
        )
    )
    return days.selectExpr(
        "calendar_day",
        "year(calendar_day) AS calendar_year",
        "month(calendar_day) AS calendar_month",
        "trunc(calendar_day, 'month') AS period",
        "weekday(calendar_day) + 1 AS iso_weekday",
        "weekday(calendar_day) >= 5 AS is_weekend",
    ).withColumns(
        {"is_closed": closed.contains(), "is_comparable": comparable.contains()}
    )
