"""Attribute public spend to ultimate owners.

Payments are matched to companies by company root, which all branches share. Entries are aggregated
and owners deduplicated per root before the join, so no entry is double-counted for an owner.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.identity import company_root, payee_root
from tallyhawk.functions.money import count_and_spend, share, rollup_count_and_spend
from tallyhawk.operators.lookups import prepare_lookup
from tallyhawk.ownership.chains import OWNER
from tallyhawk.privacy.pseudonyms import Pseudonymiser
from tallyhawk.sources.workspace import checkpoint

PURCHASE_KEY = ["spender_id", "category_code"]

_OWNER_FIELDS = [f"owner.{name}" for name in OWNER]
_ROOT_TOTAL_COLUMNS = ("root", "entry_count", "spend")


def aggregate_by_payee(
    entries: DataFrame, payees: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate entry count and spend per payee and ``by``, adding ``vendor_doc`` (null if no payee matches)."""
    totals = entries.groupBy(*by, "payee_id").agg(*count_and_spend())
    return totals.join(payees.select("payee_id", "vendor_doc"), "payee_id", "left")


def aggregate_by_root(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up totals by the company root of ``vendor_doc``. Rows without a root are grouped under null."""
    return totals.groupBy(*by, payee_root("vendor_doc").alias("root")).agg(
        *rollup_count_and_spend()
    )


def filter_paid_companies(companies: DataFrame, root_totals: DataFrame) -> DataFrame:
    """Filter to companies whose root received payments, which avoids traversing most of the national register."""
    return companies.join(
        root_totals.select("root").distinct(),
        company_root("company_id") == F.col("root"),
        "left_semi",
    )


def select_root_owners(owners: DataFrame) -> DataFrame:
    return owners.select(company_root("company_id").alias("root"), *OWNER).distinct()


def aggregate_spend_by_owner(root_totals: DataFrame, owners: DataFrame) -> DataFrame:
    """Roll up per-root entry counts and spend to each owner, without weighting by ownership share."""
    return (
        select_root_owners(owners)
        .join(root_totals, "root")
        .groupBy(*OWNER)
        .agg(*rollup_count_and_spend())
    )


def common_owner_vendors(root_totals: DataFrame, owners: DataFrame) -> DataFrame:
    """Find owners that a spender pays through multiple company roots within one category.

    ``root_totals`` holds the checkpointed totals per spender, category and root. Joining all of them to
    their owners would fan out, pairing every customer of a popular vendor with each of its many owners.
    An owner of two roots must own at least one besides the root with the most owners (``widest``), so
    only the other roots are expanded, and ``widest`` is then looked up for the resulting owners.
    """
    root_owners = checkpoint(select_root_owners(owners))
    with_owner_counts = root_totals.join(
        prepare_lookup(root_owners.groupBy("root").agg(F.count("*").alias("owners"))),
        "root",
        "left",
    )
    purchases = (
        with_owner_counts.groupBy(*PURCHASE_KEY)
        .agg(
            F.sum("spend").alias("category_spend"),
            F.count("owners").alias("owned_roots"),
            F.max(F.struct("owners", "root", "entry_count", "spend")).alias("widest"),
        )
        .filter("owned_roots > 1")
        .selectExpr(
            *PURCHASE_KEY,
            "category_spend",
            *(f"widest.{name} AS widest_{name}" for name in _ROOT_TOTAL_COLUMNS),
        )
    )
    other_root_totals = (
        root_totals.join(prepare_lookup(purchases), PURCHASE_KEY)
        .filter("root <> widest_root")
        .join(root_owners, "root")
        .groupBy(*purchases.columns, *OWNER)
        .agg(F.count("*").alias("root_count"), *rollup_count_and_spend())
        .withColumn("owner", F.struct(*OWNER))
    )
    owner_lookup = root_owners.withColumn("owner", F.struct(*OWNER)).selectExpr(
        "root AS widest_root", "owner", "1 AS hit"
    )
    candidates = other_root_totals.join(
        owner_lookup, ["widest_root", "owner"], "left"
    ).fillna({"hit": 0})
    return candidates.filter("root_count + hit > 1").select(
        *PURCHASE_KEY,
        *OWNER,
        F.expr("root_count + hit AS root_count"),
        F.expr("entry_count + hit * widest_entry_count AS entry_count"),
        F.expr("spend + hit * widest_spend AS spend"),
        share(F.expr("spend + hit * widest_spend"), "category_spend").alias(
            "category_share"
        ),
    )


def attributed_owner_spend(
    root_totals: DataFrame,
    ownership: DataFrame,
    pseudonymiser: Pseudonymiser,
    min_share: Decimal,
) -> DataFrame:
    """Compute spend weighted by effective share for significant owners of multiple companies, keyed by pseudonym."""
    holdings = checkpoint(
        ownership.select(
            F.struct(*OWNER).alias("owner"), "company_id", "effective_share"
        )
    )
    pseudonyms = (
        holdings.select("owner")
        .distinct()
        .withColumn("pseudonym", pseudonymiser.of_partner(*_OWNER_FIELDS))
    )
    shares = (
        holdings.join(checkpoint(pseudonyms), "owner")
        .groupBy("pseudonym", "company_id")
        .agg(F.sum("effective_share").alias("share"))
    )
    # Round first to absorb floating-point error, so that 0.2499999999999 still meets a 0.25 threshold.
    significant_shares = shares.filter(F.round("share", 9) >= float(min_share))
    root_shares = significant_shares.groupBy(
        "pseudonym", company_root("company_id").alias("root")
    ).agg(F.count("*").alias("companies"), F.max("share").alias("share"))
    owner_spend = (
        root_shares.join(root_totals, "root", "left")
        .groupBy("pseudonym")
        .agg(
            F.sum("companies").alias("company_count"),
            F.sum("entry_count").alias("entry_count"),
            F.expr("sum(cast(spend AS double) * share)").alias("attributed_spend"),
        )
    )
    return owner_spend.filter("company_count >= 2 AND entry_count >= 1")
