"""Group related companies by common ownership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.identity import company_root
from tallyhawk.operators.graph import connected_components
from tallyhawk.operators.lookups import prepare_lookup
from tallyhawk.ownership.chains import COMPANY, OWNER, PERSON
from tallyhawk.sources.workspace import checkpoint


def owner_groups(owners: DataFrame) -> DataFrame:
    """Return the ultimate owners of more than one company, with the distinct company names.

    Companies and names are deduplicated first, so a task collects only what goes into the owner's output row.
    """
    name_counts = (
        owners.select(*OWNER, "company_id", "legal_name")
        .distinct()
        .groupBy(*OWNER, "legal_name")
        .count()
    )
    joined_names = F.array_join(F.sort_array(F.collect_list("legal_name")), " | ")
    groups = name_counts.groupBy(*OWNER).agg(
        F.sum("count").alias("company_count"),
        F.when(F.count("legal_name") > 0, joined_names).alias("company_names"),
    )
    return groups.filter("company_count > 1")


def build_economic_groups(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Group companies into connected components linked by shared individual partners, holdings or company roots."""
    valid_partners = partners.filter("partner_doc IS NOT NULL")
    holdings = valid_partners.filter(f"partner_type = '{COMPANY}'").selectExpr(
        "company_id AS node", "partner_doc AS neighbour"
    )
    by_person = valid_partners.filter(f"partner_type = '{PERSON}'").select(
        "company_id", F.to_json(F.array(*OWNER)).alias("tie")
    )
    by_root = companies.select(
        "company_id", F.to_json(F.array(company_root("company_id"))).alias("tie")
    )
    components = connected_components(
        _build_star_edges(by_person.unionByName(by_root)).unionByName(holdings)
    )
    members = checkpoint(
        companies.join(components, F.col("company_id") == F.col("node"), "left").select(
            "company_id", F.coalesce("component", "company_id").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("company_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return members.join(prepare_lookup(groups), "component").drop("component")


def _build_star_edges(memberships: DataFrame) -> DataFrame:
    """Link companies with the same ``tie`` key to their minimum company ID: one edge per company, not per pair."""
    hubs = memberships.groupBy("tie").agg(
        F.min("company_id").alias("neighbour"), F.count("*").alias("size")
    )
    hub_lookup = prepare_lookup(hubs.filter("size > 1").drop("size"))
    return memberships.join(hub_lookup, "tie").selectExpr(
        "company_id AS node", "neighbour"
    )
