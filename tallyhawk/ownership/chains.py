"""Traverse the ownership graph from companies, through holding companies, to their ultimate owners.

Only company-to-company edges are traversed iteratively, and they are a small part of the register.
Individual owners are joined once at the end.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.operators.graph import traverse
from tallyhawk.operators.lookups import prepare_lookup
from tallyhawk.session import run_concurrently
from tallyhawk.sources.catalog import Catalog
from tallyhawk.sources.schemas import INPUT_SCHEMAS
from tallyhawk.sources.tables import Store

# The partner_type values in the company register that represent owners.
PERSON = "PESSOA_FISICA"
COMPANY = "PESSOA_JURIDICA"

# Owners are keyed by name and masked ID, exactly as they appear in the register.
OWNER = ["partner_name", "partner_doc"]

PATHS_SCHEMA = """
    company_id string, legal_name string, depth int, path_text string, partner_type string,
    partner_doc string, partner_name string, partner_role string, share_pct double, is_final boolean"""

_LINK_SHARE_EXPR = "coalesce(share_pct, 0) / 100 AS link_share"


def ownership_paths(
    companies: DataFrame, partners: DataFrame, max_depth: int
) -> DataFrame:
    """Return one row per path from a company to a partner. Edges that close a cycle are included but not traversed."""
    edges = partners.filter(
        F.col("partner_type").isin(PERSON, COMPANY)
    ).withColumnRenamed("company_id", "holder")
    return (
        _build_ownership_paths(
            companies.select("company_id", "legal_name"), partners, max_depth
        )
        .join(edges, "holder")
        .selectExpr(
            "company_id",
            "legal_name",
            "size(walk) AS depth",
            "concat_ws(' -> ', walk, partner_name) AS path_text",
            "partner_type",
            "partner_doc",
            "partner_name",
            "partner_role",
            "share_pct",
            f"partner_type = '{PERSON}' AS is_final",
        )
    )


def store_ownership(source: Catalog, store: Store, max_depth: int) -> DataFrame:
    """Overwrite the ``companies`` and ``ownership_paths`` tables and return the saved paths."""
    companies = source.read("companies")
    partners = source.read("company_partners")
    _, paths = run_concurrently(
        store.spark,
        lambda: store.table("companies", INPUT_SCHEMAS["companies"]).replace(companies),
        lambda: store.save(
            "ownership_paths",
            ownership_paths(companies, partners, max_depth),
            PATHS_SCHEMA,
        ),
    )
    return paths


def indirect_owners(
    companies: DataFrame, partners: DataFrame, max_depth: int
) -> DataFrame:
    """Return the distinct paths that reach a person through at least one holding company.

    Edges are deduplicated regardless of role and share, since duplicates would multiply at every hop.
    """
    edges = partners.withColumns(
        {"partner_role": F.lit(""), "share_pct": F.lit(0.0)}
    ).distinct()
    indirect_paths = ownership_paths(companies, edges, max_depth).filter(
        "is_final AND depth > 1"
    )
    return indirect_paths.select(
        "company_id", "path_text", *OWNER, "legal_name", "depth"
    ).distinct()


def find_ultimate_owners(
    companies: DataFrame, partners: DataFrame, max_depth: int
) -> DataFrame:
    """Return (company, ultimate owner) pairs with the company's columns. May contain duplicates.

    Only reachability matters here, not the path taken, so pairs are deduplicated at each hop to keep
    diamond-shaped ownership structures from multiplying rows.
    """
    holdings = prepare_lookup(
        _select_company_holdings(partners).drop("link_share").distinct()
    )

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        next_hop = frontier.join(holdings, "holder").filter("parent <> company_id")
        return next_hop.selectExpr(*companies.columns, "parent AS holder").distinct()

    reachable = traverse(
        companies.withColumn("holder", F.col("company_id")),
        expand_frontier,
        max_depth - 1,
    )
    return reachable.join(
        prepare_lookup(
            _select_person_partners(partners).select("holder", *OWNER).distinct()
        ),
        "holder",
    ).drop("holder")


def effective_ownership(
    companies: DataFrame, partners: DataFrame, max_depth: int
) -> DataFrame:
    """Compute each owner's effective share per company: the product of shares along a path, summed over all paths."""
    unique_partners = partners.distinct()
    paths = _build_ownership_paths(
        companies.select("company_id"), unique_partners, max_depth
    ).join(prepare_lookup(_select_person_partners(unique_partners)), "holder")
    return paths.groupBy("company_id", *OWNER).agg(
        F.expr("sum(share * link_share)").alias("effective_share"),
        F.count("*").alias("walk_count"),
        F.min(F.size("walk")).alias("min_depth"),
    )


def _build_ownership_paths(
    companies: DataFrame, partners: DataFrame, max_depth: int
) -> DataFrame:
    """Return every acyclic path (``walk``) of up to ``max_depth`` companies, with its ``share`` and last ``holder``."""
    holdings = prepare_lookup(_select_company_holdings(partners))

    def expand_frontier(frontier: DataFrame) -> DataFrame:
        next_hop = frontier.join(holdings, "holder").filter(
            "NOT array_contains(walk, parent)"
        )
        return next_hop.selectExpr(
            *companies.columns,
            "parent AS holder",
            "array_append(walk, parent) AS walk",
            "share * link_share AS share",
        )

    initial_paths = companies.selectExpr(
        "*", "company_id AS holder", "array(company_id) AS walk", "1D AS share"
    )
    return traverse(initial_paths, expand_frontier, max_depth - 1)


def _select_company_holdings(partners: DataFrame) -> DataFrame:
    corporate_partners = partners.filter(
        f"partner_type = '{COMPANY}' AND partner_doc <> company_id"
    )
    return corporate_partners.selectExpr(
        "company_id AS holder", "partner_doc AS parent", _LINK_SHARE_EXPR
    )


def _select_person_partners(partners: DataFrame) -> DataFrame:
    return partners.filter(f"partner_type = '{PERSON}'").selectExpr(
        "company_id AS holder", *OWNER, _LINK_SHARE_EXPR
    )
