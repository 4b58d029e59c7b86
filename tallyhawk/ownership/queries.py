"""Ownership jobs that read from a directory of input tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.ownership import chains, groups, spend
from tallyhawk.privacy.pseudonyms import Pseudonymiser
from tallyhawk.settings import Settings
from tallyhawk.sources.catalog import Catalog, FileCatalog
from tallyhawk.sources.tables import Store
from tallyhawk.sources.workspace import checkpoint


def ownership_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every ownership path from a registered company, through holding companies, to its partners."""
    max_depth = Settings.from_env().ownership_depth
    return chains.store_ownership(
        FileCatalog(spark, data_dir), Store.at(spark, out_dir), max_depth
    )


def indirect_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ultimate owners reached through at least one holding company, with their ownership paths."""
    return chains.indirect_owners(
        *_read_company_register(FileCatalog(spark, data_dir), "legal_name")
    )


def owner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ultimate owners of more than one company."""
    return groups.owner_groups(
        chains.find_ultimate_owners(
            *_read_company_register(FileCatalog(spark, data_dir), "legal_name")
        )
    )


def effective_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's effective share of each company across all ownership paths."""
    return chains.effective_ownership(
        *_read_company_register(FileCatalog(spark, data_dir))
    )


def economic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies connected by shared partners, holdings or company roots."""
    catalog = FileCatalog(spark, data_dir)
    return groups.build_economic_groups(
        catalog.read("companies"), catalog.read("company_partners")
    )


def spend_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate public spend by ultimate owner across all of their companies."""
    catalog = FileCatalog(spark, data_dir)
    root_totals = _compute_root_totals(catalog)
    return spend.aggregate_spend_by_owner(
        root_totals, _find_root_owners(root_totals, catalog)
    )


def common_owner_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spenders who pay apparently competing vendors that share an ultimate owner."""
    catalog = FileCatalog(spark, data_dir)
    root_totals = _compute_root_totals(catalog, spend.PURCHASE_KEY)
    return spend.common_owner_vendors(
        root_totals, _find_root_owners(root_totals, catalog)
    )


def attributed_owner_spend(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish pseudonymised, share-weighted spend for significant owners of multiple companies."""
    catalog = FileCatalog(spark, data_dir)
    pseudonymiser = Pseudonymiser.from_env()
    ownership = chains.effective_ownership(*_read_company_register(catalog))
    min_share = Settings.from_env().min_owner_share
    owner_spend = spend.attributed_owner_spend(
        _compute_root_totals(catalog), ownership, pseudonymiser, min_share
    )
    return Store.at(spark, out_dir).save("attributed_owner_spend", owner_spend)


def _read_company_register(
    catalog: Catalog, *company_columns: str
) -> tuple[DataFrame, DataFrame, int]:
    companies = catalog.read("companies").select("company_id", *company_columns)
    return (
        companies,
        catalog.read("company_partners"),
        Settings.from_env().ownership_depth,
    )


def _compute_root_totals(catalog: Catalog, by: Sequence[str] = ()) -> DataFrame:
    payee_totals = spend.aggregate_by_payee(
        catalog.read("expense_entries"), catalog.read("payees"), by
    )
    return checkpoint(spend.aggregate_by_root(payee_totals, by))


def _find_root_owners(root_totals: DataFrame, catalog: Catalog) -> DataFrame:
    companies, partners, max_depth = _read_company_register(catalog)
    return chains.find_ultimate_owners(
        spend.filter_paid_companies(companies, root_totals), partners, max_depth
    )
