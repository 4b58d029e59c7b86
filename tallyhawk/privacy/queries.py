"""Privacy jobs over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.privacy import consumers, exposure, masking, pseudonyms
from tallyhawk.privacy.release import PUBLIC, build_public_ledger, release
from tallyhawk.quality.gate import store_failures
from tallyhawk.sources.catalog import FileCatalog
from tallyhawk.sources.tables import Store
from tallyhawk.warehouse.models import MART_COLUMNS, Warehouse


def masked_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payees with personal tax IDs masked for public release."""
    return masking.masked_vendors(FileCatalog(spark, data_dir).read("payees"))


def public_ledger_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Release the public datasets and return the ledger built by joining them."""
    return build_public_ledger(
        release(FileCatalog(spark, data_dir), Store.at(spark, out_dir), PUBLIC)
    )


def consumer_mart_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Release the marts and metric views with vendors masked, and return the released concentration table."""
    pseudonymiser = pseudonyms.Pseudonymiser.from_env()
    warehouse = Warehouse.over(spark, data_dir, out_dir).parse_once(MART_COLUMNS)
    release_store = consumers.release_folder(warehouse.store)
    consumers.release_marts(warehouse, release_store, pseudonymiser)
    return consumers.register_release(release_store, warehouse.settings)[
        "spend_concentration"
    ].select(
        "spender_id",
        "state_code",
        "category_code",
        "vendor_ref",
        "category_name",
        "public_name",
        "public_doc",
        "entry_count",
        "vendor_spend",
        "excess",
    )


def person_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keyed pseudonyms of partners and vendors who are individuals. The key is read from the environment."""
    catalog = FileCatalog(spark, data_dir)
    pseudonymiser = pseudonyms.Pseudonymiser.from_env()
    return pseudonyms.person_pseudonyms(
        catalog.read("company_partners"), catalog.read("payees"), pseudonymiser
    )


def personal_data_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vendors per tax ID type, along with how many have a personal tax ID in their name."""
    return exposure.personal_data_census(
        Warehouse.over(spark, data_dir).vendor_dimension
    )


def person_id_leak_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the concentration mart rows that would expose a full personal tax ID, and save them for audit."""
    warehouse = Warehouse.over(spark, data_dir, out_dir).parse_once(MART_COLUMNS)
    return store_failures(
        warehouse.store,
        "person_id_leak",
        exposure.find_person_id_leaks(warehouse.spend_concentration),
    )
