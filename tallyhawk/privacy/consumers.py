"""Release the marts to dashboard consumers, replacing vendor identifiers with a reference and masked values.

Releases are double-buffered: one slot is written while the other is served, and it becomes active only once
complete. Consumers therefore always see a single complete release, never a mix of two.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.errors import MissingInputError, PersonalDataExposureError
from tallyhawk.privacy.exposure import contains_person_id, is_person_id
from tallyhawk.privacy.masking import mask_doc, mask_long_numbers, mask_name
from tallyhawk.privacy.pseudonyms import Pseudonymiser
from tallyhawk.session import map_concurrently
from tallyhawk.settings import Settings
from tallyhawk.sources import files
from tallyhawk.sources.tables import Store
from tallyhawk.sources.workspace import checkpoint_with_metrics
from tallyhawk.warehouse import metrics
from tallyhawk.warehouse.models import MARTS, Warehouse

RELEASED_TABLES = (
    *MARTS,
    "category_excess",
    "vendor_pareto",
    "metric_basis",
    "category_dimension",
    "publication_breaks",
)

_SLOTS = ("a", "b")


def release_folder(store: Store) -> Store:
    return store.folder("release").folder("dashboard")


def mask_vendors(
    vendor_dimension: DataFrame, pseudonymiser: Pseudonymiser
) -> DataFrame:
    """Map each ``vendor_key`` to its public reference, name and tax ID. An individual's reference is a keyed pseudonym."""
    is_person = is_person_id("vendor_key")
    return vendor_dimension.select(
        "vendor_key",
        F.coalesce(
            pseudonymiser.of_person_id(F.when(is_person, F.col("vendor_key"))),
            "vendor_hash",
        ).alias("vendor_ref"),
        mask_long_numbers(mask_name("vendor_name")).alias("public_name"),
        F.when(is_person, mask_doc("vendor_key"))
        .otherwise(F.col("vendor_doc"))
        .alias("public_doc"),
    )


def release_marts(
    warehouse: Warehouse, release_store: Store, pseudonymiser: Pseudonymiser
) -> None:
    """Publish the warehouse's marts as a new release, adding category names and dropping vendor keys.

    Raises:
        PersonalDataExposureError: If a vendor still exposes a personal tax ID after masking. Nothing is written.
    """
    masked_vendors, observed_metrics = checkpoint_with_metrics(
        mask_vendors(warehouse.vendor_dimension, pseudonymiser),
        exposed=F.count_if(
            is_person_id("public_doc") | contains_person_id("public_name")
        ),
    )
    if observed_metrics["exposed"]:
        raise PersonalDataExposureError(
            f"{observed_metrics['exposed']} vendors would show a personal tax id; nothing was released"
        )
    categories = warehouse.keep("category_dimension").select(
        "category_code", "category_name"
    )
    map_concurrently(
        warehouse.spark, warehouse.keep, ("monthly_deviation", "spend_concentration")
    )
    (_, inactive_slot), (latest_serial, _) = _slots(release_store)

    def write_table(name: str) -> None:
        df = getattr(warehouse, name)
        if "vendor_key" in df.columns:
            df = df.join(masked_vendors, "vendor_key").drop("vendor_key", "vendor_name")
        if name in ("spend_concentration", "category_excess"):
            df = df.join(categories, "category_code", "left")
        inactive_slot.table(name).replace(df)

    files.write_text_file(release_store.spark, f"{inactive_slot.root}/_serial", "")
    map_concurrently(release_store.spark, write_table, RELEASED_TABLES)
    files.write_text_file(
        release_store.spark, f"{inactive_slot.root}/_serial", str(latest_serial + 1)
    )


def read_release(release_store: Store, settings: Settings) -> dict[str, DataFrame]:
    """Return the tables and metric views of the latest complete release by name, reading only the release folder."""
    serial, slot = _slots(release_store)[-1]
    if not serial:
        raise MissingInputError(f"there is no release at {release_store.root}")
    tables = dict(
        zip(
            RELEASED_TABLES,
            map_concurrently(
                release_store.spark,
                lambda name: slot.table(name).read(),
                RELEASED_TABLES,
            ),
        )
    )
    return tables | {
        "spender_metrics": metrics.spender_metrics(tables["spender_profile"], settings),
        "metric_context": metrics.metric_context(tables["metric_basis"], settings),
    }


def register_release(release_store: Store, settings: Settings) -> dict[str, DataFrame]:
    """Register the release's datasets as temporary views for ``spark.sql`` and return them by name."""
    views = read_release(release_store, settings)
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return views


def _slots(release_store: Store) -> list[tuple[int, Store]]:
    """Return both ``(serial, slot)`` pairs, oldest first. An incomplete slot has serial number 0."""
    slots = map(release_store.folder, _SLOTS)
    slots_with_serial = [
        (
            int(files.read_text_file(release_store.spark, f"{slot.root}/_serial") or 0),
            slot,
        )
        for slot in slots
    ]
    return sorted(slots_with_serial, key=lambda pair: pair[0])
