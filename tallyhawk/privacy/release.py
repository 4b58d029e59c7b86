"""Role-based dataset releases. Each role gets its own folder, so storage permissions can control access."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tallyhawk.errors import ConfigurationError
from tallyhawk.privacy.masking import masked_vendors
from tallyhawk.session import map_concurrently
from tallyhawk.sources.catalog import Catalog
from tallyhawk.sources.tables import Store

# Allowlist of tables and columns per role. Anything unlisted, including future additions, is not released.
Policy = Mapping[str, Mapping[str, Sequence[str]]]

_PUBLIC_SPENDER_COLUMNS = ("spender_id", "spender_name", "registry_id", "created_at")
_PUBLIC_VENDOR_COLUMNS = ("payee_id", "public_name", "public_doc")
_PUBLIC_ENTRY_COLUMNS = tuple("""
    entry_id document_id spender_id payee_id category_code spec_code party state_code term invoice_number
    invoice_type issued_at gross_amount disallowed_amount net_amount period_month period_year instalment
    flight_leg batch_number reimbursement_number refunded_on refund_amount document_url ingested_at
    """.split())

PUBLIC = "public"

DEFAULT_POLICY: Policy = {
    PUBLIC: {
        "spenders": _PUBLIC_SPENDER_COLUMNS,
        "expense_entries": _PUBLIC_ENTRY_COLUMNS,
        "masked_vendors": _PUBLIC_VENDOR_COLUMNS,
    },
    "auditor": {
        "spenders": (*_PUBLIC_SPENDER_COLUMNS, "person_id", "card_number"),
        "expense_entries": (*_PUBLIC_ENTRY_COLUMNS, "passenger"),
        "payees": ("payee_id", "vendor_doc", "vendor_name", "created_at"),
    },
}


def release(
    catalog: Catalog, store: Store, role: str, policy: Policy = DEFAULT_POLICY
) -> dict[str, DataFrame]:
    """Overwrite the datasets in ``release/<role>`` and return the released DataFrames by name.

    Raises:
        ConfigurationError: If the folder still contains a dataset that the policy no longer allows.
    """
    allowlist = policy[role]
    role_store = store.folder("release").folder(role)
    if disallowed_tables := sorted(set(role_store.table_names()) - set(allowlist)):
        raise ConfigurationError(
            f"{role_store.root} holds {disallowed_tables}, which the role may not read; take them out first"
        )

    def write_table(name: str) -> DataFrame:
        df = (
            masked_vendors(catalog.read("payees"))
            if name == "masked_vendors"
            else catalog.read(name)
        )
        return role_store.save(name, df.select(*allowlist[name]))

    return dict(
        zip(
            allowlist,
            map_concurrently(store.spark, write_table, allowlist),
            strict=True,
        )
    )


def build_public_ledger(released_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the public ledger by joining the released entries, spenders and masked vendors."""
    entries_with_spenders = released_tables["expense_entries"].join(
        released_tables["spenders"], "spender_id", "left"
    )
    return entries_with_spenders.join(
        released_tables["masked_vendors"], "payee_id", "left"
    ).select(
        "entry_id",
        "spender_id",
        "spender_name",
        "registry_id",
        *_PUBLIC_VENDOR_COLUMNS,
        "category_code",
        "period_year",
        "period_month",
        "net_amount",
        "flight_leg",
        "document_url",
    )
