"""The lake table: the denormalised operational ledger, partitioned by accounting year."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.errors import IncompleteWrite
from tallyhawk.operators.lookups import as_ledger_lookup
from tallyhawk.operators.merge import SEQUENCE_COLUMN, KeyedTable
from tallyhawk.sources.catalog import Catalog
from tallyhawk.sources.frames import parse_schema
from tallyhawk.sources.tables import Store

LAKE_SCHEMA = """
    entry_id bigint, document_id bigint, spender_id bigint, spender_name string, party string,
    state_code string, term bigint, vendor_doc string, vendor_name string, category_code bigint,
    category_name string, invoice_number string, invoice_type bigint, issued_at timestamp_ntz,
    gross_amount decimal(12,2), disallowed_amount decimal(12,2), net_amount decimal(12,2), period_month int,
    period_year int, instalment bigint, passenger string, flight_leg string, batch_number bigint,
    reimbursement_number string, refunded_on date, refund_amount decimal(12,2), ingested_at timestamp_ntz"""

# These columns can have up to 18 digits in the source files, but are 32-bit in the operational database.
_CODE_COLUMNS = ("term", "invoice_type", "instalment", "batch_number")

_NULL_DEFAULTS = {"vendor_doc": "''", "vendor_name": "''", "refund_amount": "0"}


def lake_table(store: Store) -> KeyedTable:
    return KeyedTable(store, "lake", LAKE_SCHEMA, "entry_id", ("period_year",))


def cast_to_database_types(df: DataFrame) -> DataFrame:
    """Cast the lake's code columns to ``int`` to match the operational database. Overflow raises an error."""
    return df.withColumns({name: F.col(name).cast("int") for name in _CODE_COLUMNS})


def denormalize_entries(
    entries: DataFrame,
    catalog: Catalog,
    prepare_lookup: Callable[[DataFrame], DataFrame] = lambda lookup: lookup,
) -> DataFrame:
    """Join entries to their lookups and cast them to the lake schema, keeping ``change_seq`` if present.

    Entries with an unknown spender or category are dropped; entries without a payee are kept.
    ``prepare_lookup`` sets the join strategy for each lookup.
    """
    categories = catalog.read("category_rules").select("category_code", "category_name")
    joined = (
        entries.join(prepare_lookup(categories), "category_code")
        .join(
            prepare_lookup(
                catalog.read("spenders").select("spender_id", "spender_name")
            ),
            "spender_id",
        )
        .join(
            prepare_lookup(catalog.read("payees").drop("created_at")),
            "payee_id",
            "left",
        )
    )

    def build_cast_expr(name: str, data_type: str) -> str:
        value = (
            f"coalesce({name}, {_NULL_DEFAULTS[name]})"
            if name in _NULL_DEFAULTS
            else name
        )
        return f"cast({value} AS {data_type}) AS {name}"

    columns = [
        build_cast_expr(field.name, field.dataType.simpleString())
        for field in parse_schema(LAKE_SCHEMA)
    ]
    return joined.selectExpr(*columns, *({SEQUENCE_COLUMN} & set(entries.columns)))


def reload_lake(source: Catalog, store: Store, years: Sequence[int]) -> dict[int, int]:
    """Overwrite the whole lake with the given years from the source and return the row count per year.

    The existing lake is left unchanged if the extraction fails.
    """
    lake = lake_table(store)
    entries = source.read("expense_entries").filter(F.col("period_year").isin(*years))
    extracted_count = lake.replace(
        denormalize_entries(entries, source, as_ledger_lookup), keys=entries
    )
    counts_by_year = dict(sorted(lake.read().groupBy("period_year").count().collect()))
    if sum(counts_by_year.values()) != extracted_count:
        raise IncompleteWrite(
            f"{extracted_count} rows were extracted, but the lake holds {counts_by_year}"
        )
    return counts_by_year
