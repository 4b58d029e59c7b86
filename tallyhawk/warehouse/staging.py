"""Staging layer: parse raw bronze strings into typed entries and events.

A ledger line is an *entry* if its spender, category, net amount and accounting month are valid.
Every other line is a *reject*. Duplicates are retained so that data quality checks can detect them.
"""

from collections.abc import Sequence
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions import is_true
from tallyhawk.functions.identity import vendor_key
from tallyhawk.functions.money import coalesce_zero
from tallyhawk.functions.text import (
    AMOUNT_TYPE,
    clean,
    digits,
    is_amount,
    is_month,
    is_number,
    is_year,
    read_amount,
    read_day,
    read_number,
    read_time,
)
from tallyhawk.sources.schemas import LEDGER_FIELDS

# Placeholder state code that the source uses for office accounts.
UNKNOWN_STATE_CODE = "NA"

_REQUIRED_FIELD_VALIDATORS = {
    "spender_id": is_number,
    "category_code": is_number,
    "net_amount": is_amount,
    "period_month": is_month,
    "period_year": is_year,
}

# Clamp the year and month, because Spark may evaluate a downstream period filter before dropping the rejects.
_PERIOD_SQL = """make_date(
    least(greatest(try_cast(period_year AS int), 2000), 2099),
    least(greatest(try_cast(period_month AS int), 1), 12),
    1)"""


def is_valid_entry() -> Column:
    """Return a predicate that is true if all required fields are valid, and false or null otherwise."""
    return reduce(
        and_, (is_valid(name) for name, is_valid in _REQUIRED_FIELD_VALIDATORS.items())
    )


def stage_ledger(bronze: DataFrame) -> DataFrame:
    """Parse valid lines into typed entries. Blanks, unparseable values and source placeholders become null.

    Columns that are not source fields, such as lineage metadata, are passed through.
    """
    return _cast_columns(bronze.filter(is_valid_entry()))


def parse_ledger(bronze: DataFrame) -> DataFrame:
    """Parse all lines in one pass into the ``stage_ledger`` columns, with each reject's raw line in ``rejected``."""
    flagged = bronze.withColumn(
        "rejected", F.when(~is_true(is_valid_entry()), F.struct(*bronze.columns))
    )
    return _cast_columns(flagged)


def _cast_columns(df: DataFrame) -> DataFrame:
    typed_cols = _typed_columns()
    passthrough_cols = (
        name
        for name in df.columns
        if name not in typed_cols and name not in LEDGER_FIELDS
    )
    return df.select(*typed_cols.values(), *passthrough_cols)


@cache
def _typed_columns() -> dict[str, Column]:
    def parse_nonzero(name: str) -> Column:
        return F.nullifzero(read_number(name))

    columns = {
        "entry_hash": F.col("entry_hash"),
        "spender_id": F.expr("try_cast(spender_id AS bigint)"),
        "registry_id": read_number("registry_id"),
        "is_office": ~is_true(is_number("registry_id")),
        "spender_name": clean("spender_name"),
        "party": clean("party"),
        "state_code": F.nullif(clean("state_code"), F.lit(UNKNOWN_STATE_CODE)),
        "term": read_number("term"),
        "category_code": F.expr("try_cast(category_code AS bigint)"),
        "category_name": clean("category_name"),
        "spec_code": parse_nonzero("spec_code"),
        "spec_name": clean("spec_name"),
        "vendor_name": clean("vendor_name"),
        "vendor_doc": digits("vendor_doc"),
        "document_id": parse_nonzero("document_id"),
        "invoice_number": clean("invoice_number"),
        "invoice_type": read_number("invoice_type"),
        "issue_date": read_day("issued_at"),
        "gross_amount": read_amount("gross_amount"),
        "disallowed_amount": coalesce_zero(
            read_amount("disallowed_amount"), AMOUNT_TYPE
        ),
        "net_amount": F.expr(f"try_cast(net_amount AS {AMOUNT_TYPE})"),
        "refund_amount": read_amount("refund_amount"),
        "refund_date": read_day("refunded_at"),
        "period": F.expr(_PERIOD_SQL),
        "instalment": parse_nonzero("instalment"),
        "flight_leg": clean("flight_leg"),
        "document_url": clean("document_url"),
    }
    return {name: expr.alias(name) for name, expr in columns.items()}


def add_join_keys(entries: DataFrame) -> DataFrame:
    """Add ``vendor_key`` and ``reference_date``, the date used for point-in-time party attribution."""
    return entries.withColumns(
        {
            "vendor_key": vendor_key("vendor_doc", "vendor_name"),
            "reference_date": F.coalesce("issue_date", "period"),
        }
    )


def get_rejected_lines(bronze: DataFrame) -> DataFrame:
    return bronze.filter(~is_true(is_valid_entry()))


def get_reject_reasons(rejects: DataFrame) -> DataFrame:
    """Return one row per rejected line and invalid field, with the reason and raw value."""

    def build_error(name: str) -> Column:
        is_parseable = is_amount(name) if name == "net_amount" else is_number(name)
        reason = (
            F.when(clean(name).isNull(), "blank")
            .when(is_parseable, "out_of_range")
            .otherwise("unreadable")
        )
        error = F.struct(
            F.lit(name).alias("field_name"),
            reason.alias("reason"),
            F.col(name).alias("raw_value"),
        )
        return F.when(~is_true(_REQUIRED_FIELD_VALIDATORS[name](name)), error)

    return rejects.select(
        "entry_hash",
        "file_year",
        F.inline(
            F.array_compact(F.array(*map(build_error, _REQUIRED_FIELD_VALIDATORS)))
        ),
    )


def stage_history(history: DataFrame, terms: Sequence[int]) -> DataFrame:
    """Return typed events for the given terms, dropping those that lack a party or a parseable timestamp."""
    return (
        history.filter(read_number("term").isin(*terms))
        .select(
            "registry_id",
            "event_position",
            *(
                clean(name).alias(name)
                for name in ("spender_name", "party", "state_code")
            ),
            F.col("term").try_cast("int").alias("term"),
            read_time("event_at").alias("event_at"),
            "standing",
            "note",
        )
        .filter("party IS NOT NULL AND event_at IS NOT NULL")
    )
