"""Deterministic keys derived from row content, so they are stable across reloads."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhawk.functions import ColumnOrName, as_column
from tallyhawk.functions.text import digits

# Lengths of a company tax id (CNPJ), the root shared by its branches, and a personal tax id (CPF).
COMPANY_ID_DIGITS = 14
COMPANY_ROOT_DIGITS = 8
PERSON_ID_DIGITS = 11

# These strings are used to build persisted keys. Changing one changes every key derived from it.
FIELD_SEPARATOR = "\x1f"
NULL_PLACEHOLDER = "<nulo>"
NAME_KEY_PREFIX = "SEM-DOC:"
MEMBER_KEY_PREFIX = "dep"
OFFICE_KEY_PREFIX = "lid"


def row_hash(columns: Sequence[str]) -> Column:
    """Return the MD5 hash of the raw string columns, in order. Nulls and empty strings hash identically."""
    fields = ", ".join(
        f"if(`{name}` > '', `{name}`, '{NULL_PLACEHOLDER}')" for name in columns
    )
    return F.expr(f"md5(concat_ws('{FIELD_SEPARATOR}', {fields}))")


def vendor_key(tax_id_digits: ColumnOrName, clean_name: ColumnOrName) -> Column:
    """Return the vendor's tax id, falling back to its prefixed, uppercased name, or null if both are null."""
    return F.coalesce(
        tax_id_digits, F.concat(F.lit(NAME_KEY_PREFIX), F.upper(clean_name))
    )


def doc_kind(tax_id_digits: ColumnOrName) -> Column:
    """Return the published label for a tax id's type: missing, company (CNPJ), person (CPF) or other."""
    length = F.length(tax_id_digits)
    return (
        F.when(length.isNull(), "SEM DOCUMENTO")
        .when(length == COMPANY_ID_DIGITS, "CNPJ")
        .when(length == PERSON_ID_DIGITS, "CPF")
        .otherwise("OUTRO")
    )


def company_root(company_id: ColumnOrName) -> Column:
    return F.substring(company_id, 1, COMPANY_ROOT_DIGITS)


def payee_root(vendor_doc: ColumnOrName) -> Column:
    """Extract the company root from a formatted tax id. Personal ids return null regardless of prefix."""
    tax_id_digits = digits(vendor_doc)
    return F.when(
        F.length(tax_id_digits) == COMPANY_ID_DIGITS, company_root(tax_id_digits)
    )


def member_version_key(registry_id: ColumnOrName, version_no: ColumnOrName) -> Column:
    return _surrogate_key(MEMBER_KEY_PREFIX, registry_id, version_no)


def office_version_key(spender_id: ColumnOrName) -> Column:
    return _surrogate_key(OFFICE_KEY_PREFIX, spender_id)


def _surrogate_key(prefix: str, *parts: ColumnOrName) -> Column:
    return F.md5(
        F.concat_ws(
            "|", F.lit(prefix), *(as_column(part).cast("string") for part in parts)
        )
    )
