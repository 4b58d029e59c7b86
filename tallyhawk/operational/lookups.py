"""Maintain the operational model's five lookup tables from raw source lines."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions.dates import timestamp_literal
from tallyhawk.functions.text import clean, read_number
from tallyhawk.operators.keyed import find_new_rows, upsert, with_surrogate_keys
from tallyhawk.sources.tables import Log, Table

# Placeholders that the operational model stores for blank values.
PLACEHOLDERS = {
    "spender_name": "PARLAMENTAR NÃO IDENTIFICADO",
    "party": "SEM PARTIDO",
    "state_code": "NA",
    "category_name": "OUTRAS DESPESAS",
    "spec_name": "Não especificado",
    "vendor_name": "FORNECEDOR NÃO INFORMADO",
}

SPENDER_IDENTIFIERS = ("person_id", "registry_id", "card_number")
PAYEE_KEY = ("vendor_doc", "vendor_name")
SPECIFICATION_KEY = ("category_code", "spec_code", "spec_name")
MANDATE_KEY = ("spender_id", "party", "state_code", "term")


def payee_key() -> list[Column]:
    """Return the payee's natural key columns. Each spelling of a vendor's tax id and name is a separate payee."""
    return [
        clean("vendor_doc").alias("vendor_doc"),
        _clean_with_placeholder("vendor_name"),
    ]


def specification_key() -> list[Column]:
    spec_code = F.coalesce(read_number("spec_code"), F.lit(0))
    return [
        _parse_number_column("category_code"),
        spec_code.alias("spec_code"),
        _clean_with_placeholder("spec_name"),
    ]


def upsert_spenders(spenders: Table, lines: DataFrame, now: datetime) -> int:
    """Upsert spenders in file year order. Newer files overwrite the name but never set an identifier to null."""
    updates = _aggregate_per_file(
        lines, "spender_id", "spender_name", SPENDER_IDENTIFIERS
    ).withColumn("created_at", timestamp_literal(now))
    existing = spenders.read_for_update()
    return spenders.replace(
        upsert(
            existing,
            updates,
            "spender_id",
            "file_year",
            SPENDER_IDENTIFIERS,
            ["created_at"],
        )
    )


def upsert_categories(categories: Table, lines: DataFrame) -> int:
    """Upsert categories in file year order, so each category takes its name from its latest file."""
    updates = _aggregate_per_file(lines, "category_code", "category_name")
    return categories.replace(
        upsert(categories.read_for_update(), updates, "category_code", "file_year")
    )


def insert_new_payees(payees: Log, lines: DataFrame, now: datetime) -> int:
    incoming = (
        lines.select(*payee_key())
        .distinct()
        .withColumn("created_at", timestamp_literal(now))
    )
    return _insert_new_rows(payees, incoming, PAYEE_KEY, "payee_id")


def insert_new_specifications(specifications: Log, lines: DataFrame) -> int:
    return _insert_new_rows(
        specifications,
        lines.select(*specification_key()).distinct(),
        SPECIFICATION_KEY,
        "spec_id",
    )


def insert_new_mandates(mandates: Log, lines: DataFrame, now: datetime) -> int:
    """Insert new mandates with the minimum start year from their earliest file. Later files never update it."""
    start_year = read_number("term_start_year")
    first_start_year = F.min_by(
        start_year, F.struct("file_year", start_year.isNull(), start_year)
    )
    incoming = lines.groupBy(
        _parse_number_column("spender_id"),
        _clean_with_placeholder("party"),
        _clean_with_placeholder("state_code"),
        _parse_number_column("term"),
    ).agg(
        first_start_year.alias("term_start_year"),
        timestamp_literal(now).alias("created_at"),
    )
    return _insert_new_rows(mandates, incoming, MANDATE_KEY, "mandate_id")


def _insert_new_rows(
    lookup: Log, incoming: DataFrame, natural_key: Sequence[str], id_column: str
) -> int:
    existing = lookup.read()
    return lookup.append(
        with_surrogate_keys(
            find_new_rows(incoming, existing, natural_key), existing, id_column
        )
    )


def _aggregate_per_file(
    lines: DataFrame, key: str, name_column: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate to one row per key and file year, taking the minimum cleaned value of each column."""
    min_exprs = (
        F.min(clean(column)).alias(column) for column in (name_column, *extra_columns)
    )
    grouped = lines.groupBy(_parse_number_column(key), "file_year").agg(*min_exprs)
    return grouped.filter(F.isnotnull(key)).fillna(
        {name_column: PLACEHOLDERS[name_column]}
    )


def _clean_with_placeholder(column: str) -> Column:
    return clean(column, PLACEHOLDERS[column]).alias(column)


def _parse_number_column(column: str) -> Column:
    return read_number(column).alias(column)
