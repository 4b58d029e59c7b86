"""Strict parsers for raw string columns.

Spark's casts accept far more than the source format allows (``'2024'`` as a timestamp, ``'1e3'``
as an amount), so each parser validates the format first and returns null for invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhawk.functions import ColumnOrName, as_column

AMOUNT_TYPE = "decimal(14,2)"

# Accepted formats, anchored with \z because $ would also match before a trailing newline.
_NUMBER_PATTERN = r"^ *[0-9]{1,18} *\z"
_MONTH_PATTERN = r"^ *(?:0{0,17}[1-9]|0{0,16}1[0-2]) *\z"
_YEAR_PATTERN = r"^ *0{0,14}20[0-9]{2} *\z"
_AMOUNT_PATTERN = r"^ *-?[0-9]{1,10}(?:\.[0-9]{1,2})? *\z"
_TIMESTAMP_PATTERN = r"^ *(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)? *\z"


def empty_as_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def clean(text: ColumnOrName, default: str | None = None) -> Column:
    """Trim leading and trailing spaces, returning ``default`` if the result is empty or null."""
    cleaned = empty_as_null(F.trim(text))
    return cleaned if default is None else F.coalesce(cleaned, F.lit(default))


def digits(text: ColumnOrName) -> Column:
    """Strip non-digit characters, preserving leading zeros. Return null if there are no digits."""
    return empty_as_null(F.regexp_replace(text, "[^0-9]+", ""))


def is_number(text: ColumnOrName) -> Column:
    return F.rlike(text, F.lit(_NUMBER_PATTERN))


def is_month(text: ColumnOrName) -> Column:
    """Check whether the text is an integer from 1 to 12."""
    return F.rlike(text, F.lit(_MONTH_PATTERN))


def is_year(text: ColumnOrName) -> Column:
    """Check whether the text is an integer from 2000 to 2099."""
    return F.rlike(text, F.lit(_YEAR_PATTERN))


def is_amount(text: ColumnOrName) -> Column:
    return F.rlike(text, F.lit(_AMOUNT_PATTERN))


def read_number(text: ColumnOrName) -> Column:
    """Parse an unsigned integer of up to 18 digits."""
    return F.when(is_number(text), as_column(text).try_cast("bigint"))


def read_amount(text: ColumnOrName, data_type: str = AMOUNT_TYPE) -> Column:
    """Parse an amount with an optional minus sign, up to 10 integer digits and up to 2 decimal places."""
    return F.when(is_amount(text), as_column(text).try_cast(data_type))


def read_time(text: ColumnOrName) -> Column:
    """Parse a valid ISO date or timestamp from 1900 to 2099, without time zone conversion."""
    return F.when(
        F.rlike(text, F.lit(_TIMESTAMP_PATTERN)),
        as_column(text).try_cast("timestamp_ntz"),
    )


def read_day(text: ColumnOrName) -> Column:
    """Parse a date from any format that ``read_time`` accepts."""
    return F.when(
        F.rlike(text, F.lit(_TIMESTAMP_PATTERN)), as_column(text).try_cast("date")
    )
