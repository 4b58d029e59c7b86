"""Mask vendor names and tax IDs. A sole trader's registered name often contains their personal tax ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions import ColumnOrName, as_column
from tallyhawk.functions.identity import COMPANY_ID_DIGITS, PERSON_ID_DIGITS
from tallyhawk.functions.text import clean, digits

# Matches a personal tax ID with any of its usual punctuation, unless it is part of a longer number.
_PERSON_ID_IN_TEXT = (
    r"(?<![0-9])[0-9]{3}[.\s]*+[0-9]{3}[.\s]*+[0-9]{3}[-\s]*+[0-9]{2}(?![0-9])"
)
_ONLY_ID_PUNCTUATION = r"^[0-9./\s-]*\z"

# Redaction placeholder for a tax ID that is neither a personal ID nor clearly a company ID.
RESTRICTED = "[documento restrito]"


def mask_name(name: ColumnOrName) -> Column:
    return F.regexp_replace(name, _PERSON_ID_IN_TEXT, "***")


def mask_long_numbers(name: ColumnOrName) -> Column:
    """Mask any digit sequence long enough to contain a personal tax ID."""
    return F.regexp_replace(name, f"[0-9]{{{PERSON_ID_DIGITS},}}", "***")


def mask_doc(tax_id: ColumnOrName) -> Column:
    """Mask all but the middle six digits of a personal tax ID, keep company IDs unchanged and redact anything else."""
    digit_count = F.length(digits(tax_id))
    return (
        F.when(clean(tax_id).isNull(), None)
        .when(
            digit_count == PERSON_ID_DIGITS,
            F.regexp_replace(digits(tax_id), "...(...)(...)..", "***.$1.$2-**"),
        )
        .when(
            (digit_count == COMPANY_ID_DIGITS)
            & as_column(tax_id).rlike(_ONLY_ID_PUNCTUATION),
            as_column(tax_id),
        )
        .otherwise(RESTRICTED)
    )


def masked_vendors(payees: DataFrame) -> DataFrame:
    masked_name = mask_name("vendor_name")
    masked_tax_id = mask_doc("vendor_doc")
    return payees.select(
        "payee_id", masked_name.alias("public_name"), masked_tax_id.alias("public_doc")
    )
