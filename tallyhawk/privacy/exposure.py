"""Detect personal tax IDs in the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.functions import is_true
from tallyhawk.functions.identity import PERSON_ID_DIGITS

_PERSON_ID_PATTERN = f"[0-9]{{{PERSON_ID_DIGITS}}}"


def personal_data_census(vendor_dimension: DataFrame) -> DataFrame:
    """Count vendors per tax ID type, along with how many have a personal tax ID in their display name."""
    return vendor_dimension.groupBy("doc_kind").agg(
        F.count("*").alias("vendor_count"),
        F.count_if(contains_person_id("vendor_name")).alias("names_with_id"),
    )


def find_person_id_leaks(concentration: DataFrame) -> DataFrame:
    """Return mart rows that expose a full personal tax ID. Vendor keys are hashed to keep plaintext PII out of the result."""
    flagged = concentration.select(
        "spender_id",
        "state_code",
        "category_code",
        F.md5("vendor_key").alias("vendor_hash"),
        is_person_id("vendor_key").alias("doc_exposed"),
        contains_person_id("vendor_name").alias("name_exposed"),
    )
    return flagged.filter("doc_exposed OR name_exposed")


def is_person_id(column: str) -> Column:
    return F.col(column).rlike(rf"^{_PERSON_ID_PATTERN}\z")


def contains_person_id(column: str) -> Column:
    return is_true(F.col(column).rlike(_PERSON_ID_PATTERN))
