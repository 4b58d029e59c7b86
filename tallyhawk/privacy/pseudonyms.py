"""Deterministic pseudonyms for individuals.

An unkeyed hash of a tax ID can be reversed by brute force, so pseudonyms use a keyed hash (HMAC-SHA-256).
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.errors import ConfigurationError
from tallyhawk.functions import ColumnOrName
from tallyhawk.functions.identity import PERSON_ID_DIGITS
from tallyhawk.functions.text import digits
from tallyhawk.ownership.chains import OWNER, PERSON
from tallyhawk.settings import ENV_PREFIX

KEY_ENV_VAR = ENV_PREFIX + "PSEUDONYM_KEY"

# HMAC domain separation prefixes, one per identity type. Changing them changes every published pseudonym.
PARTNER_DOMAIN = "socio|"
VENDOR_DOMAIN = "cpf|"

_HEX_DIGITS = 32


class Pseudonymiser:
    """Build pseudonym columns using a single secret key.

    The key is held only in the closure of a pandas UDF. As a literal in a built-in expression it would
    appear in query plans and event logs.
    """

    def __init__(self, key: str):
        if not key:
            raise ConfigurationError(f"a pseudonym key is required; set {KEY_ENV_VAR}")
        secret, hex_length = key.encode(), _HEX_DIGITS

        # Nested so that it is pickled by value and executors do not need this package installed.
        def pseudonym(
            domain: pd.Series, name: pd.Series, suffix: pd.Series
        ) -> pd.Series:
            import hmac

            ascii_names = name.str.normalize("NFKD").str.encode("ascii", "ignore")
            messages = (
                row_domain.encode()
                + b" ".join(row_name.upper().split())
                + row_suffix.encode()
                for row_domain, row_name, row_suffix in zip(
                    domain, ascii_names, suffix, strict=True
                )
            )
            return pd.Series(
                [
                    hmac.digest(secret, message, "sha256").hex()[:hex_length]
                    for message in messages
                ],
                dtype=object,
            )

        self._sign = F.pandas_udf(pseudonym, "string")

    @classmethod
    def from_env(cls) -> Pseudonymiser:
        return cls(os.environ.get(KEY_ENV_VAR, ""))

    def of_partner(self, name: ColumnOrName, masked_tax_id: ColumnOrName) -> Column:
        """Return a partner's pseudonym, normalising case, accents and whitespace in the name first."""
        empty_string = F.lit("")
        suffix = F.concat(F.lit("|"), F.coalesce(masked_tax_id, empty_string))
        return self._sign(F.lit(PARTNER_DOMAIN), F.coalesce(name, empty_string), suffix)

    def of_person_id(self, tax_id_digits: ColumnOrName) -> Column:
        empty_string = F.lit("")
        digest = self._sign(
            F.lit(VENDOR_DOMAIN), empty_string, F.coalesce(tax_id_digits, empty_string)
        )
        return F.when(F.isnotnull(tax_id_digits), digest)


def person_pseudonyms(
    partners: DataFrame, payees: DataFrame, pseudonymiser: Pseudonymiser
) -> DataFrame:
    """Return the pseudonyms of partners and vendors who are individuals, with the source row count for each.

    Rows are aggregated by identity first, so each identity is passed to the Python UDF only once.
    """
    owner_counts = (
        partners.where(F.col("partner_type") == PERSON).groupBy(*OWNER).count()
    )
    tax_id_counts = payees.groupBy(digits("vendor_doc").alias("doc")).count()
    person_id_counts = tax_id_counts.where(F.length("doc") == PERSON_ID_DIGITS)
    identities = owner_counts.select(
        F.lit("partner"), pseudonymiser.of_partner(*OWNER), "count"
    ).union(
        person_id_counts.select(
            F.lit("vendor"), pseudonymiser.of_person_id("doc"), "count"
        )
    )
    pseudonym_counts = identities.toDF("identity_kind", "pseudonym", "count")
    return pseudonym_counts.groupBy("identity_kind", "pseudonym").agg(
        F.sum("count").alias("row_count")
    )
