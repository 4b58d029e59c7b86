"""Tests for PII masking, role-based releases and pseudonymization. All tax IDs and keys are synthetic."""

import re
from collections import Counter
from pathlib import Path

import pytest

from tallyhawk.errors import ConfigurationError
from tallyhawk.ownership.chains import PERSON
from tallyhawk.privacy import queries
from tallyhawk.privacy.masking import RESTRICTED
from tallyhawk.privacy.release import release
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    partner_pseudonym,
    pseudonym,
    read_table,
    values,
)
from tests.rows import PSEUDONYM_KEY, make_entry, make_payee, make_spender

NAME_MASKING_CASES = {
    "ANA 12345678901": "ANA ***",
    "ANA 123.456.789-01 ME": "ANA *** ME",
    "123 456\t789 - 01/12345678901": "***/***",
    "123..456.789--01": "***",
    "SHOP 123456789012": "SHOP 123456789012",
    "123-456-789-01": "123-456-789-01",
    "11.111.111/0001-11": "11.111.111/0001-11",
    "123 456789-01": "123 456789-01",
}
DOC_MASKING_CASES = {
    "12345678901": "***.456.789-**",
    "id 123.456.789/01\n": "***.456.789-**",
    " 11.111.111/0001-11": " 11.111.111/0001-11",
    "11111111000111x": RESTRICTED,
    "123": RESTRICTED,
    "\t": RESTRICTED,
    "  ": None,
    None: None,
}


def test_masks_tax_ids_in_vendor_names_and_docs(spark, inputs):
    payees = [
        make_payee(payee_id, doc, name)
        for payee_id, (doc, name) in enumerate(
            zip(DOC_MASKING_CASES, NAME_MASKING_CASES, strict=True)
        )
    ]
    masked_df = queries.masked_vendors(spark, inputs(payees=payees).folder)
    assert values(masked_df) == list(
        zip(
            range(len(payees)),
            NAME_MASKING_CASES.values(),
            DOC_MASKING_CASES.values(),
            strict=True,
        )
    )


def test_public_release_contains_no_pii(spark, store, inputs):
    catalog = inputs(
        expense_entries=[
            make_entry(1, passenger="SECRET"),
            make_entry(2, spender_id=8, payee_id=None),
        ],
        spenders=[make_spender(person_id="SECRET", card_number="SECRET")],
        payees=[make_payee(doc="12345678901", name="ANA 12345678901")],
    )
    ledger = queries.public_ledger_release(spark, catalog.folder, store.root)
    assert values(ledger, "entry_id", "spender_name", "public_name", "public_doc") == [
        (1, "Member 1", "ANA ***", "***.456.789-**"),
        (2, None, None, None),
    ]
    released_tables = [
        spark.read.parquet(str(folder)).collect()
        for folder in Path(store.root, "release/public").iterdir()
    ]
    assert len(released_tables) == 3
    assert not re.search("SECRET|12345678901", str(released_tables))


def test_release_is_restricted_by_role_policy(store, inputs):
    released_tables = release(
        inputs(spenders=[make_spender()]),
        store,
        "press",
        {"press": {"spenders": ["spender_name"]}},
    )
    assert {name: values(df) for name, df in released_tables.items()} == {
        "spenders": ["Member 1"]
    }
    with pytest.raises(ConfigurationError, match="spenders"):
        release(inputs(), store, "press", {"press": {}})


def test_pseudonyms_match_brute_force(spark, samples, awkward):
    for folder in (str(samples / "sf0.01"), awkward):
        partners = [
            row
            for row in read_table(folder, "company_partners")
            if row["partner_type"] == PERSON
        ]
        docs = [
            re.sub("[^0-9]", "", row["vendor_doc"] or "")
            for row in read_table(folder, "payees")
        ]
        counts = Counter(("partner", partner_pseudonym(row)) for row in partners)
        counts.update(
            ("vendor", pseudonym(f"cpf|{doc}")) for doc in docs if len(doc) == 11
        )
        assert_same_rows(
            queries.person_pseudonyms(spark, folder).collect(),
            [(*key, n) for key, n in counts.items()],
        )


def test_pseudonym_key_is_required_and_not_exposed_in_query_plans(
    spark, awkward, monkeypatch
):
    plan = get_final_plan(queries.person_pseudonyms(spark, awkward))
    assert (
        PSEUDONYM_KEY not in plan and PSEUDONYM_KEY.encode().hex() not in plan.lower()
    )
    monkeypatch.delenv("TALLYHAWK_PSEUDONYM_KEY")
    with pytest.raises(ConfigurationError):
        queries.person_pseudonyms(spark, awkward)
