"""Tests for the dashboard mart release. All names and tax IDs are fictitious."""

import hashlib
from unittest import mock

import pytest

from tallyhawk.errors import MissingInputError, PersonalDataExposureError
from tallyhawk.privacy import consumers
from tallyhawk.privacy.pseudonyms import Pseudonymiser
from tallyhawk.privacy.queries import consumer_mart_release
from tallyhawk.sources.tables import Table
from tallyhawk.warehouse.models import METRIC_VIEWS, Warehouse
from tests.helpers import get_data_file_mtimes, pseudonym, values
from tests.rows import CATEGORY_RULES, make_closing_line, line, response

LINES = [
    line(net=1, vendor_doc="123.456.789-01", vendor_name="Ana 123.456.789-01"),
    line(net=2, vendor_doc="99945678999", vendor_name="Ana 99945678999"),
    line(net=3, vendor_name="Pump 0012345678901"),
    line(net=4, vendor_doc="12", vendor_name=None),
]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def test_release_masks_personal_data_and_is_replaced_atomically(
    spark, store, inputs, settings
):
    def make_catalog(*lines):
        closing_line = make_closing_line() | {"vendor_doc": "5"}
        return inputs(
            ledger_raw=[*lines, closing_line],
            history_responses=[response()],
            category_rules=CATEGORY_RULES,
        )

    def get_spend_per_view() -> list:
        views = consumers.read_release(folder, settings)
        return [sum(values(views[name], "spend")) for name in METRIC_VIEWS[:4]]

    folder = consumers.release_folder(store)
    pseudonymiser = Pseudonymiser.from_env()
    with pytest.raises(MissingInputError):
        get_spend_per_view()
    released_df = consumer_mart_release(spark, make_catalog(*LINES).folder, store.root)
    assert values(
        released_df,
        "vendor_spend",
        "vendor_ref",
        "public_name",
        "public_doc",
        "category_name",
    ) == [
        (1, pseudonym("cpf|12345678901"), "Ana ***", "***.456.789-**", "Fuel"),
        (2, pseudonym("cpf|99945678999"), "Ana ***", "***.456.789-**", "Fuel"),
        (3, md5("11111111000111"), "Pump ***", "11111111000111", "Fuel"),
        (4, md5("12"), None, "12", "Fuel"),
    ]
    for name in {*consumers.RELEASED_TABLES, *METRIC_VIEWS}:
        table_text = str(spark.table(name).collect())
        assert not any(
            secret in table_text
            for secret in (
                "12345678901",
                "99945678999",
                md5("12345678901"),
                "vendor_key",
            )
        )

    updated_warehouse = Warehouse(make_catalog(*LINES[:3]), store, settings)
    mtimes_before = get_data_file_mtimes(folder.root)
    with mock.patch.object(
        consumers, "mask_long_numbers", lambda name: name
    ), pytest.raises(PersonalDataExposureError):
        consumers.release_marts(updated_warehouse, folder, pseudonymiser)
    assert get_data_file_mtimes(folder.root) == mtimes_before

    def fail_on_vendor_pareto(table, df, original_replace=Table.replace):
        if table.path.endswith("vendor_pareto"):
            raise OSError("stopped")
        return original_replace(table, df)

    with mock.patch.object(Table, "replace", fail_on_vendor_pareto), pytest.raises(
        OSError
    ):
        consumers.release_marts(updated_warehouse, folder, pseudonymiser)
    assert get_spend_per_view() == [10] * 4
    consumers.release_marts(updated_warehouse, folder, pseudonymiser)
    assert get_spend_per_view() == [6] * 4
