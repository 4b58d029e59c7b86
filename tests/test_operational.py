from collections import Counter
from unittest import mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallyhawk.operational import load, queries, reports
from tallyhawk.operational.lake import lake_table, reload_lake
from tallyhawk.operational.load import LoadResult, OperationalModel, load_lines
from tests.helpers import (
    assert_same_rows,
    read_table,
    measure_shuffle_bytes,
    run_named_sql,
    values,
)
from tests.rows import (
    LOADED_AT,
    NOW,
    CATEGORY_RULES,
    make_entry,
    line,
    make_payee,
    make_spender,
)

DUPLICATE_LINE = line(2, vendor_doc=" ", vendor_name=None)
LINES = [
    line(1, period="2023-03", spender_name="Old name", card_number="7"),
    line(
        1,
        period="2024-03",
        spender_name="New name",
        party="BLUE",
        category_name="Petrol",
    ),
    DUPLICATE_LINE,
    DUPLICATE_LINE,
    line(3, net_amount=" ", term="", period_month=None),
    line(4, gross_amount="n/a"),
]


def test_load_populates_six_tables_with_valid_keys(store, inputs):
    model = OperationalModel(store)
    assert load_lines(
        model, inputs(ledger_raw=LINES).read("ledger_raw"), NOW
    ) == LoadResult(rows_added=5, rows_set_aside=1)
    assert values(
        model.spenders.read().filter("spender_id = 1"), "spender_name", "card_number"
    ) == [("New name", "7")]
    assert values(model.categories.read(), "category_name") == ["Petrol"]
    assert values(model.mandates.read(), "spender_id", "party") == [
        (1, "BLUE"),
        (1, "RED"),
        (2, "RED"),
        (3, "RED"),
    ]
    assert values(
        model.resolved_ledger().filter("spender_id > 1"),
        "vendor_name",
        "net_amount",
        "period_month",
    ) == [
        ("FORNECEDOR NÃO INFORMADO", 100, 3),
        ("FORNECEDOR NÃO INFORMADO", 100, 3),
        ("Pump Ltd", 0, 1),
    ]
    for table in (model.ledger, model.mandates, model.specifications, model.payees):
        ids = [row[0] for row in table.read().collect()]
        assert None not in ids and len(set(ids)) == len(ids)


def test_load_inserts_only_missing_rows_after_failure(store, inputs):
    model = OperationalModel(store)
    lines_df = inputs(ledger_raw=LINES).read("ledger_raw")
    assert load_lines(model, lines_df.filter("file_year = 2023"), NOW).rows_added == 4
    initial_ids = set(values(model.ledger.read(), "entry_id", "entry_hash", "payee_id"))
    with mock.patch.object(load, "_store_entries", side_effect=OSError), pytest.raises(
        OSError
    ):
        load_lines(model, lines_df, NOW)
    extended_df = inputs(ledger_raw=[*LINES, DUPLICATE_LINE]).read("ledger_raw")
    assert [load_lines(model, extended_df, NOW).rows_added for _ in range(2)] == [2, 0]
    assert initial_ids < set(
        values(model.ledger.read(), "entry_id", "entry_hash", "payee_id")
    )
    assert model.ledger.read().select("entry_id").distinct().count() == 6
    assert (model.payees.read().count(), model.mandates.read().count()) == (2, 4)
    assert values(
        model.spenders.read().filter("spender_id = 1"), "spender_name", "card_number"
    ) == [("New name", "7")]


def test_republished_year_replaces_stored_year(spark, store, inputs, strategy):
    changed_line = line(1, 100)
    withdrawn_line = line(1, 50)
    other_year_line = line(1, 7, "2024-03")
    reissued = [changed_line | {"party": "BLUE"}, DUPLICATE_LINE, line(3, 30)]
    catalog = inputs(
        ledger_raw=[
            changed_line,
            withdrawn_line,
            DUPLICATE_LINE,
            DUPLICATE_LINE,
            other_year_line,
        ],
        ledger_reissued=reissued,
    )
    assert values(
        queries.operational_reissue_load(spark, catalog.folder, store.root)
    ) == [
        (2023, 1, 1, 1, 0, 150, 100, "BLUE"),
        (2023, 2, 1, 1, 0, 200, 100, "RED"),
        (2023, 3, 0, 0, 1, 0, 30, "RED"),
        (2024, 1, 1, 0, 0, 7, 7, "RED"),
    ]
    model = OperationalModel(store)
    stored_rows = values(model.ledger.read())
    assert load_lines(model, catalog.read("ledger_reissued"), LOADED_AT) == LoadResult(
        0, 0, 0
    )
    assert values(model.ledger.read()) == stored_rows
    assert values(model.withdrawn.read(), "spender_id", "net_amount") == [
        (1, 50),
        (2, 100),
    ]
    assert not set(values(model.withdrawn.read(), "entry_id")) & {
        row[0] for row in stored_rows
    }


def test_republished_file_is_compared_in_single_shuffle(spark, store, inputs):
    model = OperationalModel(store)
    lines_df = inputs(
        ledger_raw=[line(index % 9, index) for index in range(10_000)]
    ).read("ledger_raw")
    initial_load_bytes = measure_shuffle_bytes(
        spark, lambda: load_lines(model, lines_df, NOW)
    )
    reload_bytes = measure_shuffle_bytes(
        spark, lambda: load_lines(model, lines_df, NOW)
    )
    ledger_shuffle_bytes = measure_shuffle_bytes(
        spark, model.ledger.read().repartition("entry_hash").collect
    )
    assert reload_bytes - initial_load_bytes < 3.5 * ledger_shuffle_bytes


def test_entry_ids_are_preserved_when_duplicates_exceed_rows_per_task(
    store, inputs, strategy
):
    model = OperationalModel(store)
    unique_line = line(1)
    load_lines(
        model,
        inputs(ledger_raw=[unique_line, *[DUPLICATE_LINE] * 9]).read("ledger_raw"),
        NOW,
    )
    ids = values(model.ledger.read(), "entry_id")
    with mock.patch.object(load, "_ROWS_PER_TASK", 4):
        assert load_lines(
            model,
            inputs(ledger_raw=[unique_line, *[DUPLICATE_LINE] * 6]).read("ledger_raw"),
            NOW,
        ) == LoadResult(0, 0, 3)
    assert (
        sorted(
            values(model.ledger.read(), "entry_id")
            + values(model.withdrawn.read(), "entry_id")
        )
        == ids
    )


def test_mandate_keeps_start_year_from_earliest_file(spark, inputs):
    term_starts = [
        (1, "2023-03", "2023"),
        (1, "2023-04", "2022"),
        (1, "2023-05", "?"),
        (1, "2024-03", "2019"),
    ]
    term_starts += [(2, "2023-03", None), (2, "2024-03", "2023")]
    lines = [
        line(spender_id, period=period, term_start_year=year, party=" ")
        for spender_id, period, year in term_starts
    ]
    mandates_df = queries.mandate_lookup(spark, inputs(ledger_raw=lines).folder).drop(
        "mandate_id"
    )
    assert values(mandates_df) == [
        (1, "SEM PARTIDO", "AA", 57, 2022),
        (2, "SEM PARTIDO", "AA", 57, None),
    ]


def test_lake_preserves_batch_number_exceeding_int32(store, inputs):
    model = OperationalModel(store)
    load_lines(
        model,
        inputs(ledger_raw=[line(batch_number="3000000000")]).read("ledger_raw"),
        NOW,
    )
    reload_lake(model, store, [2023])
    assert values(lake_table(store).read(), "batch_number") == [3_000_000_000]


def test_invalid_lines_are_quarantined_unmodified_until_file_is_corrected(
    store, inputs
):
    def load_and_get_quarantined(*lines):
        load_lines(
            OperationalModel(store), inputs(ledger_raw=lines).read("ledger_raw"), NOW
        )
        return values(OperationalModel(store).set_aside.read(), "file_year", "term")

    invalid_lines = [
        line(net="n/a", term=" ", period=period) for period in ("2023-03", "2024-03")
    ]
    assert load_and_get_quarantined(*invalid_lines) == [(2023, " "), (2024, " ")]
    assert load_and_get_quarantined(line(period="2024-03")) == [(2023, " ")]


def test_upsert_preserves_created_at_and_is_idempotent(spark, store, inputs):
    folder = inputs(
        ledger_raw=LINES[:3], spenders=[make_spender(1), make_spender(9)]
    ).folder
    first_run, second_run = (
        values(queries.spender_upsert(spark, folder, store.root)) for _ in range(2)
    )
    assert first_run == second_run
    assert [(row[0], row[-1]) for row in first_run] == [
        (1, "updated"),
        (2, "inserted"),
        (9, "unchanged"),
    ]
    creation_times = values(
        OperationalModel(store).spenders.read(), "spender_id", "created_at"
    )
    assert creation_times == [(1, LOADED_AT), (2, NOW), (9, LOADED_AT)]


def test_payee_insert_assigns_new_ids_and_preserves_existing_ids(spark, store, awkward):
    existing_payees = [
        (row["payee_id"], row["vendor_doc"], row["vendor_name"])
        for row in read_table(awkward, "payees")
    ]
    incoming_keys = {
        (
            row["clean_vendor_doc"],
            row["clean_vendor_name"] or "FORNECEDOR NÃO INFORMADO",
        )
        for row in run_named_sql(awkward, "read_lines")
    }
    new_keys = incoming_keys - {row[1:] for row in existing_payees}
    first_run, second_run = (
        values(queries.payee_insert_new(spark, awkward, store.root)) for _ in range(2)
    )
    assert first_run == second_run
    expected = [(*row, False) for row in existing_payees] + [
        (None, *key, True) for key in new_keys
    ]
    assert_same_rows([row[1:] for row in first_run], expected)
    assert max(Counter(row[0] for row in first_run).values()) == 1


def test_reload_drops_stale_years_but_preserves_lake_if_extraction_fails(store, inputs):
    entries = [
        make_entry(1, year=2023),
        make_entry(2, payee_id=None),
        make_entry(3, spender_id=8),
        make_entry(4, year=2019),
    ]
    source = inputs(
        expense_entries=entries,
        spenders=[make_spender()],
        payees=[make_payee()],
        category_rules=CATEGORY_RULES,
    )
    assert reload_lake(source, store, [2023, 2024]) == {2023: 1, 2024: 1}
    failing_df = source.read("expense_entries").filter(
        F.raise_error("source is down").isNull()
    )
    failing_source = mock.Mock(
        read=lambda name: failing_df if name == "expense_entries" else source.read(name)
    )
    with pytest.raises(SparkRuntimeException):
        reload_lake(failing_source, store, [2024])
    assert lake_table(store).read().count() == 2
    assert reload_lake(source, store, [2024]) == {2024: 1}
    assert values(
        lake_table(store).read(), "entry_id", "vendor_name", "refund_amount"
    ) == [(2, "", 0)]


def test_rollup_ranking_matches_ledger_ranking(spark, awkward):
    rollup_ranking_df = reports.mean_deviation_top(
        queries.monthly_rollup(spark, awkward), term=57, k=15
    )
    assert values(rollup_ranking_df) == values(
        queries.mean_deviation_top(spark, awkward)
    )
