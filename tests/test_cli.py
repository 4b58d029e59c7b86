import re

import pytest

from tallyhawk import cli
from tallyhawk.commands import EXIT_BLOCKED
from tallyhawk.operational.lake import lake_table
from tests.helpers import build_source_csv, values, write_table
from tests.rows import (
    NOW,
    CATEGORY_RULES,
    make_change,
    make_decision,
    make_entry,
    line,
    make_payee,
    make_valid_tables,
    make_spender,
)


@pytest.fixture
def call(spark, store, capsys, monkeypatch):
    """Return a helper that runs a command against the test store, checks its exit status and returns its output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, status=0):
        assert cli.main([*map(str, args), "--out", store.root]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_list_prints_query_names_and_descriptions(capsys):
    assert cli.main(["list"]) == 0
    assert (
        "spender_metrics               Every ranked member" in capsys.readouterr().out
    )


def test_run_writes_full_result_regardless_of_display_limit(
    spark, store, awkward, call
):
    assert "only showing top 1 row" in call(
        "run", "top_parties", "--data", awkward, "--rows", 1
    )
    assert spark.read.parquet(f"{store.root}/results/top_parties").count() == 3


def test_end_to_end_from_source_csv_to_audit_queue(inputs, tmp_path, call):
    tables = make_valid_tables()
    data_dir = inputs(
        **tables,
        audit_decisions=[
            make_decision(1, 6, data_as_of=NOW),
            make_decision(2, 6, "maybe"),
        ],
    ).folder
    (tmp_path / "Ano-2023.csv").write_bytes(build_source_csv(tables["ledger_raw"]))
    (tmp_path / "Ano-2024.csv").write_bytes(
        build_source_csv([line(net="n/a", registry_id="5000")])
    )
    assert "there is no table" in call("publish", "--data", data_dir, status=1)
    assert "rows_new=6" in call(
        "refresh", "--data", data_dir, "--year", 2023, "--csv", tmp_path
    )
    call(
        "refresh",
        "--data",
        data_dir,
        "--year",
        2024,
        "--csv",
        tmp_path,
        status=EXIT_BLOCKED,
    )
    assert "failed=1" in call("load-history", "--data", data_dir, status=EXIT_BLOCKED)
    assert "rows_received=6, rows_new=0" in call(
        "publish", "--data", data_dir, "--dry-run"
    )
    assert "Ana (RED-AA)" in call(
        "sql", "SELECT label FROM spender_metrics", "--data", data_dir
    )
    category_sql = "SELECT category_name FROM category_excess JOIN category_dimension USING (category_code)"
    assert "Fuel" in call("sql", category_sql, "--data", data_dir)
    assert "daily_refresh:2023" in call("runs")
    assert "vendor_pareto" in call("export", "--data", data_dir)
    assert "bad_verdict" in call("decide", "--data", data_dir, "--user", "desk")
    assert call("queue").count("pendente") == 5
    assert "em_analise" in call("take", "--user", "desk")
    assert "1 rows loaded" in call("load-bronze", "--years", 2024, "--csv", tmp_path)
    assert re.search(
        r"rejects\| +error\| +failed",
        call("build", "--data", data_dir, "--stored", status=EXIT_BLOCKED),
    )


def test_operational_pipeline_reads_source_csv(inputs, store, tmp_path, call):
    (tmp_path / "Ano-2023.csv").write_bytes(build_source_csv([line(net="12.34")]))
    assert "12.34" in call(
        "operational", "--data", inputs().folder, "--years", 2023, "--csv", tmp_path
    )


def test_lake_reload_incremental_sync_and_release(inputs, store, tmp_path, call):
    def write_ledger(*entries):
        return inputs(
            expense_entries=entries,
            spenders=[make_spender()],
            payees=[make_payee()],
            category_rules=CATEGORY_RULES,
        ).folder

    assert "{2024: 1}" in call("reload-lake", "--data", write_ledger(make_entry(1)))
    updated_dir = write_ledger(make_entry(1, "11"), make_entry(2, "22"))
    assert "cursor: 2" in call("poll", "--data", updated_dir)
    call(
        "refetch",
        "--data",
        updated_dir,
        "--keys",
        f"{updated_dir}/expense_entries.parquet",
    )
    write_table(
        tmp_path / "feed" / "1.parquet", "entry_changes", [make_change(1, 3, "33")]
    )
    call("sync", "lake", "--data", updated_dir, "--feed", tmp_path / "feed")
    assert values(lake_table(store).read(), "entry_id", "net_amount") == [
        (1, 11),
        (2, 22),
        (3, 33),
    ]
    assert "masked_vendors" in call("release", "public", "--data", updated_dir)
