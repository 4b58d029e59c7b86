"""End-to-end pipeline tests: valid data is published, invalid data is blocked, and reruns are idempotent."""

from dataclasses import replace
from datetime import date
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallyhawk.alerts.publication import alert_log, publication_log
from tallyhawk.errors import EmptyInputError, IncompleteWrite, SchemaMismatchError
from tallyhawk.plans import queries
from tallyhawk.plans.full_build import (
    BUILT,
    FAILED,
    PASSED,
    SKIPPED,
    WARNED,
    Suite,
    build_warehouse,
)
from tallyhawk.plans.rebuild import rebuild_marts
from tallyhawk.plans.refresh import refresh_year
from tallyhawk.plans.suite import LAYERS
from tallyhawk.quality.gate import Check
from tallyhawk.sources.workspace import as_parquet
from tallyhawk.warehouse.models import MARTS, METRIC_VIEWS, Warehouse
from tests.helpers import assert_same_rows, get_data_file_mtimes, run_named_sql, values
from tests.rows import LOADED_AT, event, line, response, make_valid_tables


def get_mart_file_mtimes(store) -> dict:
    return {name: get_data_file_mtimes(f"{store.root}/{name}") for name in MARTS}


def make_tables_with_extra_lines(*extra_lines: dict) -> dict:
    tables = make_valid_tables()
    return tables | {"ledger_raw": [*tables["ledger_raw"], *extra_lines]}


def test_errors_block_mart_publication_but_warnings_do_not(
    spark, store, inputs, settings
):
    def make_warehouse(*extra_lines, **overrides):
        warehouse = Warehouse(
            inputs(**make_tables_with_extra_lines(*extra_lines)),
            store,
            settings,
            **overrides,
        )
        warehouse.save("fact")
        return warehouse

    audit_store = store.folder("audit")
    drift_result = rebuild_marts(make_warehouse(line(party="BLUE")), audit_store)
    assert drift_result.published
    assert [
        outcome.check_name for outcome in drift_result.outcomes if not outcome.passed
    ] == ["party_drift"]
    published_mtimes = get_mart_file_mtimes(store)
    assert all(published_mtimes.values())

    assert rebuild_marts(
        make_warehouse(line(net="-999.99")), audit_store
    ).blocked_by == ["forbidden_negative"]
    assert values(
        spark.read.parquet(f"{audit_store.root}/forbidden_negative"),
        "string(net_amount)",
    ) == ["-999.99"]
    wrong_type_df = spark.read.parquet(f"{store.root}/party_deviation").withColumn(
        "party_rank", F.lit("first")
    )
    with pytest.raises(SchemaMismatchError, match="party_rank is string"):
        rebuild_marts(
            make_warehouse(party_deviation=wrong_type_df), audit_store, checks=[]
        )
    assert get_mart_file_mtimes(store) == published_mtimes


def test_daily_refresh_publishes_each_valid_load_once(spark, store, inputs, settings):
    tables = make_tables_with_extra_lines(line(net="-1", period="2025-01"))
    catalog = inputs(**tables)
    alerts = queries.daily_refresh(spark, catalog.folder, store.root)
    expected = []
    for year in (2023, 2024):
        cumulative_catalog = inputs(
            **tables
            | {
                "ledger_raw": [
                    row for row in tables["ledger_raw"] if row["file_year"] <= year
                ]
            }
        )
        expected += [
            row | {"file_year": year}
            for row in run_named_sql(cumulative_catalog.folder, "alert_publication")
        ]
    assert len(expected) == 12
    assert_same_rows(
        alerts.collect(), [[row[name] for name in alerts.columns] for row in expected]
    )

    mtimes_before = get_data_file_mtimes(store.root)
    with pytest.raises(EmptyInputError):
        refresh_year(catalog, store, settings, 2026)
    assert get_data_file_mtimes(store.root) == mtimes_before

    corrected_catalog = inputs(
        **make_tables_with_extra_lines(
            line(
                900,
                period="2024-12",
                registry_id=None,
                file_year=2025,
                loaded_at=LOADED_AT,
            )
        )
    )
    rerun = refresh_year(corrected_catalog, store, settings, 2025)
    assert (
        rerun.publication.rows_received,
        rerun.publication.rows_new,
        rerun.snapshot_matches,
    ) == (6, 0, True)
    assert (alert_log(store).read().count(), publication_log(store).read().count()) == (
        12,
        3,
    )


def test_refresh_does_not_write_temporary_copy_of_full_ledger(store, inputs, settings):
    checks = [
        Check(
            "has_invoice",
            lambda models: models.entries.filter("invoice_number IS NOT NULL"),
        )
    ]
    with mock.patch(
        "tallyhawk.warehouse.models.as_parquet", wraps=as_parquet
    ) as as_parquet_spy:
        result = refresh_year(
            inputs(**make_valid_tables()), store, settings, 2023, checks=checks
        )
    assert result.rebuild.outcomes[0].violations == result.warehouse.fact.count() == 72
    assert not any(
        "entry_hash" in call.args[0].columns for call in as_parquet_spy.call_args_list
    )


def test_models_depend_only_on_upstream_layers():
    upstream_models = set()
    for layer in LAYERS:
        assert all(upstream_models.issuperset(model.reads) for model in layer.models)
        upstream_models.update(model.name for model in layer.models)
    assert upstream_models.issuperset([*MARTS, *METRIC_VIEWS])
    check_names = [
        check.name
        for layer in LAYERS
        for model in layer.models
        for check in model.checks
    ]
    assert len(check_names) == len(set(check_names))


def test_build_is_published_only_when_full_suite_passes(store, inputs, settings):
    tables = make_valid_tables()
    suite = Suite(only_warn=["year_coverage"])
    steps = build_warehouse(Warehouse(inputs(**tables), store, settings), suite).steps
    issues = [
        (step.check_name, step.status, step.violations)
        for step in steps
        if step.status not in (BUILT, PASSED)
    ]
    assert issues == [("year_coverage", WARNED, 2)]
    published_mtimes = get_mart_file_mtimes(store)
    assert all(published_mtimes.values())

    conflicting_events = [
        event(),
        event("BLUE", at="2023-06-01"),
        event("GREEN", at="2023-06-01"),
    ]
    invalid_catalog = inputs(
        **tables
        | {
            "history_responses": [
                *tables["history_responses"],
                response(1, conflicting_events),
            ]
        }
    )
    build = build_warehouse(Warehouse(invalid_catalog, store, settings), suite)
    assert build.blocked_by == ["version_window"]
    assert {step.model for step in build.steps if step.status == SKIPPED} == {
        "fact",
        *MARTS,
        *METRIC_VIEWS,
    }
    stale_build = build_warehouse(
        Warehouse(inputs(**tables), store, replace(settings, sla_hours=1)), suite
    )
    assert (
        stale_build.blocked_by == ["sla"]
        and get_mart_file_mtimes(store) == published_mtimes
    )

    assert Warehouse.published(invalid_catalog, store, settings).alerts.count() == 6
    Warehouse(invalid_catalog, store, settings).save("monthly_deviation")
    with pytest.raises(IncompleteWrite, match="different builds"):
        Warehouse.published(invalid_catalog, store, settings)


def test_reissued_files_are_published_only_when_no_month_is_missing(
    spark, inputs, monkeypatch
):
    monkeypatch.setenv("TALLYHAWK_EXPECTED_YEARS", "2023,2024")
    tables = make_valid_tables()
    lines = tables["ledger_raw"]
    verified_change = {
        "change_date": date(2020, 1, 1),
        "party_before": "OLD",
        "party_after": "RED",
    }
    catalog = inputs(
        ledger_raw=[
            row
            for row in lines
            if (row["period_year"], row["period_month"]) != ("2023", "04")
        ],
        ledger_reissued=lines,
        history_reissued=tables["history_responses"],
        category_rules=tables["category_rules"],
        known_cases=[{"case_id": 1, "registry_id": " 01001", **verified_change}],
    )
    assert values(
        queries.reissue_refresh(spark, catalog.folder).drop("skipped_nodes")
    ) == [
        (2023, 144, LOADED_AT, None, True, 6, 0, "6,5,4,3,2,1"),
        (2024, 138, LOADED_AT, "series_gap", False, 0, 0, None),
    ]


def test_failed_check_skips_only_downstream_models(store, inputs, settings):
    two_year_settings = replace(settings, expected_years=(2023, 2024))
    steps = build_warehouse(
        Warehouse(
            inputs(**make_tables_with_extra_lines(line(net="-1"))),
            store,
            two_year_settings,
        )
    ).steps
    failures = [
        (step.model, step.check_name) for step in steps if step.status == FAILED
    ]
    assert failures == [("fact", "forbidden_negative")]
    assert {step.model for step in steps if step.status == SKIPPED} == {
        *MARTS,
        *METRIC_VIEWS,
    }
    assert not any(get_mart_file_mtimes(store).values())


def test_operational_pipeline_can_be_rerun(spark, store, awkward):
    assert (
        queries.operational_audit_run(spark, awkward, store.root, years=[2023])
        .first()
        .entry_count
    )
    rerun_summary = queries.operational_audit_run(spark, awkward, store.root).first()
    assert [rerun_summary.asDict()] == run_named_sql(awkward, "operational_audit_run")
