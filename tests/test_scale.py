"""Test the physical plan properties that jobs need to scale to large, skewed data."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tallyhawk.ingest.bronze import profile_years
from tallyhawk.operators.lookups import prepare_lookup
from tallyhawk.operators.ordering import top_rows_per_group, with_row_numbers, with_rank
from tallyhawk.operators.temporal import point_in_time_join
from tallyhawk.quality.reconciliation import fact_reconciliation
from tallyhawk.quality.rules import find_duplicate_keys, find_duplicate_long_keys
from tallyhawk.queries import discover_queries
from tallyhawk.sources.catalog import FileCatalog
from tests.helpers import (
    get_data_file_mtimes,
    capture_executed_plans,
    get_final_plan,
    large_data_strategies,
    measure_shuffle_bytes,
    sql_conf,
    values,
)
from tests.rows import make_valid_tables

# Lower the AQE thresholds so that a partition of a few megabytes counts as skewed.
SKEW_SENSITIVE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(0, 150_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS k"
    )


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    def get_join_strategy(text_length):
        lookup = spark.range(100).selectExpr(
            "id AS k", f"repeat('x', {text_length}) AS name"
        )
        return re.search(
            "BroadcastHashJoin|SortMergeJoin",
            get_final_plan(skewed.join(prepare_lookup(lookup), "k").limit(1)),
        )[0]

    with sql_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}):
        assert (get_join_strategy(10), get_join_strategy(1000)) == (
            "BroadcastHashJoin",
            "SortMergeJoin",
        )


def test_join_to_aggregate_on_same_key_splits_skewed_partition(spark, skewed):
    with sql_conf(spark, SKEW_SENSITIVE_CONF):
        assert "skew=true" in get_final_plan(
            skewed.join(prepare_lookup(skewed.groupBy("k").count()), "k")
        )


def test_point_in_time_join_splits_skewed_partition(spark, skewed):
    validity_columns = (
        "TIMESTAMP_NTZ '1900-01-01' AS valid_from",
        "TIMESTAMP_NTZ '9999-12-31' AS valid_to",
    )
    versions = spark.range(1000).selectExpr("id AS k", *validity_columns)
    entries = skewed.selectExpr("*", "DATE '2024-01-01' AS day")
    with sql_conf(spark, SKEW_SENSITIVE_CONF):
        assert "skew=true" in get_final_plan(
            point_in_time_join(entries, versions, "k", "day", range(2022, 2027))
        )


@pytest.mark.parametrize(
    ("members", "join"), [(1000, "BroadcastHashJoin"), (20_000, "SortMergeJoin")]
)
def test_entries_are_shuffled_only_when_versions_far_exceed_broadcast_threshold(
    spark, skewed, members, join
):
    validity_columns = (
        "TIMESTAMP_NTZ '1900-01-01' AS valid_from",
        "TIMESTAMP_NTZ '9999-12-31' AS valid_to",
    )
    versions = spark.range(members).selectExpr("id AS k", *validity_columns)
    entries = skewed.filter("id < 5000").selectExpr("*", "DATE '2024-01-01' AS day")
    with sql_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "20KB"}):
        assert join in get_final_plan(
            point_in_time_join(entries, versions, "k", "day", range(2022, 2027))
        )


def test_long_keys_are_compared_exactly(spark, strategy):
    keys = spark.createDataFrame(
        [("x", None), (None, "x"), *[("y", "z")] * 3, *[(None, None)] * 2], ["a", "b"]
    )
    assert values(find_duplicate_long_keys(keys, ["a", "b"])) == [
        ("y", "z", 3),
        (None, None, 2),
    ]


def test_unique_long_keys_are_not_shuffled(spark, skewed):
    keys = skewed.selectExpr("md5(string(id)) AS key")
    baseline_bytes = measure_shuffle_bytes(
        spark, find_duplicate_keys(keys, ["key"]).collect
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: find_duplicate_long_keys(keys, ["key"]).collect()
        )
        < baseline_bytes / 2
    )


def test_fact_reconciliation_does_not_shuffle_entry_hashes(spark, skewed):
    fact = skewed.selectExpr(
        "if(id < 2, NULL, md5(string(greatest(id, 4)))) AS entry_hash",
        "1.00 AS net_amount",
    )
    totals = spark.sql("SELECT 150000 AS raw_rows, 150000.00 AS raw_net")
    report = {}
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: report.update(
            values(fact_reconciliation(totals, fact), "check_name", "actual")
        ),
    )
    assert report == {
        "row_count": 150_000,
        "distinct_keys": 149_996,
        "net_total": 150_000,
    }
    assert (
        shuffle_bytes
        < measure_shuffle_bytes(
            spark, find_duplicate_keys(fact, ["entry_hash"]).collect
        )
        / 2
    )


def test_tables_use_zstd_unless_session_sets_codec(spark, store):
    codec_key = "spark.sql.parquet.compression.codec"
    with sql_conf(spark, {codec_key: "snappy"}):
        store.save("snappy", spark.range(9))
        spark.conf.unset(codec_key)
        store.save("zstd", spark.range(9))
    table_codecs = {
        (file.parent.name, file.suffixes[-2])
        for file in get_data_file_mtimes(store.root)
    }
    assert table_codecs == {("snappy", ".snappy"), ("zstd", ".zstd")}


@pytest.mark.parametrize(
    "name",
    ["mandate_lookup", "operational_load", "operational_audit_run", "bronze_backfill"],
)
def test_ledger_lines_are_written_without_sorting(spark, inputs, strategy, name):
    folder = inputs(**make_valid_tables()).folder
    plans = capture_executed_plans(
        spark, lambda: discover_queries()[name](spark, folder)
    )
    write_plans = [
        plan for plan in plans if "WriteFiles" in plan and "invoice_number" in plan
    ]
    assert write_plans and not any(
        re.search(r"\(\d+\) Sort\b", plan) for plan in write_plans
    )


@pytest.mark.parametrize("unused", [(), ("min_hash", "max_hash")])
def test_bronze_profiling_scales_shuffle_partitions_with_table_size(spark, unused):
    def count_shuffle_partitions(n_lines):
        constant_columns = (
            "2023 AS file_year",
            "'1' AS net_amount",
            "TIMESTAMP_NTZ '2026-01-01' AS loaded_at",
        )
        bronze = spark.range(n_lines).selectExpr(
            "md5(string(id)) AS entry_hash", *constant_columns
        )
        scan_stage_plan = get_final_plan(
            profile_years(bronze).drop(*unused)
        ).rpartition("Exchange ")[2]
        assert not re.search("Aggregate|Sort", scan_stage_plan)
        return int(
            re.match(r"hashpartitioning\(.*entry_hash#\d+, (\d+)\)", scan_stage_plan)[1]
        )

    assert count_shuffle_partitions(800_000) == 2 * count_shuffle_partitions(400_000)


def test_ranking_large_group_or_tie_partitions_window_by_slice(spark, skewed):
    hot_key_df = skewed.filter("k = 0")
    with large_data_strategies(spark):
        for ranked_df in (
            with_row_numbers(hot_key_df, ["id"], "place", by=["k"]),
            with_rank(hot_key_df, "k", "rank", key="id"),
        ):
            assert re.search(
                r"Window \[(count|rank)\(.*windowspecdefinition\(_slice",
                get_final_plan(ranked_df),
            )


def test_top_rows_per_group_are_limited_before_shuffle(skewed):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(top_rows_per_group(skewed, ["k"], [F.desc("id")], 3, "n")),
    )


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("top_parties", {"party", "net_amount"}, "Not(EqualTo(party,))"),
        ("weekend_share", {"issued_at", "net_amount"}, "IsNotNull(issued_at)"),
        (
            "approx_vendor_counts",
            {
                "spender_id",
                "category_code",
                "net_amount",
                "period_month",
                "period_year",
                "vendor_doc",
                "vendor_name",
            },
            "IsNotNull(net_amount)",
        ),
    ],
)
def test_scans_prune_columns_and_push_down_filters(
    spark, awkward, name, columns, pushed
):
    with sql_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(discover_queries()[name](spark, awkward))
    assert (
        set(re.findall(r"(\w+):", re.search("ReadSchema: struct<(.*)>", plan)[1]))
        == columns
    )
    assert pushed in plan


@pytest.mark.parametrize(
    "name",
    [
        "spender_metrics",
        "star_schema_build",
        "metric_export",
        "operational_load",
        "metric_consistency_check",
        "warehouse_full_build",
    ],
)
def test_job_scans_raw_ledger_at_most_twice(spark, inputs, monkeypatch, name):
    monkeypatch.setenv("TALLYHAWK_EXPECTED_YEARS", "2023,2024")
    tables = make_valid_tables()
    rows_read = spark.sparkContext.accumulator(0)
    original_read = FileCatalog.read

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def read_with_counter(catalog, table):
        df = original_read(catalog, table)
        return df.mapInArrow(count_rows, df.schema) if table == "ledger_raw" else df

    with mock.patch.object(FileCatalog, "read", read_with_counter):
        assert discover_queries()[name](spark, inputs(**tables).folder).collect()
    assert 1 <= rows_read.value / len(tables["ledger_raw"]) <= 2
