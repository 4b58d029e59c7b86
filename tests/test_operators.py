"""Test the generic operators against brute-force results, using both small- and large-data execution plans."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import accumulate, pairwise
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from tallyhawk.operators import keyed
from tallyhawk.operators.fingerprint import fingerprint
from tallyhawk.operators.graph import connected_components
from tallyhawk.operators.medians import with_median
from tallyhawk.operators.ordering import (
    top_rows,
    top_rows_per_group,
    with_row_numbers,
    with_rank,
)
from tallyhawk.operators.temporal import collapse_versions, point_in_time_join
from tallyhawk.sources.frames import create_small_df
from tests.helpers import assert_same_rows, find_connected_components, values


def test_median_and_mad_are_exact(spark, strategy):
    rng = Random(1)
    samplers = [
        lambda: rng.randint(-5, 5),
        lambda: rng.randint(-(10**14), 10**14),
        lambda: 10**9 + rng.randint(0, 50),
        lambda: rng.choice([-(10**6), 10**6]),
    ]
    rows = [
        (group, samplers[group % 4](), rng.choice([0, 1, 1, 7]) if index else 1)
        for group in range(80)
        for index in range(1 + group // 2)
    ]
    samples = defaultdict(list)
    for group, value, weight in rows:
        samples[group] += [value] * weight

    def compute_stats(sample):
        return (
            len(sample),
            float(median(sample)),
            float(median(abs(x - math.floor(median(sample))) for x in sample)),
        )

    result_df = with_median(
        create_small_df(spark, rows, "g int, v bigint, w int"),
        ["g"],
        "v",
        "w",
        with_mad=True,
    )
    actual = values(result_df, "g", "v", "w", "size", "median", "mad")
    assert actual == sorted((*row, *compute_stats(samples[row[0]])) for row in rows)


def test_row_numbers_and_running_sums_continue_across_partitions(spark, strategy):
    rng = Random(2)
    rows = [
        (rng.choice([1, 1, 1, 2, 3, None]), rng.randint(-3, 3), key)
        for key in range(400)
    ]
    expected = []
    for group in (1, 2, 3, None):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[1], row[2])
        )
        running_sums = accumulate(row[1] for row in group_rows)
        expected += [
            (*row, row_number, total)
            for row_number, (row, total) in enumerate(
                zip(group_rows, running_sums, strict=True), 1
            )
        ]
    df = create_small_df(spark, rows, "g int, v bigint, k int")
    assert_same_rows(
        with_row_numbers(
            df, [F.desc("v"), "k"], "place", ["g"], {"so_far": "v"}
        ).collect(),
        expected,
    )


def test_ties_across_partitions_get_same_rank(spark, strategy):
    rng = Random(3)
    rows = [(key, rng.choice([0, 0, 0, 0, rng.randint(-9, 9)])) for key in range(300)]
    ranked_df = with_rank(
        create_small_df(spark, rows, "k int, v int"), "v", "rank", key="k"
    )
    assert values(ranked_df) == [
        (key, value, 1 + sum(other > value for _, other in rows)) for key, value in rows
    ]


def test_rank_and_row_numbers_handle_empty_input(spark):
    empty_df = create_small_df(spark, [], "k int, v int")
    assert with_rank(empty_df, "v", "rank", "k").isEmpty()
    assert with_row_numbers(empty_df, ["v"], "place").isEmpty()


def test_top_rows(spark):
    numbers_df = spark.range(10).withColumn("parity", F.expr("id % 2"))
    assert values(top_rows(numbers_df, [F.desc("id")], 2, "place"), "place", "id") == [
        (1, 9),
        (2, 8),
    ]
    assert values(
        top_rows_per_group(numbers_df, ["parity"], ["id"], 2, "place"), "id"
    ) == [0, 1, 2, 3]


def test_latest_per_key_returns_entire_row(spark):
    df = create_small_df(
        spark, [(1, 1, "old"), (2, 1, None), (1, 2, "only")], "seq int, k int, v string"
    )
    assert values(keyed.latest_per_key(df, ["k"], ["seq"])) == [
        (1, 2, "only"),
        (2, 1, None),
    ]


def test_upsert_applies_batches_in_order(spark):
    schema = "k int, name string, code string, born int"
    target_df = create_small_df(spark, [(1, "a", "x", None), (2, "b", "y", 0)], schema)
    batches = [
        (1, "c", "z", 1, 1),
        (1, "d", None, 2, 2),
        (3, "e", None, 2, 2),
        (3, "f", None, 1, 1),
    ]
    merged_df = keyed.upsert(
        target_df,
        create_small_df(spark, batches, f"{schema}, batch int"),
        "k",
        "batch",
        ["code"],
        ["born"],
    )
    assert values(merged_df) == [
        (1, "d", "z", None),
        (2, "b", "y", 0),
        (3, "e", None, 1),
    ]


def test_repeat_rows_produces_exact_counts(spark):
    repeat_counts = {
        "none": 0,
        "negative": -1,
        "one": 1,
        "parcel": 100_000,
        "many": 250_001,
    }
    repeated_df = keyed.repeat_rows(
        create_small_df(spark, repeat_counts.items(), "k string, n bigint"), "n"
    )
    assert dict(repeated_df.groupBy("k").count().collect()) == +Counter(repeat_counts)


def test_point_in_time_join_respects_collapsed_version_boundaries(spark, strategy):
    timestamps = [
        datetime(2023, 1, 1),
        datetime(2023, 2, 1),
        datetime(2024, 5, 1, 10, 15),
        datetime(2030, 1, 1),
    ]
    events_df = create_small_df(
        spark,
        zip([1] * 4, [None, None, "Y", None], timestamps),
        "k int, party string, t timestamp_ntz",
    )
    versions_df = collapse_versions(events_df, "k", ["party"], "t")
    assert values(versions_df, "version_no", "party", "is_current") == [
        (1, None, False),
        (2, "Y", False),
        (3, None, True),
    ]
    expected = [
        (1, date(1900, 1, 1), 1),
        (1, date(2024, 5, 1), 1),
        (1, date(2024, 5, 2), 2),
        (1, date(2029, 12, 31), 2),
        (1, date(2030, 1, 1), 3),
        (2, date(2024, 1, 1), None),
        (None, date(2024, 1, 1), None),
    ]
    days_df = create_small_df(spark, [row[:2] for row in expected], "k int, day date")
    joined_df = point_in_time_join(days_df, versions_df, "k", "day", range(2022, 2027))
    assert values(joined_df, "k", "day", "version_no") == expected


@pytest.mark.parametrize("is_empty", [False, True])
def test_connected_components(spark, is_empty):
    rng = Random(4)
    chain_edges = list(pairwise(range(200)))
    star_edges = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    edges = [(5000, 5000)] + (
        [] if is_empty else chain_edges + star_edges + random_edges
    )
    nodes_by_component = defaultdict(set)
    for row in connected_components(
        create_small_df(spark, edges, "node int, neighbour int")
    ).collect():
        nodes_by_component[row.component].add(row.node)
    assert set(map(frozenset, nodes_by_component.values())) == {
        group for group in find_connected_components(edges) if len(group) > 1
    }


def test_fingerprint_detects_swapped_values_and_duplicates_but_ignores_row_order(spark):
    def compute_fingerprint(*rows):
        return (
            fingerprint(
                create_small_df(spark, rows, "k int, v string").repartition(2),
                ["k"],
                ["v"],
            )
            .first()
            .fingerprint
        )

    assert compute_fingerprint((1, "a"), (2, "b")) == compute_fingerprint(
        (2, "b"), (1, "a")
    )
    datasets = [
        [(1, "a"), (2, "b")],
        [(1, "b"), (2, "a")],
        [(1, "a")] * 2,
        [(2, "b")] * 2,
        [(1, "")],
        [(1, None)],
        [],
    ]
    assert len({compute_fingerprint(*rows) for rows in datasets}) == len(datasets)
