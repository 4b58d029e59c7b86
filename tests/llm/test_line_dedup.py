from collections import Counter
from pathlib import Path
from random import Random
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tallyhawk.llm.line_dedup import (
    LineIndex,
    drop_common_lines,
    hash_lines,
    open_line_index,
)
from tallyhawk.llm.queries import common_line_removal
from tallyhawk.statements import render_statement
from tests.helpers import assert_same_rows, get_final_plan, run_sql, values
from tests.llm.texts import EDGE_CASE_TEXTS, ascii_lower, documents
from tests.rows import NOW

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_dropped"]


def deduplicate_lines_brute_force(ids: list, texts: list, min_docs: int) -> list[tuple]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_counts = Counter(
        key
        for _, text in set(zip(ids, texts))
        for key in set(map(normalize, (text or "").split("\n")))
    )
    results = []
    for doc_id, text in zip(ids, texts):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not normalize(line) or doc_counts[normalize(line)] < min_docs
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return results


def test_sample_matches_reference_sql(spark, samples):
    actual_df = common_line_removal(spark, str(samples / "sf0.01"))
    columns, expected = run_sql(
        samples / "sf0.01", render_statement("common_line_removal", NOW)
    )
    assert actual_df.dtypes == columns and any(row[2] for row in expected)
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("batches", [1, 4])
def test_edge_cases_match_brute_force_for_any_batch_count(spark, batches):
    rng = Random(5)
    line_pool = [
        "Menu",
        " menu\r",
        "\x0bMENU\t",
        "Été",
        "été",
        "éTé",
        "\u00a0menu",
        "\u212a",
        "k",
        "",
        " ",
    ]
    line_pool += map(str, range(60))
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(9))) for _ in range(50)]
    texts += [
        *EDGE_CASE_TEXTS,
        "menu\nown\n" * 20_000,
        "twice\nmenu",
        "twice\nmenu",
        "twice\nmenu",
        "twice\nother\nmenu",
    ]
    ids = [*range(len(texts) - 4), None, None, None, None]
    docs_df = documents(spark, texts, ids)
    deduplicated_df = drop_common_lines(docs_df, min_docs=3, batches=batches)
    assert_same_rows(
        deduplicated_df.select(RESULT_COLUMNS).collect(),
        deduplicate_lines_brute_force(ids, texts, 3),
    )
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df.select("document", "dropped").distinct()) == [
        ("extra",) * 2
    ]


def test_empty_input_returns_no_rows_and_cleans_up_tables(spark):
    assert drop_common_lines(documents(spark, [])).isEmpty()
    assert not spark.catalog.listTables(pattern="lines_*")


def test_index_persists_sorted_compacted_runs_idempotently(spark, tmp_path):
    index_dir = str(tmp_path)
    crawls = [
        documents(spark, [f"everywhere\nown {i}\nparity {i % 2}"], [i])
        for i in range(5)
    ]

    def add_batch(batch_id: int) -> list[tuple]:
        with open_line_index(
            spark, index_dir, min_docs=3, fanout=2, buckets=2
        ) as index:
            index.add(hash_lines(crawls[batch_id]), batch_id)
            return [run[:3] for run in index.runs()]

    assert add_batch(0) == add_batch(0) == [(0, 0, 0)]
    with mock.patch.object(LineIndex, "_compact", side_effect=OSError), pytest.raises(
        OSError
    ):
        add_batch(1)
    assert add_batch(1) == [(0, 1, 1)]
    assert add_batch(2) == [(0, 1, 1), (2, 2, 0)]
    assert add_batch(3) == [(0, 3, 2)]
    assert add_batch(4) == add_batch(2) == [(0, 3, 2), (4, 4, 0)]

    for file in Path(index_dir).rglob("*.parquet"):
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(hashes)
    assert (
        spark.read.parquet(f"{index_dir}/run_4_4_0_2").count() == 2
    ), "the settled line is not stored again"
    with open_line_index(spark, index_dir, min_docs=3) as index:
        combined_df = crawls[0].union(crawls[1])
        assert values(index.strip(combined_df, hash_lines(combined_df)), "text") == [
            "own 0",
            "own 1\nparity 1",
        ]


def test_add_uses_bucketed_anti_join_without_python_udfs(spark, tmp_path):
    with open_line_index(spark, str(tmp_path), min_docs=1, buckets=2) as index:
        index.add(hash_lines(documents(spark, ["a\nb"])), 0)
        with mock.patch.object(LineIndex, "_write") as mock_write:
            index.add(hash_lines(documents(spark, ["b\nc"])), 1)
        plan = get_final_plan(mock_write.call_args.args[0])
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert "Python" not in plan and "InArrow" not in plan
