"""Test that rows and counts are unchanged when every write task fails once, just before completion."""

from unittest import mock

import pytest
from pyspark import TaskContext

from tallyhawk.operational.load import LoadResult, OperationalModel, load_lines
from tallyhawk.queries import discover_queries
from tallyhawk.sources.workspace import checkpoint_with_count
from tests.helpers import assert_same_rows, run_named_sql, values
from tests.rows import NOW, line


@pytest.fixture(autouse=True)
def dying_tasks(spark):
    """Inject task failures via DataFrame.observe, which table writes and checkpoints with metrics both call."""
    df_class = type(spark.range(0))
    original_observe = df_class.observe

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")

    def observe_with_failure(df, *metrics):
        return original_observe(df.mapInArrow(fail_first_attempt, df.schema), *metrics)

    with mock.patch.object(df_class, "observe", observe_with_failure):
        yield


def test_observed_row_counts_exclude_failed_attempts(spark, store):
    df = spark.range(0, 100_000, numPartitions=2)
    assert checkpoint_with_count(df)[1] == 100_000
    log = store.log("numbers", "id bigint")
    assert log.append(df) == log.read().count() == 100_000


def test_generated_ids_are_unique_after_retries(store, inputs):
    model = OperationalModel(store)
    lines = inputs(ledger_raw=[line(i, vendor_name=str(i)) for i in range(50)]).read(
        "ledger_raw"
    )
    assert load_lines(model, lines, NOW) == LoadResult(rows_added=50, rows_set_aside=0)
    for column in ("entry_id", "payee_id"):
        assert len(set(values(model.resolved_ledger(), column))) == 50


@pytest.mark.parametrize("name", ["change_merge", "spender_deviation"])
def test_results_match_reference_sql_after_retries(spark, awkward, name):
    expected = [row.values() for row in run_named_sql(awkward, name)]
    assert_same_rows(discover_queries()[name](spark, awkward).collect(), expected)
