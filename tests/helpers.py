import csv
import hmac
import io
import math
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhawk.operators import medians
from tallyhawk.sources.frames import parse_schema
from tallyhawk.sources.schemas import INPUT_SCHEMAS, LEDGER_FIELDS
from tallyhawk.statements import render_statement
from tests.rows import NOW, PSEUDONYM_KEY

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def write_table(path: Path, table: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(parse_schema(INPUT_SCHEMAS[table]))
        ),
        path,
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    assert set(tables) <= set(INPUT_SCHEMAS)
    for table in INPUT_SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def read_table(data_dir: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def build_source_csv(
    lines: Iterable[dict], encoding: str = "utf-8-sig", line_end: str = "\n"
) -> bytes:
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, delimiter=";", quoting=csv.QUOTE_ALL, lineterminator=line_end
    )
    writer.writerows(
        [LEDGER_FIELDS, *([line.get(name) for name in LEDGER_FIELDS] for line in lines)]
    )
    return buffer.getvalue().encode(encoding)


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Find the connected components of a small graph by brute force."""
    component_by_node: dict = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def pseudonym(message: str) -> str:
    return hmac.new(PSEUDONYM_KEY.encode(), message.encode(), "sha256").hexdigest()[:32]


def partner_pseudonym(partner: dict) -> str:
    ascii_name = "".join(
        filter(str.isascii, unicodedata.normalize("NFKD", partner["partner_name"]))
    )
    return pseudonym(
        f"socio|{' '.join(ascii_name.split()).upper()}|{partner['partner_doc'] or ''}"
    )


def run_sql(
    data_dir: str | Path, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a directory of input tables and return its schema (Spark type names) and rows."""
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        result = conn.sql(sql)
        types = (str(data_type).lower().replace(" ", "") for data_type in result.types)
        columns = [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(result.columns, types, strict=True)
        ]
        return columns, result.fetchall()


def run_named_sql(data_dir: str | Path, name: str) -> list[dict]:
    """Run one of the library's SQL statements and return its rows as dicts."""
    columns, rows = run_sql(data_dir, render_statement(name, NOW))
    return [dict(zip(dict(columns), row, strict=True)) for row in rows]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the selected columns, sorted with nulls last: scalars for one column, tuples for several."""
    selected_df = df.selectExpr(*columns) if columns else df
    sorted_rows = sorted(map(tuple, selected_df.collect()), key=_nulls_last_key)
    return (
        [row[0] for row in sorted_rows]
        if len(selected_df.columns) == 1
        else sorted_rows
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal as multisets. Doubles use a tolerance because summation order can vary."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [None if isinstance(value, float) else value for value in row]
        return _nulls_last_key([*exact_values, *row])

    left, right = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    for actual_row, expected_row in zip(left, right, strict=True):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def run_queries_concurrently(
    spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> dict[str, Future]:
    """Return a future of each query's dtypes and rows. Queries run concurrently, since one alone leaves cores idle."""

    def run(query: Callable) -> tuple[list, list]:
        df = query(spark, data_dir)
        return df.dtypes, df.collect()

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run, query) for name, query in queries.items()}


def get_data_file_mtimes(table_dir: str) -> dict[Path, int]:
    """Return the modification time of each Parquet file in a table, for detecting rewrites."""
    return {
        file: file.stat().st_mtime_ns for file in Path(table_dir).rglob("*.parquet")
    }


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by the action's jobs."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def capture_executed_plans(
    spark: SparkSession, action: Callable[[], object]
) -> list[str]:
    """Return the physical plans of the statements that the action runs."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.range(0).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return status_store.executionsList().last().executionId()

    baseline_id = get_latest_execution_id()
    action()
    executions = map(
        status_store.execution, range(baseline_id + 1, get_latest_execution_id())
    )
    return [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def sql_conf(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def large_data_strategies(spark: SparkSession) -> Iterator[None]:
    """Force large-data plans by disabling auto broadcast joins, partition coalescing and direct median computation."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with sql_conf(spark, overrides), mock.patch.object(medians, "MAX_DIRECT_ROWS", 0):
        yield


def _nulls_last_key(row: Iterable) -> tuple:
    return tuple((value is None, value) for value in row)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
