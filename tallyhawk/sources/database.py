"""JDBC access to the operational database, for reading input tables and publishing alerts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tallyhawk.operators.keyed import key_range
from tallyhawk.sources.frames import cast_to_schema, parse_schema
from tallyhawk.sources.schemas import INPUT_SCHEMAS, require_schema
from tallyhawk.sources.workspace import checkpoint_with_count

# Numeric partition column for parallel reads of each large table.
_JDBC_PARTITION_COLUMNS = {
    "expense_entries": "entry_id",
    "entry_changes": "change_seq",
    "spenders": "spender_id",
    "payees": "payee_id",
    "history_responses": "response_id",
    "alert_snapshots": "spender_id",
    "audit_decisions": "decision_id",
}


@dataclass(frozen=True)
class JdbcCatalog:
    """A catalog that reads large tables in parallel, split into ``connections`` partitions by key range.

    Spark applies predicate pushdown and column pruning to each query. ``url`` and ``properties`` may contain
    credentials and are excluded from the repr.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_rows: int = 50_000

    def read(
        self,
        name: str,
        schema: str | None = None,
        above: int | None = None,
        through: int | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to ``above < key <= through``.

        Partition bounds use the requested range, not the whole table, so recent rows do not skew the last partition.
        """
        df = self.spark.read.jdbc(
            self.url,
            name,
            properties=self._options(),
            **self._ranges(name, above, through),
        )
        return cast_to_schema(
            key_range(df, _JDBC_PARTITION_COLUMNS.get(name), above, through),
            schema or INPUT_SCHEMAS[name],
        )

    def insert(self, name: str, df: DataFrame) -> int:
        """Insert all rows in a single transaction, regardless of size, and return the row count."""
        checkpointed, row_count = checkpoint_with_count(df)
        checkpointed.coalesce(1).write.jdbc(
            self.url, name, mode="append", properties=self._options()
        )
        return row_count

    def log(self, name: str, schema: str) -> JdbcLogTable:
        return JdbcLogTable(self, name, schema)

    def _options(self) -> dict[str, str]:
        batch_options = dict.fromkeys(("fetchsize", "batchsize"), str(self.batch_rows))
        return {**batch_options, "preferTimestampNTZ": "true", **self.properties}

    def _ranges(self, name: str, lower: int | None, upper: int | None) -> dict:
        partition_col = _JDBC_PARTITION_COLUMNS.get(name)
        if partition_col is None:
            return {}
        if lower is None or upper is None:
            bounds_query = f"(SELECT min({partition_col}) AS lowest, max({partition_col}) AS highest FROM {name}) extremes"
            min_key, max_key = self.spark.read.jdbc(
                self.url, bounds_query, properties=self._options()
            ).first()
            lower = min_key if lower is None else lower
            upper = max_key if upper is None else upper
        if lower is None or upper is None or lower >= upper:
            return {}
        return {
            "column": partition_col,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": self.connections,
        }


@dataclass(frozen=True)
class JdbcLogTable:
    """An externally created, append-only table whose primary key rejects duplicate inserts from task retries."""

    database: JdbcCatalog
    name: str
    schema: str

    def exists(self) -> bool:
        return True

    def read(self) -> DataFrame:
        return self.database.read(self.name, self.schema)

    def append(self, df: DataFrame) -> int:
        require_schema(df.schema, parse_schema(self.schema), self.name)
        return self.database.insert(self.name, df)
