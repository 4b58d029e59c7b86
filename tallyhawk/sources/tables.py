"""Output tables: plain Parquet directories that any tool can read, with retry-safe writes.

Each table supports one writer at a time. Partition columns must be non-null integers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhawk.errors import ConfigurationError, IncompleteWrite, MissingInputError
from tallyhawk.session import RECOMMENDED_CONF, map_concurrently
from tallyhawk.sources import files
from tallyhawk.sources.frames import parse_schema, create_small_df, union_all
from tallyhawk.sources.schemas import require_schema
from tallyhawk.sources.workspace import new_scratch_path

# Matches the files that Spark reads; it ignores names that start with an underscore or a dot.
_VISIBLE_FILES_GLOB = "[^_.]*"

# Partition path that represents an entire unpartitioned table.
_WHOLE_TABLE = ""
# Marker file written to the staging directory once the partitions being replaced have been truncated.
_EMPTIED_MARKER = "_emptied"

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


class WriteResult(NamedTuple):
    rows: int
    partitions: frozenset[str]


def partition_path(columns: Sequence[str]) -> Column:
    """Build each row's relative partition path, such as ``period_year=2024/id_block=3``."""
    return F.concat_ws(
        "/",
        *(F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in columns),
    )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if the directory to overwrite contains visible files other than part files from an earlier write."""
    if files.count_matching(
        spark, f"{path}/{_VISIBLE_FILES_GLOB}"
    ) > files.count_matching(spark, f"{path}/part-*"):
        raise ConfigurationError(
            f"{path} holds files that are not part of a table; choose another output folder"
        )


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task keep several output files open instead of buffering and sorting its rows by partition.

    Spark only exposes this as a session-level setting. An explicitly configured value is preserved.
    """
    if spark.conf.get(_MAX_WRITERS_CONF, None) is None:
        spark.conf.set(_MAX_WRITERS_CONF, RECOMMENDED_CONF[_MAX_WRITERS_CONF])


def _write(rows: DataFrame, path: str, partition_by: Sequence[str]) -> WriteResult:
    """Write the rows with dynamic partition overwrite. Spark commits the partitions once all tasks finish."""
    observation = Observation()
    metric_exprs = [F.count("*").alias("rows")]
    if partition_by:
        _enable_concurrent_writers(rows.sparkSession)
        metric_exprs.append(
            F.collect_set(partition_path(partition_by)).alias("partitions")
        )
    else:
        require_replaceable(rows.sparkSession, path)
    writer = rows.observe(observation, *metric_exprs).write.option(
        "partitionOverwriteMode", "dynamic"
    )
    codec = (
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None)
        or "zstd"
    )
    writer.parquet(
        path, mode="overwrite", partitionBy=list(partition_by), compression=codec
    )
    metrics = observation.get
    return WriteResult(metrics["rows"], frozenset(metrics.get("partitions", ())))


class _Dataset:
    """A Parquet directory. Writes are validated against the schema if one is declared."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = tuple(partition_by)
        self._is_declared = schema is not None
        self._schema = parse_schema(schema) if schema else None

    def exists(self) -> bool:
        return (
            files.count_matching(self.spark, f"{self.path}/{_VISIBLE_FILES_GLOB}") > 0
        )

    def read(self) -> DataFrame:
        """Read the table. Return an empty DataFrame if the schema is known but nothing has been written yet."""
        if self._schema is None:
            return self.read_existing()
        return (
            self._stored()
            if self.exists()
            else create_small_df(self.spark, [], self._schema)
        )

    def read_existing(self) -> DataFrame:
        """Read a table written by an upstream job, raising if it does not exist."""
        if not self.exists():
            raise MissingInputError(f"there is no table at {self.path}")
        return self._stored()

    def _stored(self) -> DataFrame:
        return self._scan(self.path)

    def _scan(self, path: str, partitions: Collection[str] = ()) -> DataFrame:
        if self._schema is None:
            return self.spark.read.parquet(path)
        paths = [f"{path}/{partition}" for partition in partitions] or [path]
        df = (
            self.spark.read.schema(self._schema)
            .option("basePath", path)
            .parquet(*paths)
        )
        return df.selectExpr(*self._schema.names)

    def _conform(self, rows: DataFrame) -> DataFrame:
        if not self._is_declared:
            self._schema = rows.schema.toNullable()
            return rows
        require_schema(rows.schema, self._schema, self.path)
        return rows.selectExpr(*self._schema.names)


class Table(_Dataset):
    """A table that is overwritten in full or by partition.

    A write may record a commit marker (``mark``), such as a build id, which is updated together with the data.
    """

    def exists(self) -> bool:
        return super().exists() or "stage" in self._pending()

    def replace(self, rows: DataFrame, mark: str = "") -> int:
        """Overwrite the table and return the row count. Existing data is preserved if computing the rows fails."""
        if not self.partition_by and self.exists():
            require_replaceable(self.spark, self.path)
            return self.rewrite(rows, [_WHOLE_TABLE], mark)
        if self.partition_by and not self.exists():
            self._set_pending(first_load=True)
        result = self.replace_partitions(
            rows, self.partitions() if self.partition_by else ()
        )
        self._set_mark(mark)
        if self._pending():
            self._set_pending()
        return result.rows

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str] = ()
    ) -> WriteResult:
        """Overwrite the partitions present in ``rows`` and truncate any of ``partitions`` that receive no rows.

        Files in all other partitions are left untouched.
        """
        result = self._put(self._conform(rows), self.path, self.partition_by)
        self._empty(set(partitions) - result.partitions)
        return result

    def read_for_update(self, **partition_filters: Collection[int]) -> DataFrame:
        """Complete any interrupted rewrite, then read the table.

        If partition filters are given, only the matching partition directories are listed and read.
        """
        self._finish_rewrite()
        if not partition_filters:
            return self.read()
        partitions = self.partitions(**partition_filters)
        return (
            self._scan(self.path, partitions)
            if partitions
            else create_small_df(self.spark, [], self._schema)
        )

    def rewrite(
        self, rows: DataFrame, replaced: Collection[str], mark: str = ""
    ) -> int:
        """Atomically truncate the ``replaced`` partitions and add the rows. Call ``read_for_update`` first.

        The table may be the only copy of its data, so the new files are staged beside it and recorded
        as pending before they are moved in. After a failure at any point, readers see either the old
        rows or the new ones, and the next writer resumes the rewrite.
        """
        with files.scratch_folder(self.spark, self._beside("stages")) as stage:
            result = self._put(self._conform(rows), stage, self.partition_by)
            self._set_pending(
                stage=stage.rpartition("/")[2], replaced=sorted(replaced), mark=mark
            )
            self._finish_rewrite()
        return result.rows

    def mark(self) -> str:
        return self._pending().get(
            "mark", files.read_text_file(self.spark, self._beside("mark"))
        )

    def was_created(self) -> bool:
        """Return whether the initial load completed, even if a later write was interrupted."""
        return self.exists() and "first_load" not in self._pending()

    def partitions(self, **partition_filters: Collection[int]) -> set[str]:
        """List the existing partitions, optionally filtered by partition column values."""
        value_globs = {
            name: "{" + ",".join(map(str, values)) + "}"
            for name, values in partition_filters.items()
        }
        pattern = "/".join(
            [
                self.path,
                *(f"{name}={value_globs.get(name, '*')}" for name in self.partition_by),
            ]
        )
        depth = len(self.partition_by)
        return {
            "/".join(path.split("/")[-depth:])
            for path in files.list_matching(self.spark, pattern)
        }

    def _put(
        self, rows: DataFrame, path: str, partition_by: Sequence[str]
    ) -> WriteResult:
        return _write(rows, path, partition_by)

    def _beside(self, kind: str) -> str:
        parent_dir, _, name = self.path.rpartition("/")
        return f"{parent_dir}/_{name}.{kind}"

    def _pending(self) -> dict:
        return json.loads(
            files.read_text_file(self.spark, self._beside("pending")) or "{}"
        )

    def _set_pending(self, **state) -> None:
        files.write_text_file(self.spark, self._beside("pending"), json.dumps(state))

    def _set_mark(self, mark: str) -> None:
        if mark or files.exists(self.spark, self._beside("mark")):
            files.write_text_file(self.spark, self._beside("mark"), mark)

    def _unfinished(self) -> tuple[str, list[str]] | None:
        """Return a pending rewrite's staging directory and the partitions still to truncate, or None."""
        pending = self._pending()
        if "stage" not in pending:
            return None
        stage = f"{self._beside('stages')}/{pending['stage']}"
        if not files.exists(self.spark, stage):
            raise IncompleteWrite(
                f"a rewrite of {self.path} stopped and its staged rows are gone; reload it"
            )
        return stage, (
            []
            if files.exists(self.spark, f"{stage}/{_EMPTIED_MARKER}")
            else pending["replaced"]
        )

    def _stored(self) -> DataFrame:
        if not (pending_rewrite := self._unfinished()):
            return self._scan(self.path)
        stage, stale_partitions = pending_rewrite
        dfs = [self._scan(stage)] if self._staged_files(stage) else []
        if _WHOLE_TABLE not in stale_partitions and super().exists():
            dfs.append(
                self._scan(self.path).filter(
                    ~partition_path(self.partition_by).isin(stale_partitions)
                )
            )
        return union_all(dfs) if dfs else create_small_df(self.spark, [], self._schema)

    def _finish_rewrite(self) -> None:
        if not (pending_rewrite := self._unfinished()):
            return
        stage, stale_partitions = pending_rewrite
        self._empty(stale_partitions)
        files.write_text_file(self.spark, f"{stage}/{_EMPTIED_MARKER}", "")

        def commit_file(file: str) -> None:
            files.move(
                self.spark,
                file,
                "/".join(
                    [self.path, *file.split("/")[-1 - len(self.partition_by) : -1]]
                ),
            )

        map_concurrently(self.spark, commit_file, self._staged_files(stage))
        self._set_mark(self.mark())
        self._set_pending()

    def _staged_files(self, stage: str) -> list[str]:
        return files.list_matching(
            self.spark,
            "/".join([stage, *(f"{name}=*" for name in self.partition_by), "part-*"]),
        )

    def _empty(self, partitions: Collection[str]) -> None:
        def truncate(path: str) -> None:
            if files.exists(self.spark, path):
                self._put(
                    create_small_df(self.spark, [], self._schema).drop(
                        *self.partition_by
                    ),
                    path,
                    (),
                )

        map_concurrently(
            self.spark,
            truncate,
            [f"{self.path}/{partition}".rstrip("/") for partition in partitions],
        )


class Log(_Dataset):
    """An append-only table. Each append writes a new directory that becomes visible only once complete."""

    _LOAD = "load"

    def append(self, rows: DataFrame) -> int:
        """Append the rows and return the number written."""
        load_df = self._conform(rows).withColumn(self._LOAD, F.lit(str(uuid.uuid4())))
        return _write(load_df, self.path, (*self.partition_by, self._LOAD)).rows


@dataclass(frozen=True)
class Store:
    """A directory of output tables. Jobs write only to the subdirectories that they name."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, out_dir: str | None = None) -> Store:
        """Return a store rooted at ``out_dir``, defaulting to a new path in the shared scratch directory."""
        return cls(
            spark, out_dir.rstrip("/") if out_dir else new_scratch_path(spark, "run")
        )

    def folder(self, name: str) -> Store:
        return Store(self.spark, f"{self.root}/{name}")

    def table_names(self) -> list[str]:
        return [
            path.rpartition("/")[2]
            for path in files.list_matching(
                self.spark, f"{self.root}/{_VISIBLE_FILES_GLOB}"
            )
        ]

    def table(
        self, name: str, schema: str | None = None, partition_by: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by)

    def log(self, name: str, schema: str, partition_by: Sequence[str] = ()) -> Log:
        return Log(self.spark, f"{self.root}/{name}", schema, partition_by)

    def save(self, name: str, rows: DataFrame, schema: str | None = None) -> DataFrame:
        """Overwrite a table and read it back."""
        table = self.table(name, schema)
        table.replace(rows)
        return table.read()
