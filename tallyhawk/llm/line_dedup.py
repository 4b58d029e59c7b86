"""Line-level deduplication: remove lines shared by many documents, such as menus, notices and licence text.

Line hashes and their document counts are stored as levelled, sorted runs, so a growing corpus can be
indexed incrementally without rereading earlier text. Only built-in Spark functions are used.
"""

import hashlib
import string
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.words import WHITE_SPACE
from tallyhawk.sources import files
from tallyhawk.sources.frames import create_small_df
from tallyhawk.sources.workspace import as_parquet, get_checkpoint_dir

_RUN_SCHEMA = "line_hash binary, n_docs bigint"


class Run(NamedTuple):
    """Document counts for batches ``first`` to ``last``, stored in ``buckets`` files sorted by line hash."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        return "run_" + "_".join(map(str, self))

    def replaces(self, other: "Run") -> bool:
        return (
            self.level > other.level
            and self.first <= other.first
            and other.last <= self.last
        )


class LineIndex:
    """An incremental index of each line's document frequency, counted until it reaches ``min_docs``.

    All runs share the same bucketing and sort order, so joining a batch to them shuffles only the batch,
    once. Every ``fanout`` runs at one level are compacted into a single run at the next, so the number of
    rewrites per hash and joins per batch is logarithmic.

    A run becomes visible only once fully written, so an interrupted job is safe to retry. Runs superseded
    by compaction are no longer read and are left to the folder's retention policy. Use ``open_line_index``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_docs: int,
        fanout: int,
        buckets: int | None,
    ):
        if min_docs < 1 or fanout < 2:
            raise ValueError("min_docs must be at least 1, and fanout at least 2")
        self.spark = spark
        self.folder = folder
        self.min_docs = min_docs
        self.fanout = fanout
        self._tables: set[str] = set()
        runs = self.runs()
        self.buckets = (
            runs[0].buckets
            if runs
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        markers = files.list_matching(self.spark, f"{self.folder}/run_*/_SUCCESS")
        committed = [
            Run(*map(int, marker.split("/")[-2].split("_")[1:])) for marker in markers
        ]
        return sorted(
            run
            for run in committed
            if not any(other.replaces(run) for other in committed)
        )

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Index a batch of ``hash_lines`` rows. Batch ids must increase; ids at or below the latest are skipped."""
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            distinct_lines = lines.select("line_hash", "document").distinct()
            counts = distinct_lines.groupBy("line_hash").agg(
                F.count("*").alias("n_docs")
            )
            new_counts = counts.repartition(self.buckets, "line_hash")
            for run in runs:
                common_hashes = self._read(run).filter(F.col("n_docs") >= self.min_docs)
                new_counts = new_counts.join(
                    common_hashes.hint("merge"), "line_hash", "left_anti"
                )
            self._write(new_counts, Run(batch_id, batch_id, 0, self.buckets))
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the ``line_hash`` of every line that occurs in at least ``min_docs`` documents."""
        return (
            self._merged(self.runs())
            .filter(F.col("n_docs") >= self.min_docs)
            .select("line_hash")
        )

    def strip(self, docs: DataFrame, lines: DataFrame) -> DataFrame:
        """Drop the common lines from documents, given their ``hash_lines`` rows. See ``drop_common_lines``."""
        matches = lines.join(
            as_parquet(self.common_lines()).hint("merge"), "line_hash", "left_semi"
        )
        drop_lists = as_parquet(
            matches.groupBy("document").agg(F.collect_set("line").alias("dropped"))
        )
        # Force a sort-merge join: drop lists grow with the corpus, and compressed size is a poor guide to memory use.
        joined = docs.join(
            drop_lists.hint("merge"),
            _document_key(docs) == drop_lists["document"],
            "left",
        )
        dropped_indices = F.coalesce(
            drop_lists["dropped"], F.array().cast("array<int>")
        )

        def rebuild_text(doc_lines: Column) -> Column:
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(doc_lines) - 1), dropped_indices
            )
            return F.array_join(F.transform(kept_indices, lambda i: doc_lines[i]), "\n")

        # The one-element array binds the split text to a variable, so that it is split once and not per line.
        text = F.when(
            F.size(dropped_indices) > 0,
            F.transform(F.array(_split_lines(docs)), rebuild_text)[0],
        )
        output_columns = {
            "text": F.coalesce(text, docs["text"], F.lit("")),
            "n_lines": F.size(_split_lines(docs)).cast("bigint"),
            "n_dropped": F.size(dropped_indices).cast("bigint"),
        }
        return joined.withColumns(output_columns).drop(
            drop_lists["document"], drop_lists["dropped"]
        )

    def close(self) -> None:
        """Drop the runs' tables from the session catalog without deleting their files."""
        while self._tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._tables.pop()}")

    def _compact(self) -> None:
        while True:
            runs = self.runs()
            levels = (
                [run for run in runs if run.level == level]
                for level in sorted({run.level for run in runs})
            )
            to_compact = next(
                (level for level in levels if len(level) >= self.fanout), None
            )
            if to_compact is None:
                return
            merged = self._merged(to_compact).repartition(self.buckets, "line_hash")
            self._write(
                merged,
                Run(
                    to_compact[0].first,
                    to_compact[-1].last,
                    to_compact[0].level + 1,
                    self.buckets,
                ),
            )

    def _merged(self, runs: list[Run]) -> DataFrame:
        """Sum counts across runs. Reads plain files, as Spark 4.1 sums each table of a bucketed union separately."""
        paths = [f"{self.folder}/{run.name}" for run in runs]
        reader = self.spark.read.schema(_RUN_SCHEMA)
        counts = (
            reader.parquet(*paths)
            if runs
            else create_small_df(self.spark, [], _RUN_SCHEMA)
        )
        return counts.groupBy("line_hash").agg(F.sum("n_docs").alias("n_docs"))

    def _table(self, run: Run) -> str:
        """Return and track the run's external table name. Spark reads bucketing metadata only from its catalog."""
        table_name = (
            f"lines_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}_{run.name}"
        )
        self._tables.add(table_name)
        return table_name

    def _write(self, counts: DataFrame, run: Run) -> None:
        writer = counts.write.bucketBy(run.buckets, "line_hash").sortBy("line_hash")
        writer.saveAsTable(
            self._table(run),
            format="parquet",
            mode="overwrite",
            path=f"{self.folder}/{run.name}",
        )

    def _read(self, run: Run) -> DataFrame:
        location = f"{self.folder}/{run.name}".replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table(run)} ({_RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
        )
        return self.spark.table(self._table(run))


@contextmanager
def open_line_index(
    spark: SparkSession,
    folder: str,
    min_docs: int = 10,
    fanout: int = 3,
    buckets: int | None = None,
) -> Iterator[LineIndex]:
    """Open the index in ``folder``, or an empty one if none exists. Always reopen with the same ``min_docs``.

    ``buckets`` is fixed by the first run and defaults to the session's number of shuffle partitions.
    """
    index = LineIndex(spark, folder, min_docs, fanout, buckets)
    try:
        yield index
    finally:
        index.close()


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return ``document``, the zero-based ``line`` and the 128-bit ``line_hash`` for every non-blank line.

    Hashing ignores ASCII case and leading or trailing whitespace.
    """
    texts = docs.select(_document_key(docs).alias("document"), "text")
    lines = texts.select(
        "document", F.posexplode(_split_lines(texts)).alias("line", "content")
    )
    keys = lines.select(
        "document", "line", F.btrim("content", F.lit(WHITE_SPACE)).alias("key")
    ).filter("key <> ''")
    is_ascii = F.octet_length("key") == F.length("key")
    ascii_lowered = F.translate("key", string.ascii_uppercase, string.ascii_lowercase)
    line_hash = F.unhex(
        F.md5(F.when(is_ascii, F.lower("key")).otherwise(ascii_lowered))
    )
    return keys.select("document", "line", line_hash.alias("line_hash"))


def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, batches: int = 4
) -> DataFrame:
    """Remove every occurrence of lines that appear in at least ``min_docs`` documents.

    Returns the rows of ``docs`` with the remaining ``text``, ``n_lines`` (before removal) and ``n_dropped``.
    Existing columns with those names are overwritten and all others pass through. The whole corpus is added
    to a new index in ``batches`` batches before any line is dropped, so the batch count does not affect the result.

    Null or empty text counts as one empty line, and blank lines are always kept. Long texts are not
    truncated. Rows with the same ``doc_id`` (including null) and ``text`` count as one document and get the
    same result. Empty input produces empty output.
    """
    spark = docs.sparkSession
    with files.scratch_folder(
        spark, get_checkpoint_dir(spark)
    ) as folder, open_line_index(spark, folder, min_docs) as index:
        hashed = hash_lines(docs).withColumn(
            "batch", F.pmod(F.hash("document"), F.lit(batches))
        )
        hashed.write.parquet(f"{folder}/lines", partitionBy="batch")
        lines = spark.read.schema(hashed.schema).parquet(f"{folder}/lines")
        for batch_id in range(batches):
            index.add(lines.filter(F.col("batch") == batch_id), batch_id)
        return index.strip(docs, lines)


def _document_key(docs: DataFrame) -> Column:
    return F.struct(
        docs["doc_id"].alias("id"), F.xxhash64(docs["text"]).alias("text_hash")
    )


def _split_lines(docs: DataFrame) -> Column:
    return F.split(F.coalesce(docs["text"], F.lit("")), "\n")
