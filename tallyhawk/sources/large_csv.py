"""Readers for large CSV files with a header, plain or zipped, whose quoted values may span lines.

Spark reads a multiline CSV file in a single task, because a task that starts mid-file cannot tell whether
it is inside a quoted value. Here each split first computes its ending quote state for both possible start
states. Chaining those transitions gives the actual start state of every split. A record that crosses a
split boundary is then parsed by the split in which it begins.

All readers use the same grammar. A quote opens a value only at the start of a field and is literal text
elsewhere. The header check is case-insensitive. A wrong header or field count fails the job.
"""

import re
import sys
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv, fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Block size for CSV parsing. A quoted value that is still open after a full block is treated as an unclosed quote.
_BLOCK_BYTES = 32 << 20

# An input split, identified by its file path and start offset.
Split = tuple[str, int]


@dataclass(frozen=True)
class Dialect:
    columns: Sequence[str]
    separator: str

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} string" for name in self.columns)

    def parse(
        self, stream, block_bytes: int = _BLOCK_BYTES
    ) -> Iterable[pa.RecordBatch]:
        """Parse a binary stream into record batches of string columns. Only empty fields become null."""
        column_types = dict.fromkeys(self.columns, pa.string())
        return csv.open_csv(
            stream,
            csv.ReadOptions(
                column_names=self.columns, block_size=block_bytes, use_threads=False
            ),
            csv.ParseOptions(delimiter=self.separator, newlines_in_values=True),
            csv.ConvertOptions(
                column_types=column_types, null_values=[""], strings_can_be_null=True
            ),
        )

    def without_header(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for index, batch in enumerate(filter(len, batches)):
            if index == 0 and [
                str(column[0]).lower() for column in batch.columns
            ] != list(self.columns):
                raise ValueError("the header differs from the declared columns")
            yield batch.slice(index == 0)

    def ends_inside(self, lines: pa.Array, starts_inside: bool) -> np.ndarray:
        """Return a boolean mask of the lines that end inside a quoted value."""
        quoted = '(?:[^"]|"")*'
        unquoted = (
            f'(?:[^"{self.separator}\\r][^{self.separator}\\r]*)?[{self.separator}\\r]'
        )
        unclosed = f'(?:(?:"{quoted}")?{unquoted})*"{quoted}'
        from_outside, from_inside = (
            pc.match_substring_regex(lines, f"^{pattern}$").to_numpy(
                zero_copy_only=False
            )
            for pattern in (unclosed, f'{quoted}(?:"{unquoted}{unclosed})?')
        )
        # Each line either resets the quote state regardless of its previous value, preserves it, or toggles it.
        toggled = np.logical_xor.accumulate(from_outside & ~from_inside)
        last_reset = np.maximum.accumulate(
            np.where(from_outside == from_inside, np.arange(len(lines)), -1)
        )
        return (
            np.where(
                last_reset < 0, starts_inside, (from_outside ^ toggled)[last_reset]
            )
            ^ toggled
        )


def read_csv(
    spark: SparkSession, path: str, dialect: Dialect, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or a directory of CSV files without a shuffle."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "cast(value AS binary) AS line",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "_metadata.file_block_length < _metadata.file_size AS is_split",
    )
    starts_inside = (
        _compute_start_states(lines_df.filter("is_split"), dialect) if multiline else {}
    )
    tails = (
        _collect_record_tails(lines_df, dialect, starts_inside)
        if any(starts_inside.values())
        else {}
    )

    def parse_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, chunks in _group_by_split(batches):
            file, start = split
            body = (
                _skip_leading_partial_record(chunks, dialect)
                if multiline and start and starts_inside[split]
                else chunks
            )
            tail = [pa.array([tails[split]])] if split in tails else []
            records = _parse_lines(chain(body, tail), dialect)
            try:
                yield from records if start else dialect.without_header(records)
            except ValueError as error:
                raise ValueError(f"MALFORMED file {file}: {error}") from error

    return lines_df.mapInArrow(parse_splits, dialect.schema)


def read_zipped_csv(spark: SparkSession, path: str, dialect: Dialect) -> DataFrame:
    """Read the first member of each ZIP archive as CSV. Tasks open archives by path and stream them in blocks."""

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            filesystem, file = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
            try:
                with filesystem.open_input_file(file) as stream, zipfile.ZipFile(
                    stream
                ) as archive:
                    yield from dialect.without_header(
                        dialect.parse(archive.open(archive.infolist()[0]))
                    )
            except (zipfile.BadZipFile, IndexError, OSError, ValueError) as error:
                raise ValueError(f"unreadable archive {uri}: {error}") from error

    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("_metadata.file_path")
        .mapInArrow(parse_archives, dialect.schema)
    )


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Split, Iterator[pa.Array]]]:
    """Group a task's input by split, yielding each split with its chunks of lines."""

    def iter_chunks() -> Iterator[tuple[Split, pa.Array]]:
        for batch in batches:
            ends = {
                end
                for name in ("file", "start")
                for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
            }
            for first, end in pairwise([0, *sorted(ends)]):
                yield (
                    batch["file"][first].as_py(),
                    batch["start"][first].as_py(),
                ), batch["line"][first:end]

    return (
        (split, map(itemgetter(1), group))
        for split, group in groupby(iter_chunks(), itemgetter(0))
    )


def _compute_start_states(lines_df: DataFrame, dialect: Dialect) -> dict[Split, bool]:
    """Return whether each split starts inside a quoted value, in file order. Collects one small row per split."""

    def compute_end_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (file, start), chunks in _group_by_split(batches):
            end_states = [False, True]
            for chunk in chunks:
                transitions = {
                    in_quotes: bool(dialect.ends_inside(chunk, in_quotes)[-1])
                    for in_quotes in set(end_states)
                }
                end_states = [transitions[in_quotes] for in_quotes in end_states]
            yield pa.record_batch(
                {"file": [file], "start": [start], "endings": [end_states]}
            )

    start_states, in_quotes = {}, False
    splits = lines_df.mapInArrow(
        compute_end_states, "file string, start bigint, endings array<boolean>"
    ).collect()
    for file, start, end_states in sorted(splits):
        start_states[file, start] = in_quotes and start > 0
        in_quotes = end_states[start_states[file, start]]
    return start_states


def _collect_record_tails(
    lines_df: DataFrame, dialect: Dialect, starts_inside: dict[Split, bool]
) -> dict[Split, bytes]:
    """Collect the remaining lines of each record that crosses a split boundary, keyed by the split it starts in."""
    continuation_splits = {
        split for split, in_quotes in starts_inside.items() if in_quotes
    }

    def extract_leading_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, chunks in _group_by_split(batches):
            if split in continuation_splits:
                fragment = b""
                for chunk in chunks:
                    end = _find_record_end(chunk, dialect)
                    fragment = _validate_record_size(fragment + _text(chunk[:end]))
                    if end:
                        break
                yield pa.record_batch(
                    {
                        "file": [split[0]],
                        "start": [split[1]],
                        "head": [fragment],
                        "ends": [bool(end)],
                    }
                )

    candidates_df = lines_df.filter(
        F.col("start").isin([start for _, start in continuation_splits])
    )
    rows = candidates_df.mapInArrow(
        extract_leading_fragments,
        "file string, start bigint, head binary, ends boolean",
    ).collect()
    fragments = {
        (file, start): (fragment, ends_record)
        for file, start, fragment, ends_record in rows
    }
    tails, owner_split = {}, None
    for split in starts_inside:
        fragment, ends_record = fragments.get(split, (b"", True))
        if fragment:
            tails[owner_split] = _validate_record_size(
                tails.get(owner_split, b"") + fragment
            )
        if ends_record:
            owner_split = split
    return {split: tail.removeprefix(b"\n") for split, tail in tails.items()}


def _skip_leading_partial_record(
    chunks: Iterator[pa.Array], dialect: Dialect
) -> Iterable[pa.Array]:
    """Skip the rest of a record that began in an earlier split and return the remaining chunks."""
    for chunk in chunks:
        if end := _find_record_end(chunk, dialect):
            return chain([chunk[end:]], chunks)
    return ()


def _find_record_end(lines: pa.Array, dialect: Dialect) -> int | None:
    """Return the number of leading lines that complete the open record, or None if it continues past them."""
    record_ends = np.flatnonzero(~dialect.ends_inside(lines, starts_inside=True))
    return int(record_ends[0]) + 1 if len(record_ends) else None


def _parse_lines(
    chunks: Iterable[pa.Array], dialect: Dialect
) -> Iterator[pa.RecordBatch]:
    remainder = b""
    for chunk in filter(len, chunks):
        record_ends = np.flatnonzero(
            ~dialect.ends_inside(chunk, starts_inside=bool(remainder))
        )
        if len(record_ends):
            complete = remainder + _text(chunk[: record_ends[-1] + 1])
            remainder = _text(chunk[record_ends[-1] + 1 :])
            yield from dialect.parse(pa.BufferReader(complete), len(complete))
        else:
            remainder = _validate_record_size(remainder + _text(chunk))
    if remainder:
        raise ValueError("unclosed quote")


def _text(lines: pa.Array) -> bytes:
    """Concatenate the lines, prefixing each with a newline."""
    return b"\n".join([b"", *lines.to_numpy(zero_copy_only=False)])


def _validate_record_size(partial_record: bytes) -> bytes:
    if len(partial_record) > _BLOCK_BYTES:
        raise ValueError("unclosed quote")
    return partial_record
