"""Table checksums that are independent of row order and file layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HEX_DIGITS_PER_SEGMENT = 15
_HASH_SEGMENTS = 2


def fingerprint(
    df: DataFrame,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
    *extra_aggs: Column
) -> DataFrame:
    """Return a single row with ``row_count``, any ``extra_aggs`` and a ``fingerprint`` of the key and value columns.

    Per-row hashes are summed, so each task shuffles a single partial aggregate and duplicate rows
    do not cancel out.
    """
    hashed = df.withColumn(
        "_hash", F.md5(F.to_json(F.struct(*key_columns, *value_columns)))
    )
    segment_sums = [
        F.sum(
            F.conv(
                F.substring(
                    "_hash",
                    1 + segment * _HEX_DIGITS_PER_SEGMENT,
                    _HEX_DIGITS_PER_SEGMENT,
                ),
                16,
                10,
            ).cast("decimal(28,0)")
        )
        for segment in range(_HASH_SEGMENTS)
    ]
    digest = F.md5(
        F.concat_ws(
            ":", *(part.cast("string") for part in (F.count("*"), *segment_sums))
        )
    )
    return hashed.agg(
        F.count("*").alias("row_count"), *extra_aggs, digest.alias("fingerprint")
    )
