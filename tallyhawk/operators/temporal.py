"""Type 2 slowly changing dimensions (SCD2): building versions from events, and point-in-time joins."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhawk.functions.dates import timestamp_literal
from tallyhawk.operators.lookups import checkpoint_and_check_broadcast

BEGINNING_OF_TIME = date(1900, 1, 1)
END_OF_TIME = date(9999, 12, 31)


def collapse_versions(
    events: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    time_column: str,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Keep the first of each key's consecutive events with equal tracked values, using null-safe comparison.

    Adds ``version_no``, ``version_count``, ``is_current`` and the bounds ``valid_from`` (inclusive)
    and ``valid_to`` (exclusive). Each key's versions cover the full time range with no gaps.
    """
    window = Window.partitionBy(key).orderBy(time_column, *tie_breakers)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = F.struct(*tracked_columns)
    changes = events.withColumn(
        "_opens", ~values.eqNullSafe(F.lag(values).over(window))
    ).filter("_opens")
    version_no = F.row_number().over(window)
    next_start = F.lead(time_column).over(window)
    return changes.drop("_opens").withColumns(
        {
            "version_no": version_no,
            "version_count": F.count("*").over(full_window).cast("int"),
            "is_current": next_start.isNull(),
            "valid_from": F.when(
                version_no == 1, timestamp_literal(BEGINNING_OF_TIME)
            ).otherwise(F.col(time_column)),
            "valid_to": F.coalesce(next_start, timestamp_literal(END_OF_TIME)),
        }
    )


def point_in_time_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time_column: str,
    bucket_years: range,
    how: str = "left",
) -> DataFrame:
    """Join each row to the version of its key that is valid at ``time_column``. Dates are treated as midnight.

    Small version tables are broadcast. Larger ones are joined on key and year, which splits skewed keys
    and compares each row with only one year of history. Years outside ``bucket_years`` are clamped to
    that range, which limits how many times a version is replicated.
    """

    def clamp_year(column: str) -> str:
        return f"least(greatest(year({column}), {bucket_years[0]}), {bucket_years[-1]})"

    # Keep the condition null-safe, or Spark's inferred null filters would parse the key and timestamp a second time.
    rows = rows.withColumn(
        "_at",
        F.coalesce(
            F.col(time_column).cast("timestamp_ntz"), timestamp_literal(END_OF_TIME)
        ),
    )
    join_condition = f"{key} <=> _key AND valid_from <= _at AND _at < valid_to"
    valid_versions = versions.filter(f"{key} IS NOT NULL AND valid_from < valid_to")
    lookup, can_broadcast = checkpoint_and_check_broadcast(
        valid_versions.withColumnRenamed(key, "_key"), for_ledger=True
    )
    if can_broadcast:
        joined = rows.join(F.broadcast(lookup), F.expr(join_condition), how)
    else:
        versions_by_year = lookup.selectExpr(
            "*",
            f"explode(sequence({clamp_year('valid_from')}, {clamp_year('valid_to')})) AS _year",
        )
        # Null keys never match, so salt them with a hash of the timestamp to avoid skew.
        bucket_expr = f"if({key} IS NULL, hash(_at), {clamp_year(time_column)})"
        joined = rows.join(
            versions_by_year.hint("merge"),
            F.expr(f"{join_condition} AND {bucket_expr} = _year"),
            how,
        )
    return joined.drop("_at", "_key", "_year", "valid_from", "valid_to")
