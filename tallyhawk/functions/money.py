"""Exact monetary arithmetic: sum as decimals, then divide and round only once."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhawk.functions import ColumnOrName, as_column

MONEY_TYPE = "decimal(38,2)"
PRECISE_MONEY_TYPE = "decimal(38,4)"

_QUOTIENT_SCALE = 6


def total(amount: ColumnOrName, data_type: str = MONEY_TYPE) -> Column:
    """Sum an amount column, returning null if it has no non-null values."""
    return F.sum(amount).cast(data_type)


def coalesce_zero(amount: ColumnOrName, data_type: str = MONEY_TYPE) -> Column:
    return F.coalesce(amount, F.lit(0)).cast(data_type)


def count_and_spend() -> list[Column]:
    """Return the ``entry_count`` and ``spend`` aggregate expressions for a group of entries."""
    return [F.count("*").alias("entry_count"), total("net_amount").alias("spend")]


def rollup_count_and_spend() -> list[Column]:
    """Return expressions that roll up pre-aggregated ``entry_count`` and ``spend`` to a coarser grain."""
    return [F.sum("entry_count").alias("entry_count"), total("spend").alias("spend")]


def to_cents(amount: ColumnOrName) -> Column:
    return (as_column(amount) * 100).cast("bigint")


def floor_to_money(cents: ColumnOrName, data_type: str = MONEY_TYPE) -> Column:
    """Convert cents to a monetary amount, rounding fractional cents toward negative infinity."""
    return (F.floor(cents) * F.lit(Decimal("0.01"))).cast(data_type)


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio of two amounts as the nearest double, or null if ``denominator`` is 0.

    The division uses whole cents, which doubles represent exactly, unlike fractional amounts.
    """
    return F.try_divide(
        *(
            F.rint(as_column(amount).cast("double") * 100)
            for amount in (numerator, denominator)
        )
    )


def rounded_quotient(
    dividend: ColumnOrName, divisor: ColumnOrName, places: int
) -> Column:
    """Divide and round half away from zero to at most 6 places. Return null if ``divisor`` is 0.

    Spark rounds high-precision decimal division to scale 6, and double rounding would turn
    0.0049996 into 0.01. The divisor is scaled so that Spark's rounding falls on the requested digit.
    """
    if not 0 <= places <= _QUOTIENT_SCALE:
        raise ValueError(f"places must lie between 0 and {_QUOTIENT_SCALE}")
    decimal_type = f"decimal(38,{_QUOTIENT_SCALE})"
    scale_factor = 10 ** (_QUOTIENT_SCALE - places)
    quotient = F.try_divide(
        as_column(dividend).cast(decimal_type),
        as_column(divisor).cast(decimal_type) * scale_factor,
    )
    return F.round(quotient * scale_factor, places)


def precise_mean(amount: ColumnOrName) -> Column:
    """Return the mean as a decimal of scale 15. Unlike doubles, these sum to the same value in any order."""
    return F.sum(amount).cast("decimal(22,2)") / F.count(amount).cast("decimal(12,0)")


def settled(sum_of_means: ColumnOrName) -> Column:
    """Round to 11 places and cast to double, so that rounding error in the means does not break ties."""
    return F.round(sum_of_means, 11).cast("double")
