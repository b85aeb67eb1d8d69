"""Money handling: amounts are decimals with two places from staging on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREMIUM_TYPE = "decimal(18,2)"
AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(38,2)"


def to_cents(value: Column, decimal_type: str = AMOUNT_TYPE) -> Column:
    """Round a floating amount to the nearest cent; overflow fails under ANSI mode."""
    return F.round(value, 2).cast(decimal_type)


def zero_if_null(value: Column, decimal_type: str = TOTAL_TYPE) -> Column:
    return F.coalesce(value, F.lit(0)).cast(decimal_type)


def total(value: Column) -> Column:
    """Sum of a money column, 0 over no rows (an empty table gives 0, not NULL)."""
    return F.coalesce(F.sum(value), F.lit(0)).cast(TOTAL_TYPE)


def collection_rate(collected: Column, written: Column) -> Column:
    """Collected over written times 100 as a double, 0 when written is not above zero."""
    return F.when(
        written > 0, collected.cast("double") / written.cast("double") * F.lit(100.0)
    ).otherwise(F.lit(0.0))


def is_missing_number(value: Column) -> Column:
    """NULL or NaN: both mean the value was not given."""
    return value.isNull() | F.isnan(value)
