"""Percentages, ranks and conditional sums over pre-aggregated rows with a count column ``n``.

The window functions here are intended for results already aggregated to one row per combination
of codes. Their input size scales with code cardinality, not with the number of persons.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, try_divide, when


def sum_counts_where(condition: Column) -> Column:
    """Return an aggregate that sums ``n`` over rows matching ``condition``; 0 if none match."""
    return F.sum(when(condition, col("n")).otherwise(0))


def total(value_col: str | Column, partition_by: Sequence[str] = ()) -> Column:
    """Return the sum of ``value_col`` over the row's window partition."""
    return F.sum(value_col).over(Window.partitionBy(*partition_by))


def running_total(
    value_col: str, order_by: Sequence[str], partition_by: Sequence[str] = ()
) -> Column:
    """Return the cumulative sum of ``value_col`` within each partition, sorted by ``order_by``."""
    return F.sum(value_col).over(Window.partitionBy(*partition_by).orderBy(*order_by))


def percent_of_total(count_col: str, partition_by: Sequence[str] = ()) -> Column:
    """Return ``count_col`` as an unrounded percentage of the partition total; null if that is 0."""
    return try_divide(col(count_col) * 100.0, total(count_col, partition_by))


def row_number_by(
    order_by: Sequence[str | Column], partition_by: Sequence[str] = ()
) -> Column:
    """Return the 1-based row number within each partition, sorted by ``order_by``."""
    return row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
