"""Count rows and aggregate counts. By convention, counts are stored in the ``n`` column."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr


def count_by(
    df: DataFrame, columns: Sequence[str | Column], alias: str = "n"
) -> DataFrame:
    """Count rows grouped by ``columns``."""
    return df.groupBy(*columns).agg(count("*").alias(alias))


def sum_counts_by(
    counts: DataFrame, columns: Sequence[str | Column], alias: str = "n"
) -> DataFrame:
    """Sum ``n`` grouped by ``columns``."""
    return counts.groupBy(*columns).agg(F.sum("n").alias(alias))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def aggregate_by_factor(
    df: DataFrame,
    factors: Sequence[str],
    *aggregations: Column,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by each of several integer columns in a single pass.

    In the result, ``factor`` is the column name and ``code`` is its value. Rows are grouped by the
    column's index, which hashes faster than its name, so within ``aggregations``, ``factor`` is
    that zero-based index.
    """
    factor_names = ", ".join(f"'{factor}'" for factor in factors)
    return (
        df.selectExpr("*", f"posexplode(array({', '.join(factors)})) AS (factor, code)")
        .groupBy("factor", "code", *also_by)
        .agg(*aggregations)
        .withColumn("factor", expr(f"get(array({factor_names}), factor)"))
    )
