"""Skew-resistant helpers for attaching group-level values to rows.

A window or plain join would send all rows of a hot key to one task. Instead, each group is salted
into as many buckets as there are shuffle partitions, and only one row per salt is shuffled by key.
Salts are derived only from row content, so retried tasks partition their rows the same way.
``with_group_totals`` and ``join_lookup`` scan ``df`` twice, so pass a materialized table.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from roadtoll.storage import stash


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    salt_cols: Sequence[str],
    *,
    weight: Column | None = None,
    least: Column | None = None,
    min_size: int = 1,
) -> DataFrame:
    """Add ``group_size`` and drop groups smaller than ``min_size``. Keys must be non-null.

    A group's size is its row count, or the sum of ``weight`` if given. If ``least`` is given, its
    per-group minimum is added as ``group_least``.
    """
    group_window = Window.partitionBy(*group_keys)
    partial_aggs = [F.sum(lit(1) if weight is None else weight).alias("group_size")]
    final_aggs = [F.sum("group_size").over(group_window).alias("group_size")]
    if least is not None:
        partial_aggs.append(F.min(least).alias("group_least"))
        final_aggs.append(F.min("group_least").over(group_window).alias("group_least"))
    salted_df = _with_salt(df, salt_cols)
    totals_df = (
        salted_df.groupBy(*group_keys, "salt")
        .agg(*partial_aggs)
        .select(*group_keys, "salt", *final_aggs)
        .where(col("group_size") >= min_size)
    )
    return salted_df.join(totals_df, [*group_keys, "salt"]).drop("salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting the join to avoid skew."""
    salted_df = _with_salt(df, salt_cols)
    salted_lookup_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(
        salted_lookup_df, [*join_keys, "salt"], "left" if keep_unmatched else "inner"
    ).drop("salt")


def isin_longs(column: str, values: Collection[int]) -> Column:
    """Build an IN predicate for a bigint column; faster to build than ``isin`` for many values."""
    literals = ", ".join(f"{value}L" for value in values)
    return expr(f"{column} IN ({literals})") if values else lit(False)


def with_copy_numbers(df: DataFrame, key: str) -> DataFrame:
    """Add ``copy``, a zero-based row number within each ``key``.

    This distinguishes otherwise identical rows. Rows are materialized with their input positions,
    so numbering is stable across task retries, and no task receives more rows for a key than a
    single input partition held.
    """
    position_cols = {
        "part": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    materialized_df = stash(df.withColumns(position_cols), "copies")
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("part"))
    partitions_df = materialized_df.groupBy(key, "part").count()
    partitions_df = partitions_df.select(
        key, "part", (running_count - col("count")).alias("before")
    )
    local_index = (
        row_number().over(Window.partitionBy(key, "part").orderBy("serial")) - 1
    )
    copy_number = (col("before") + local_index).alias("copy")
    return materialized_df.join(partitions_df, [key, "part"]).select(
        *df.columns, copy_number
    )


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn("salt", pmod(xxhash64(*salt_cols), get_shuffle_partitions(df)))
