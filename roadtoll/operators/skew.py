"""Salted joins that distribute a hot key, such as a form's default accident ID, over many tasks.

Adaptive query execution only splits a skewed partition when both join inputs come directly from a
shuffle, which is not the case after an aggregation or another join. Hot keys are therefore detected
in a sample and salted: the side with the most rows for a key distributes them across the key's
salts, and the other sides replicate their rows for each salt. The sample only affects partitioning,
never which rows match, so the result is always exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, xxhash64

# Key hash -> row count in the sample. A hash collision only causes an extra key to be salted.
HotKeys = Mapping[int, int]

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 50
# Any key beyond this limit accounts for less than 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1000
# Using more salts than partitions makes hash partitioning more even.
SALTS_PER_PARTITION = 8


@dataclass(frozen=True)
class JoinSide:
    """One input of a join, with its hot keys.

    A hot key's rows are salted by hashing their input position and the ``spread_by`` columns. All
    columns are used by default; listing only a few lets the optimizer prune the others.
    """

    rows: DataFrame
    hot: HotKeys = field(default_factory=dict)
    spread_by: Sequence[str] = ()


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda sample: sample,
) -> HotKeys:
    """Return sampled row counts by key hash for the hot values of ``keys``, most frequent first.

    ``transform`` is applied after sampling, so raw lines can be checked without parsing them all.
    """
    top_keys_df = (
        transform(df.sample(SAMPLE_FRACTION, seed=0))
        .groupBy(xxhash64(*keys))
        .count()
        .where(col("count") >= MIN_SAMPLED_ROWS)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return dict(top_keys_df.collect())


def salt_sides(
    keys: Sequence[str], *sides: JoinSide
) -> tuple[list[str], list[DataFrame]]:
    """Salt the inputs of an inner join on ``keys`` and return the join columns and DataFrames.

    Without hot keys the inputs are returned unchanged. Otherwise all get the same salt column, so
    a chain of joins between them still shuffles each only once. A key's salt count is capped at its
    sampled row count, which limits replicated rows to about 1% of the rows that the key joins to.
    """
    largest_side_by_key = {
        key: max(range(len(sides)), key=lambda index: sides[index].hot.get(key, 0))
        for side in sides
        for key in side.hot
    }
    if not largest_side_by_key:
        return list(keys), [side.rows for side in sides]
    num_partitions = int(
        sides[0].rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt_counts = {
        key: min(sides[index].hot[key], SALTS_PER_PARTITION * num_partitions)
        for key, index in largest_side_by_key.items()
    }
    salt_column = "_".join(["salt", *keys])
    salted_dfs = []
    for index, side in enumerate(sides):
        distributed = {
            key: n
            for key, n in salt_counts.items()
            if largest_side_by_key[key] == index
        }
        replicated = {
            key: n
            for key, n in salt_counts.items()
            if largest_side_by_key[key] != index
        }
        salt = _salt_expr(side, keys, distributed, replicated)
        salted_dfs.append(side.rows.selectExpr("*", f"{salt} AS {salt_column}"))
    return [*keys, salt_column], salted_dfs


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting any hot keys on the left side.

    If ``hot`` is omitted, hot keys are detected by sampling ``left``, which suits a stored table.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"A salted join can't be of type {how!r}: it repeats right-hand rows."
        )
    if hot is None:
        hot = find_hot_keys(left, keys)
    join_keys, (left, right) = salt_sides(keys, JoinSide(left, hot), JoinSide(right))
    return left.join(right, join_keys, how).drop(*join_keys[len(keys) :])


def _salt_expr(
    side: JoinSide,
    keys: Sequence[str],
    distributed: Mapping[int, int],
    replicated: Mapping[int, int],
) -> str:
    """Return SQL for a side's salt, given salt counts for the keys it distributes or replicates."""
    key_hash = f"xxhash64({', '.join(keys)})"

    def is_salted_key(salt_counts: Mapping[int, int]) -> str:
        return f"{key_hash} IN ({', '.join(f'{key}L' for key in salt_counts)})"

    def lookup_salt_count(salt_counts: Mapping[int, int]) -> str:
        return f"map({', '.join(f'{key}L, {n}' for key, n in salt_counts.items())})[{key_hash}]"

    salt = "0"
    if distributed:
        columns = ", ".join(side.spread_by or side.rows.columns)
        row_hash = f"hash({_row_position_expr(side.rows)}, {columns})"
        salt = f"if({is_salted_key(distributed)}, pmod({row_hash}, {lookup_salt_count(distributed)}), 0)"
    if replicated:
        all_salts = f"sequence(0, {lookup_salt_count(replicated)} - 1)"
        salt = f"explode(if({is_salted_key(replicated)}, {all_salts}, array({salt})))"
    return salt


def _row_position_expr(df: DataFrame) -> str:
    """Return SQL that separates duplicate rows and, unlike ``rand()``, is stable on task retry.

    The Parquet row index is preferred because the optimizer can push filters past it.
    """
    metadata_columns = df._jdf.queryExecution().analyzed().metadataOutput()
    if (
        metadata_columns.size() == 1
        and "row_index" in metadata_columns.head().dataType().catalogString()
    ):
        return "_metadata.row_index"
    return "spark_partition_id()"
