"""Range-partition a corpus into sorted shards of nearly equal byte size using histogram sort.

Each round computes exact byte totals between candidate key boundaries on a narrow table of keys and
sizes, then refines the histogram wherever a shard's target end offset isn't yet near a boundary.
Texts are shuffled only once, after all boundaries are known. Uses only built-in Spark functions.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)

from roadtoll.llm.documents import text_or_empty, unpack_row
from roadtoll.llm.groups import isin_longs, get_shuffle_partitions, with_copy_numbers
from roadtoll.storage import release, stash

PROBES_PER_SPLITTER = 64
# Using more ranges than partitions reduces skew when the ranges are hash-partitioned.
RANGES_PER_PARTITION = 8
# A key's low bits come from the id, so that a boundary can split a large group of duplicate texts.
_ID_BITS = (1 << 20) - 1


class _KeyRange(NamedTuple):
    """Key bounds, row count and byte size of the documents between two adjacent boundaries."""

    lowest: int
    highest: int
    rows: int
    size: int


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.005, seed: int = 0
) -> DataFrame:
    """Add ``size`` and the zero-based ``shard`` and ``slot`` (position in the shard) to ``docs``.

    The size is the text's UTF-8 byte length plus one, so a null or empty text has size 1. Documents
    are sorted by a seeded hash of their text, which mixes sources and keeps identical texts
    together, and then by id. Each shard's size is within ``tolerance`` of the mean, unless a single
    document is too large for that; the boundary then falls on its nearer side, and a shard may be
    empty. Rows with the same id and text are salted with a copy number if they span a shard
    boundary or would overload one task. The result is independent of the input partitioning.

    Each shard is sorted as multiple key ranges in separate tasks. The histogram provides each
    range's row offset, so slots are contiguous without any task reading a whole shard.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError(
            "There must be at least one shard, and the tolerance can't be negative."
        )
    text_hash = xxhash64(lit(seed), text_or_empty()).bitwiseAND(~_ID_BITS)
    keyed_df = docs.select(
        text_hash.bitwiseOR(xxhash64("doc_id").bitwiseAND(_ID_BITS)).alias("key"),
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        struct("*").alias("row"),
    )
    keys_df = stash(keyed_df.drop("row"), "shard_keys")
    ranges, splitters, hot_keys = _compute_boundaries(keys_df, n_shards, tolerance)
    if hot_keys:
        is_hot_key = isin_longs("key", hot_keys)
        salted_key = col("key").bitwiseXOR(col("copy").bitwiseAND(_ID_BITS))
        salted_df = with_copy_numbers(keyed_df.where(is_hot_key), "key")
        salted_df = salted_df.withColumn("key", salted_key).drop("copy")
        keyed_df = keyed_df.where(~is_hot_key).union(salted_df)
        salted_keys_df = stash(salted_df.drop("row"), "shard_keys")
        all_keys_df = keys_df.where(~is_hot_key).union(salted_keys_df)
        ranges, splitters, _ = _compute_boundaries(all_keys_df, n_shards, tolerance)
        release(salted_keys_df)
    release(keys_df)

    shard_ids = []
    slot_offsets = []
    shard_row_counts = [0] * n_shards
    for key_range in ranges:
        shard_ids.append(shard := bisect_right(splitters, key_range.lowest))
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += key_range.rows
    window = Window.partitionBy("range").orderBy(
        "key", "row.doc_id", xxhash64("row.text")
    )
    return unpack_row(
        keyed_df.withColumn("range", _range_index([r.lowest for r in ranges[1:]])),
        size=col("size"),
        shard=get(_array_literal(shard_ids), "range").cast("int"),
        slot=get(_array_literal(slot_offsets), "range") + row_number().over(window) - 1,
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, **kwargs) -> None:
    """Write ``assign_shards`` output to a new Parquet table at ``path``, partitioned by shard."""
    sharded_df = assign_shards(docs, n_shards, **kwargs).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.parquet(path, partitionBy="shard")


def _compute_boundaries(
    keys_df: DataFrame, n_shards: int, tolerance: float
) -> tuple[list[_KeyRange], list[int], set[int]]:
    """Return the key ranges to sort, the shard splitters and the hot keys that need salting."""
    ranges = _build_histogram(keys_df, [])
    total_size = sum(r.size for r in ranges)
    target_offsets = [
        total_size * i / n_shards for i in range(1, n_shards) if total_size
    ]
    max_error = tolerance * total_size / n_shards / 2
    ranges = _refine_ranges(
        keys_df,
        ranges,
        lambda hist: _find_unresolved_ranges(hist, target_offsets, max_error),
    )
    splitters = _choose_splitters(ranges, target_offsets)
    target_size = (
        total_size // (RANGES_PER_PARTITION * get_shuffle_partitions(keys_df)) + 1
    )
    ranges = _refine_ranges(
        keys_df, ranges, lambda hist: _find_oversized_ranges(hist, target_size)
    )
    unsplit = [
        *_find_unresolved_ranges(ranges, target_offsets, max_error),
        *_find_oversized_ranges(ranges, target_size),
    ]
    return ranges, splitters, {r.lowest for r, _ in unsplit if r.rows > 1}


def _build_histogram(keys_df: DataFrame, boundaries: Sequence[int]) -> list[_KeyRange]:
    """Return the non-empty ranges between sorted boundaries (at most ``len(boundaries) + 1``)."""
    stats_df = keys_df.groupBy(_range_index(boundaries).alias("range")).agg(
        F.min("key"), F.max("key"), count("*"), F.sum("size")
    )
    return sorted(_KeyRange(*row[1:]) for row in stats_df.collect())


def _refine_ranges(
    keys_df: DataFrame,
    ranges: list[_KeyRange],
    select_splits: Callable[[list[_KeyRange]], Iterable[tuple[_KeyRange, int]]],
) -> list[_KeyRange]:
    """Apply the (range, subrange count) splits from ``select_splits`` until none is possible."""
    while probes := {
        key_range.lowest + 1 + (key_range.highest - key_range.lowest) * i // n_subranges
        for key_range, n_subranges in select_splits(ranges)
        if key_range.lowest < key_range.highest
        for i in range(1, n_subranges)
    }:
        ranges = _build_histogram(
            keys_df, sorted(probes.union(r.lowest for r in ranges))
        )
    return ranges


def _find_unresolved_ranges(
    ranges: list[_KeyRange], target_offsets: Sequence[float], max_error: float
) -> Iterable[tuple[_KeyRange, int]]:
    offsets = [0, *accumulate(r.size for r in ranges)]
    for target in target_offsets:
        i = bisect_right(offsets, target) - 1
        if min(target - offsets[i], offsets[i + 1] - target) > max_error:
            yield ranges[i], PROBES_PER_SPLITTER


def _find_oversized_ranges(
    ranges: list[_KeyRange], target_size: int
) -> Iterable[tuple[_KeyRange, int]]:
    return ((r, 2 * r.size // target_size) for r in ranges if r.size > 4 * target_size)


def _choose_splitters(
    ranges: list[_KeyRange], target_offsets: Sequence[float]
) -> list[int]:
    """Return the start key of each shard after the first: the boundary nearest its target offset."""
    offsets = [0, *accumulate(r.size for r in ranges)]
    splitters = []
    for target in target_offsets:
        i = bisect_right(offsets, target) - 1
        split_before = target - offsets[i] <= offsets[i + 1] - target
        splitters.append(ranges[i].lowest if split_before else ranges[i].highest + 1)
    return sorted(splitters)


def _range_index(boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries less than or equal to the row's ``key``, using binary search."""
    sorted_keys = _array_literal(boundaries)
    steps = [1 << power for power in reversed(range(len(boundaries).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        can_advance = get(sorted_keys, index + step - 1) <= col("key")
        return when(can_advance, index + step).otherwise(index)

    return aggregate(_array_literal(steps).cast("array<int>"), lit(0), advance)


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from one JSON string, since creating a Column per element is slow."""
    return from_json(lit(str(list(values))), "array<bigint>")
