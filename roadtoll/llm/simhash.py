"""Near-duplicate detection with SimHash, pruning candidate pairs by the pigeonring principle.

To find fingerprints within Hamming distance t, the bits are split into t + 1 segments arranged in a
ring. For any such pair there is a segment from which every chain of l consecutive segments differs
in at most l * t / (t + 1) bits (Qin and Xiao, "Pigeonring", 2018). The first segment of that chain
must match exactly, so it serves as the bucket key. Within a bucket, longer chains prune candidate
pairs before the full Hamming distance check, and only a spanning forest of the edges is kept.

Buckets too large for one task are split recursively by the same rule, applied to the bits on which
their members may still differ. No match is lost, and task size doesn't grow with the corpus.
"""

from collections.abc import Iterator
from functools import cache, reduce
from itertools import accumulate, islice, repeat
from operator import or_

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct
from xxhash import xxh64_intdigest

from roadtoll.llm.documents import DOC_KEY, with_doc_key, text_or_empty
from roadtoll.llm.groups import join_lookup, with_group_totals
from roadtoll.llm.tasks import map_partitions, make_struct_udf
from roadtoll.operators.components import find_component_representatives
from roadtoll.storage import release, stash

SHINGLE_WORDS = 3
MAX_BITS = 3
BUCKET_LIMIT = 1024
# Bits are counted in blocks of this many shingles, since unpacking a hash takes one byte per bit.
BLOCK_SHINGLES = 1 << 15
_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id``.

    Fingerprints within Hamming distance ``max_bits`` are connected, and ``component_id`` is the
    minimum id in the connected component; it is null only if every id in the component is null.
    Null texts and texts without words have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved, and other columns are ignored. ``bucket_limit`` bounds per-task memory and
    doesn't affect the result.
    """
    groups_df = _assign_duplicate_groups(docs, shingle_words, max_bits, bucket_limit)
    return groups_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep exactly one row, with the minimum id, from each group of ``near_duplicate_groups``."""
    groups_df = _assign_duplicate_groups(docs, shingle_words, max_bits, BUCKET_LIMIT)
    representatives_df = (
        groups_df.where("doc = leader.doc AND digest = leader.digest")
        .select(*DOC_KEY)
        .distinct()
    )
    # Deduplicating first reduces rows map-side, and the join reuses the same shuffle.
    return (
        with_doc_key(docs)
        .dropDuplicates(DOC_KEY)
        .join(representatives_df, DOC_KEY)
        .select("row.*")
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the word shingles.

    ASCII letters are lowercased, and a text shorter than a shingle is treated as a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.uint32)
    for start in range(0, len(hashes), BLOCK_SHINGLES):
        bits = np.unpackbits(hashes[start : start + BLOCK_SHINGLES].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    max_bits: int = MAX_BITS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Given distinct ``fingerprint`` values, return the ``component`` of each that has a match."""
    if max_bits < 0 or bucket_limit < 1 << max_bits:
        raise ValueError(
            "max_bits can't be negative, and a bucket must hold 2 ** max_bits values."
        )
    # `ring` is a mask of the bits in which a fingerprint may differ from others in its bucket.
    oversized_df, rings, level_dfs = (
        fingerprints_df.selectExpr("fingerprint", "-1L AS ring"),
        [-1],
        [],
    )
    while rings:
        level_dfs.append(
            stash(_assign_buckets(oversized_df, rings, max_bits), "buckets")
        )
        oversized_df = level_dfs[-1].where(col("group_size") > bucket_limit)
        oversized_df = oversized_df.selectExpr("fingerprint", "rest AS ring").distinct()
        rings = [row.ring for row in oversized_df.select("ring").distinct().collect()]

    def find_edges(buckets: Iterator[tuple]) -> Iterator[tuple[int, int]]:
        for ring, start, _, members in buckets:
            values = np.array(members, np.int64)
            yield from _spanning_edges(
                values, *_find_close_pairs(values, ring, start, max_bits)
            )

    bucket_dfs = [
        level_df.where(col("group_size") <= bucket_limit)
        .groupBy("ring", "start", "shared_bits")
        .agg(collect_list("fingerprint").alias("members"))
        for level_df in level_dfs
    ]
    edges_df = map_partitions(
        reduce(DataFrame.union, bucket_dfs), find_edges, "a bigint, b bigint"
    )
    components_df = find_component_representatives(edges_df)
    release(*level_dfs)
    return components_df.selectExpr("node AS fingerprint", "leader AS component")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_bits: int, bucket_limit: int
) -> DataFrame:
    """Return each document's key, id, fingerprint and ``leader`` (representative's key and id)."""
    fingerprint_udf = make_struct_udf(
        docs.sparkSession,
        lambda text: (fingerprint(text, shingle_words),),
        "value bigint",
    )
    fingerprints_df = with_doc_key(docs).select(
        *DOC_KEY,
        col("row.doc_id").cast("bigint").alias("doc_id"),
        fingerprint_udf(text_or_empty("row.text").cast("binary"))["value"].alias(
            "fingerprint"
        ),
    )
    fingerprints_df = stash(fingerprints_df, "fingerprints")
    # Exact duplicates share a fingerprint, so they collapse to one row before clustering.
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(struct(*DOC_KEY, "doc_id")).alias("first")
    )
    distinct_df = stash(distinct_df, "distinct_fingerprints")
    clustered_df = distinct_df.join(
        cluster_fingerprints(distinct_df, max_bits, bucket_limit), "fingerprint"
    )
    component_min_df = with_group_totals(
        clustered_df, ["component"], ["fingerprint"], least=col("first")
    )
    representatives_df = distinct_df.join(
        component_min_df.select("fingerprint", "group_least"), "fingerprint", "left"
    )
    representatives_df = representatives_df.selectExpr(
        "fingerprint", "coalesce(group_least, first) AS leader"
    )
    return join_lookup(fingerprints_df, representatives_df, ["fingerprint"], DOC_KEY)


def _assign_buckets(df: DataFrame, rings: list[int], max_bits: int) -> DataFrame:
    """Assign each fingerprint to one bucket per segment of its ring, dropping singleton buckets."""

    def format_remaining_masks(ring: int) -> str:
        return ", ".join(
            f"{ring & ~segment}L" for segment in _segment_masks(ring, max_bits + 1)
        )

    # Rings are subdivisions of the 64 bits, so their number is bounded regardless of corpus size.
    map_entries = ", ".join(
        f"{ring}L, array({format_remaining_masks(ring)})" for ring in rings
    )
    bucketed_df = df.selectExpr(
        "*", f"posexplode(map({map_entries})[ring]) AS (start, rest)"
    )
    bucketed_df = bucketed_df.withColumn("shared_bits", expr("fingerprint & ~rest"))
    return with_group_totals(
        bucketed_df, ["ring", "start", "shared_bits"], ["fingerprint"], min_size=2
    )


def _segment_masks(ring: int, n_segments: int) -> list[int]:
    """Split the set bits of ``ring`` into ``n_segments`` nearly equal runs, as signed masks."""
    bits = np.int64(1) << np.arange(64)
    return [
        int(np.bitwise_or.reduce(run))
        for run in np.array_split(bits[bits & ring != 0], n_segments)
    ]


@cache
def _chain_budgets(ring: int, start: int, max_bits: int) -> list[tuple[int, int]]:
    """Return the mask and maximum Hamming distance of each chain beginning at ``start``.

    The single-segment chain and the full ring are excluded.
    """
    segments = _segment_masks(ring, max_bits + 1)
    chains = enumerate(accumulate(segments[start:] + segments[:start], or_), 1)
    return [(mask, length * max_bits // len(segments)) for length, mask in chains][1:-1]


def _find_close_pairs(
    values: np.ndarray, ring: int, start: int, max_bits: int
) -> np.ndarray:
    """Return a bucket's index pairs that pass every chain filter and the full Hamming check."""
    indices = np.arange(len(values))
    pairs = np.array(np.nonzero(indices[:, None] < indices))
    diff_bits = values[pairs[0]] ^ values[pairs[1]]
    for mask, max_distance in [*_chain_budgets(ring, start, max_bits), (-1, max_bits)]:
        is_close = np.bitwise_count((diff_bits & mask).view(np.uint64)) <= max_distance
        pairs = pairs[:, is_close]
        diff_bits = diff_bits[is_close]
        if not len(diff_bits):
            break
    return pairs


def _spanning_edges(
    values: np.ndarray, a: np.ndarray, b: np.ndarray
) -> list[tuple[int, int]]:
    """Reduce the index pairs to a forest of (value, root) edges with the same connectivity."""
    if not len(a):
        return []
    parent = np.arange(len(values))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return [
        edge
        for edge in zip(values.tolist(), values[parent].tolist())
        if edge[0] != edge[1]
    ]
