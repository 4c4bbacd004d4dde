"""Pack documents into training sequences of equal length and similar compute cost.

With per-document attention masking, a chunk of n tokens costs ``n + attention_weight * n**2``.
Sequences of equal length can therefore differ in cost, and a training step waits for the slowest.
Chunks are assigned longest first, each to the lowest-cost sequence with enough free space.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from roadtoll.llm.documents import text_or_empty
from roadtoll.llm.groups import isin_longs, with_copy_numbers
from roadtoll.llm.tasks import batch_by_weight, map_partitions
from roadtoll.llm.tokens import encoder
from roadtoll.llm.word_cache import ID_BYTES, pack_token_ids
from roadtoll.storage import release, stash

# Attention cost relative to all other per-token work: 1 / (6 * d_model), with d_model = 768.
ATTENTION_WEIGHT = 1 / 4608
# Per-row overhead added to the text size, so that pools of empty texts also stay small.
_ROW_BYTES = 64
# Salt a duplicated row if its copies exceed both the pool size and 1/N of all bytes, where N is
# this value. This also caps the number of hot keys at N.
CROWDED_ONE_IN = 1 << 16

_PIECE_SCHEMA = """doc_id bigint, doc_tokens bigint, start bigint, length bigint,
    sequence_id bigint, offset bigint, ids binary"""


def pack_sequences(
    docs: DataFrame,
    vocabulary: str,
    eos_id: int,
    capacity: int = 2048,
    attention_weight: float = ATTENTION_WEIGHT,
    pool_bytes: int = 1 << 20,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per chunk.

    Each document is encoded as its token ids followed by ``eos_id``, ``doc_tokens`` in total. A
    chunk holds ``length`` tokens beginning at ``start``, stored in ``ids`` as little-endian
    unsigned 32-bit integers. It is placed at ``offset`` in sequence ``sequence_id`` and adds
    ``cost`` to it. Every token belongs to exactly one chunk.

    Texts are hash-partitioned in one shuffle into pools of about ``pool_bytes``. Heavily duplicated
    rows are first salted with a copy number to avoid skew. Each pool uses the minimum number of
    sequences, so its total padding is less than one sequence. The result is independent of the
    input partitioning.

    A null or empty text is encoded as ``eos_id`` alone. A long text fills whole sequences before
    its remainder is placed. Duplicate rows are each packed. Ties go to the first sequence. Other
    columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    pooled, n_pools = assign_pools(docs, pool_bytes)
    eos_bytes = pack_token_ids([eos_id])

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        encode = encoder(vocabulary).ids
        for pool, pool_rows in groupby(rows, itemgetter(0)):
            documents = (
                (doc_id, encode(text) + eos_bytes) for _, doc_id, text in pool_rows
            )
            sequence_ids = count(pool, n_pools)
            # Long or duplicate rows can make a pool oversized, so pack it in batches.
            for batch in batch_by_weight(
                documents, 4 * pool_bytes, lambda doc: len(doc[1]) + _ROW_BYTES
            ):
                yield from _pack_pool(batch, sequence_ids, capacity, attention_weight)

    pooled = pooled.repartition("pool").sortWithinPartitions("pool", "doc_id", "text")
    chunks = map_partitions(pooled, pack_partition, _PIECE_SCHEMA)
    return chunks.withColumn("cost", _compute_cost(col("length"), attention_weight))


def assign_pools(docs: DataFrame, pool_bytes: int) -> tuple[DataFrame, int]:
    """Return each row's ``pool``, ``doc_id`` and ``text``, along with the number of pools."""
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    texts = texts.withColumn("key", xxhash64("doc_id", "text"))
    size = F.sum(octet_length("text").cast("bigint") + _ROW_BYTES)
    key_sizes = stash(
        texts.groupBy("key").agg(size.alias("size"), F.count("*").alias("rows")),
        "sizes",
    )
    total_bytes = key_sizes.select(F.sum("size")).first()[0] or 0
    hot_keys = key_sizes.where(
        f"rows > 1 AND size > {max(pool_bytes, total_bytes // CROWDED_ONE_IN)}"
    )
    hot_keys = [row.key for row in hot_keys.collect()]
    release(key_sizes)
    if hot_keys:
        salted = with_copy_numbers(texts.where(isin_longs("key", hot_keys)), "key")
        salted = salted.withColumn("key", xxhash64("key", "copy")).drop("copy")
        texts = texts.where(~isin_longs("key", hot_keys)).union(salted)
    n_pools = total_bytes // pool_bytes + 1
    return texts.select(pmod("key", n_pools).alias("pool"), "doc_id", "text"), n_pools


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Combine the output of ``pack_sequences`` into one training-ready row per sequence.

    ``ids`` is padded to ``capacity``. ``piece_lengths`` defines the attention mask boundaries, and
    ``cost`` allows sequences of similar cost to be batched into the same step.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("own"), F.sum("cost").alias("cost")
    )
    ids = aggregate("own.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(ids, capacity * ID_BYTES, lit(pack_token_ids([pad_id])))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        col("own.length").alias("piece_lengths"),
        "cost",
    )


def pack_balanced(
    lengths: Sequence[int], capacity: int, attention_weight: float
) -> list[list[tuple[int, int, int]]]:
    """Pack items into the fewest sequences and return each one's (item, start, length) chunks.

    An item is split only if it fits in no sequence. It then fills the sequence with the most free
    space, and its remainder is requeued like any other item.
    """
    sequences = [[] for _ in range(-(-sum(lengths) // capacity))]
    pending = sorted((-length, item, 0) for item, length in enumerate(lengths))
    # Items are processed longest first, so a sequence that fits one item also fits any later item.
    cost_heap = []
    space_heap = [(-capacity, 0.0, seq_idx) for seq_idx in range(len(sequences))]
    while pending:
        neg_size, item, start = heapq.heappop(pending)
        length = -neg_size
        while space_heap and (-space_heap[0][0] >= length or not cost_heap):
            neg_size, cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, seq_idx, -neg_size))
        cost, seq_idx, free_space = heapq.heappop(cost_heap)
        n_placed = min(length, free_space)
        sequences[seq_idx].append((item, start, n_placed))
        if n_placed < length:
            heapq.heappush(pending, (n_placed - length, item, start + n_placed))
        if n_placed < free_space:
            heapq.heappush(
                space_heap,
                (
                    n_placed - free_space,
                    cost + _compute_cost(n_placed, attention_weight),
                    seq_idx,
                ),
            )
    return sequences


def _compute_cost(length, attention_weight: float):
    return length + attention_weight * length * length


def _pack_pool(
    documents: Iterable[tuple[int, bytes]],
    sequence_ids: Iterator[int],
    capacity: int,
    attention_weight: float,
) -> Iterator[tuple]:
    """Yield the output rows for one pool, numbering its sequences from ``sequence_ids``."""

    def build_row(
        doc_id: int, ids: bytes, start: int, length: int, sequence_id: int, offset: int
    ) -> tuple:
        chunk_ids = ids[start * ID_BYTES : (start + length) * ID_BYTES]
        return (
            doc_id,
            len(ids) // ID_BYTES,
            start,
            length,
            sequence_id,
            offset,
            chunk_ids,
        )

    remainders, lengths = [], []
    for doc_id, ids in documents:
        n_full, remainder = divmod(len(ids) // ID_BYTES, capacity)
        for start in range(0, n_full * capacity, capacity):
            yield build_row(doc_id, ids, start, capacity, next(sequence_ids), 0)
        if remainder:
            remainders.append((doc_id, ids, n_full * capacity))
            lengths.append(remainder)
    for chunks in pack_balanced(lengths, capacity, attention_weight):
        sequence_id, offset = next(sequence_ids), 0
        for item, start, length in chunks:
            doc_id, ids, remainder_start = remainders[item]
            yield build_row(
                doc_id, ids, remainder_start + start, length, sequence_id, offset
            )
            offset += length
