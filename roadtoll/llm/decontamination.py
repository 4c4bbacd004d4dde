"""Detect benchmark contamination in documents using approximate word-level matching.

An item that allows k edits is split into k + 1 segments. Each edit affects at most one segment, so
any match contains at least one segment unchanged. Segments are looked up by hash, and the words
around each hit are verified with Myers' bit-parallel edit distance. No match within the edit limit
is missed, and since verification compares the actual words, hash collisions only cost time.
"""

import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from roadtoll.llm.documents import (
    DOC_KEY,
    join_stored,
    with_doc_key,
    text_or_empty,
    unpack_row,
)
from roadtoll.llm.hashing import ngram_hashes, string_hashes
from roadtoll.llm.spans import merge_spans
from roadtoll.llm.tasks import make_struct_udf
from roadtoll.storage import release, stash

# Longer segments are looked up by prefix, which limits the n-gram lengths hashed per document.
SEED_WORDS = 8
# Per-item overhead added to the text size, so that blocks of short items also stay small.
_BYTES_PER_ITEM = 64
_WORD = re.compile(r"\w+")
_LEAKS_SCHEMA = "leaks array<struct<item_id: bigint, distance: int, end_word: int>>"


def find_benchmark_items(
    docs: DataFrame,
    benchmark_df: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Add a ``leaks`` array, sorted by item, and a ``contaminated`` flag to ``docs``.

    ``benchmark_df`` has ``item_id`` and ``text`` columns. Texts are compared word by word, ignoring
    case, punctuation and Unicode form. An item of n words counts as leaked if its word-level edit
    distance to a passage of the document is at most ``error_rate * n``. Each leak records the
    ``item_id``, the minimum ``distance``, and the ``end_word`` of the first passage at that distance.

    Null items and items shorter than ``min_words`` are ignored, since they would match by chance.
    Items are deduplicated. Null and empty documents never match; each row is checked independently.

    Items are broadcast in blocks of about ``block_bytes``, and each block's index takes about twice
    that much memory. The documents are scanned once per block. With multiple blocks, they are joined
    once to merge the results; with a single block, they are not shuffled.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "The error rate must be from 0 to under 1, and min_words at least 1."
        )
    items_df = benchmark_df.select(
        col("item_id").cast("bigint"), text_or_empty().alias("text")
    ).distinct()
    total_bytes = items_df.select(
        F.sum(octet_length("text") + _BYTES_PER_ITEM)
    ).first()[0]
    num_blocks = (total_bytes or 0) // block_bytes + 1

    def find_block_leaks(block_id: int) -> Column:
        block_items = items_df.where(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        ).collect()
        return _build_leaks_column(
            docs.sparkSession, ItemMatcher(block_items, error_rate, min_words)
        )

    keyed_df = with_doc_key(docs).withColumn("leaks", find_block_leaks(0))
    if num_blocks > 1:
        pass_dfs = (
            with_doc_key(docs).select(*DOC_KEY, find_block_leaks(i).alias("more"))
            for i in range(1, num_blocks)
        )
        keyed_df = join_stored(keyed_df, _merge_pass_results(pass_dfs))
        keyed_df = keyed_df.withColumn(
            "leaks", concat("leaks", coalesce("more", F.array()))
        )
    leaks = sort_array(array_distinct("leaks"))
    return unpack_row(keyed_df, leaks=leaks, contaminated=size("leaks") > 0)


def _merge_pass_results(pass_dfs: Iterable[DataFrame]) -> DataFrame:
    """Run the passes sequentially and materialize one row of leaks per contaminated document."""
    leak_dfs = [
        stash(df.select(*DOC_KEY, explode("more").alias("leak")), "leaks")
        for df in pass_dfs
    ]
    merged_df = (
        reduce(DataFrame.union, leak_dfs)
        .groupBy(*DOC_KEY)
        .agg(collect_set("leak").alias("more"))
    )
    merged_df = stash(merged_df, "leaks")
    release(*leak_dfs)
    return merged_df


def _build_leaks_column(spark: SparkSession, matcher: "ItemMatcher") -> Column:
    broadcast_matcher = spark.sparkContext.broadcast(matcher)
    match_udf = make_struct_udf(
        spark,
        lambda text: (list(broadcast_matcher.value.matches(text)),),
        _LEAKS_SCHEMA,
    )
    return match_udf(text_or_empty("row.text"))["leaks"]


def normalize_words(text: str) -> list[bytes]:
    """Tokenize text into NFKC-normalized, case-folded words, encoded as UTF-8."""
    return (
        " ".join(_WORD.findall(unicodedata.normalize("NFKC", text).casefold()))
        .encode()
        .split()
    )


class ItemMatcher:
    """Matches one block of items against text. Seeds are indexed in arrays sorted by hash."""

    def __init__(
        self, items: Iterable[tuple[int, str]], error_rate: float, min_words: int
    ):
        exact_rate = Fraction(str(error_rate))
        self._items, self._seed_lengths = [], set()
        seed_hashes = array("Q")
        seed_locations = array("i")
        for item_id, text in items:
            if len(words := normalize_words(text)) >= min_words:
                max_edits = int(exact_rate * len(words))
                for offset, length, seed_hash in _generate_seeds(words, max_edits + 1):
                    seed_hashes.append(seed_hash)
                    seed_locations.extend((len(self._items), offset))
                    self._seed_lengths.add(length)
                self._items.append((item_id, b" ".join(words), max_edits))
        order = np.argsort(seed_hashes)
        self._seeds = np.array(seed_hashes)[order]
        self._places = np.reshape(seed_locations, (-1, 2))[order]
        # Prefilter on the high bits of the seed hashes so that most n-grams skip the binary search.
        self._shift = 64 - max(len(seed_hashes).bit_length() + 3, 18)
        self._marked = np.zeros(1 << 64 - self._shift, bool)
        self._marked[self._seeds >> self._shift] = True

    def matches(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield the id, edit distance and end position of each item matched within its edit limit."""
        if not self._items:
            return
        words = normalize_words(text)
        for item_index, starts in self._piece_hits(words).items():
            item_id, item_text, max_edits = self._items[item_index]
            item_words = item_text.split()
            spans = merge_spans(
                (max(start - max_edits, 0), start + len(item_words) + max_edits)
                for start in starts
            )
            spans = [
                span
                for span in spans
                if _count_missing_words(item_words, words[slice(*span)]) <= max_edits
            ]
            if spans:
                distance, end = min(
                    _find_closest_passage(item_words, words, *span) for span in spans
                )
                if distance <= max_edits:
                    yield item_id, distance, end

    def _piece_hits(self, words: Sequence[bytes]) -> dict[int, set[int]]:
        """Map each item with a seed hit to its candidate start positions, assuming no edits."""
        word_hashes = string_hashes(words)
        starts = defaultdict(set)
        for length in self._seed_lengths:
            ngrams = ngram_hashes(word_hashes, length)
            if len(candidates := self._marked[ngrams >> self._shift].nonzero()[0]):
                bounds = (
                    self._seeds.searchsorted(ngrams[candidates], side)
                    for side in ("left", "right")
                )
                hits = np.column_stack([candidates, *bounds])
                for position, low, high in hits[hits[:, 1] < hits[:, 2]].tolist():
                    for item_index, offset in self._places[low:high].tolist():
                        starts[item_index].add(position - offset)
        return starts


def _generate_seeds(
    item_words: Sequence[bytes], num_segments: int
) -> Iterator[tuple[int, int, int]]:
    """Split an item into near-equal segments and yield the offset, length and hash of each seed."""
    boundaries = [len(item_words) * i // num_segments for i in range(num_segments + 1)]
    lengths = [min(end - start, SEED_WORDS) for start, end in pairwise(boundaries)]
    word_hashes = string_hashes(item_words)
    ngrams_by_length = {
        length: ngram_hashes(word_hashes, length).tolist() for length in set(lengths)
    }
    return (
        (start, length, ngrams_by_length[length][start])
        for start, length in zip(boundaries, lengths)
    )


def _count_missing_words(item_words: Sequence[bytes], passage: Sequence[bytes]) -> int:
    """Count the item's words missing from the passage, a lower bound on the edit distance."""
    return len(item_words) - sum(map(set(passage).__contains__, item_words))


def _find_closest_passage(
    item_words: list[bytes], words: list[bytes], start: int, end: int
) -> tuple[int, int]:
    """Return the edit distance and end position of the item's best match in ``words[start:end]``.

    Each column of the distance matrix is encoded as two bit vectors of positive and negative
    vertical deltas (Myers, "A fast bit-vector algorithm for approximate string matching", 1999).
    """
    match_masks = defaultdict(int)
    for position, word in enumerate(item_words):
        match_masks[word] |= 1 << position
    full_mask = (1 << len(item_words)) - 1
    high_bit = 1 << len(item_words) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(item_words)
    best = distance, start
    for position, word in enumerate(words[start:end], start + 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (distance, position))
    return best
