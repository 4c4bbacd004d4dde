"""Remove passages repeated anywhere in a corpus, using sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words. Its *anchor* (minimizer) is the smallest hash of
its word n-grams, so identical windows have the same anchor. Adjacent windows usually share an
anchor and together form a *segment* of text.

1. Split every document into segments and count anchors across the corpus. A segment whose anchor
   occurs only once cannot contain a repeated window, so its text need not be shuffled.
2. Partition segments by anchor, which identifies the only shard whose passages they can contain.
3. In each shard, confirm repeated passages by comparing the actual words, compile them into an
   automaton, and stream the segments through it to locate every occurrence.
4. Salt hot anchors across multiple shards. Each of these shards emits its distinct windows, and
   steps 2 and 3 are repeated on them so that duplicates in different shards are still found.

Hashes only determine where text is compared, so the result is exact.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_set,
    inline,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from roadtoll.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_stored,
    with_doc_key,
    select_key_and_bytes,
    split_words,
    text_or_empty,
    unpack_row,
)
from roadtoll.llm.groups import with_group_totals
from roadtoll.llm.hashing import ngram_hashes, string_hashes
from roadtoll.llm.spans import merge_spans
from roadtoll.llm.tasks import batch_by_weight, map_partitions, make_struct_udf
from roadtoll.storage import release, stash, materialize_and_clean_shuffle

_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])
_SPAN_COLUMNS = ("first_word", "end_word", "anchor", "group_size")
_REMOVAL_SCHEMA = """text binary, n_words bigint, n_removed bigint,
    removed array<struct<first_word: int, end_word: int>>"""


class _Segment(NamedTuple):
    anchor: int
    # Salt that selects one of the anchor's shards; None if the anchor has only one shard.
    share: int | None
    doc: int
    digest: int
    first_word: int
    text: str


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, shard_stretches: int = 2048
) -> DataFrame:
    """Remove every run of ``window`` words that occurs more than once in ``docs``.

    Words are split on ASCII whitespace. All occurrences are removed, including the first, and
    repeats within a document count. Replaces ``text`` with the remaining text, preserving its
    whitespace. Adds ``n_words`` (the input word count), ``n_removed``, and the ``removed`` word
    spans (zero-based, end-exclusive).

    Null, empty and short texts are unchanged. A duplicate row counts as another occurrence of its
    text. ``shard_stretches`` is the number of segments per shard; it controls the automaton size
    and doesn't affect the result.
    """
    if window < 1 or shard_stretches < 8:
        raise ValueError(
            "A window needs at least one word, and a shard at least eight stretches."
        )
    spans = _find_repeated_spans(select_key_and_bytes(docs), window, shard_stretches)
    remove_udf = make_struct_udf(docs.sparkSession, _remove_spans, _REMOVAL_SCHEMA)
    joined = join_stored(with_doc_key(docs), spans)
    return unpack_row(
        joined.select(
            "row",
            remove_udf(text_or_empty("row.text").cast("binary"), "spans").alias("cut"),
        ),
        text=coalesce(col("cut.text").cast("string"), "row.text"),
        **{name: col("cut")[name] for name in ("n_words", "n_removed", "removed")},
    )


def keep_at_most_two_copies(texts: DataFrame) -> DataFrame:
    """Keep at most two rows per document key, enough to detect that the whole text is repeated.

    Further duplicates would go to the same shards without adding information; they receive their
    spans through the join on the key. Spark also applies the limit per task, before the shuffle.
    """
    copy_number = row_number().over(Window.partitionBy(*DOC_KEY).orderBy(*DOC_KEY))
    return texts.withColumn("copy", copy_number).where("copy <= 2").drop("copy")


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_stretches: int
) -> DataFrame:
    """Materialize the word ``spans`` that exactly cover each document's repeated windows."""
    anchor_spans = stash(_compute_anchor_spans(texts, window), "anchors")
    salt_cols = [*DOC_KEY, "first_word"]
    shared_anchors = with_group_totals(
        anchor_spans, ["anchor"], salt_cols, weight=col("weight"), min_size=2
    )
    shared_anchors = shared_anchors.groupBy(*DOC_KEY).agg(
        collect_set(struct(*_SPAN_COLUMNS)).alias("places")
    )
    shared_anchors = materialize_and_clean_shuffle(shared_anchors, "shared_anchors")
    release(anchor_spans)
    segments = _with_span_text(shared_anchors, keep_at_most_two_copies(texts))
    pass_results = []
    while True:
        scanned = materialize_and_clean_shuffle(
            _scan_shards(segments, window, shard_stretches), "occurrences"
        )
        release(shared_anchors)
        pass_results.append(scanned)
        pending_windows = scanned.where("text IS NOT NULL").withColumn(
            "anchor", xxhash64("text")
        )
        if pending_windows.isEmpty():
            break
        segments = with_group_totals(pending_windows, ["anchor"], salt_cols, min_size=2)
    occurrences_by_doc = (
        reduce(DataFrame.union, pass_results).where("text IS NULL").groupBy(*DOC_KEY)
    )
    spans = occurrences_by_doc.agg(
        collect_set(array("first_word", "end_word")).alias("spans")
    )
    spans = materialize_and_clean_shuffle(spans, "spans")
    release(*pass_results)
    return spans


def _compute_anchor_spans(texts: DataFrame, window: int) -> DataFrame:
    """Compute each segment's ``anchor`` and span; ``weight`` is 2 if it may repeat internally."""
    ngram_size = (window + 3) // 4

    def split_segments(text: bytes) -> tuple:
        words = text.split()
        if len(words) < window:
            return [], [], [], []
        ngrams = ngram_hashes(string_hashes(words), ngram_size)
        anchors = _running_minimum(ngrams, window - ngram_size + 1)
        # Repetitive text can keep one anchor indefinitely, so split long runs at fixed intervals.
        positions = np.arange(len(anchors))
        is_new_anchor = np.concatenate(([True], anchors[1:] != anchors[:-1]))
        starts = np.flatnonzero(
            (positions - np.maximum.accumulate(positions * is_new_anchor)) % window == 0
        )
        ends = np.append(starts[1:], len(anchors)) + window - 1
        anchors, ngrams = anchors[starts], np.sort(ngrams)
        anchor_counts = ngrams.searchsorted(anchors, "right") - ngrams.searchsorted(
            anchors
        )
        return anchors.view(np.int64), starts, ends, np.minimum(anchor_counts, 2)

    columns = ("anchor", "first_word", "end_word", "weight")
    schema = ", ".join(f"{name} array<bigint>" for name in columns)
    return (
        texts.select(
            *DOC_KEY,
            make_struct_udf(texts.sparkSession, split_segments, schema)("text").alias(
                "cut"
            ),
        )
        .select(*DOC_KEY, "cut.*")
        .select(*DOC_KEY, inline(arrays_zip(*columns)))
    )


def _running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _with_span_text(anchor_spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Explode ``places`` into one row per span, with its space-joined words as ``text``."""
    words = split_words(col("text").cast("string"), r"[\x20\x09-\x0D]+")
    span_words = F.slice(
        "words", col("first_word") + 1, col("end_word") - col("first_word")
    )
    return (
        join_stored(texts, anchor_spans, "inner")
        .select(*DOC_KEY, "places", words.alias("words"))
        .select(*DOC_KEY, "words", inline("places"))
        .select(*DOC_KEY, *_SPAN_COLUMNS, array_join(span_words, " ").alias("text"))
    )


def _scan_shards(segments: DataFrame, window: int, shard_stretches: int) -> DataFrame:
    """Return each shard's occurrences (null ``text``) and windows for the next pass (non-null)."""

    def scan_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        groups = (
            batch
            for _, group in groupby(
                map(_Segment._make, rows), lambda segment: segment[:2]
            )
            for batch in batch_by_weight(group, shard_stretches)
        )
        for shard in batch_by_weight(groups, shard_stretches, len):
            yield from _locate_occurrences(shard, window)
            for group in shard:
                if group[0].share is not None:
                    yield from _distinct_windows(group, window)

    n_shards = ceil(col("group_size") / shard_stretches)
    salt = pmod(xxhash64(*DOC_KEY, "first_word"), n_shards)
    partitioned = (
        segments.withColumn("share", when(n_shards > 1, salt))
        .select(*_Segment._fields)
        .repartition("anchor", "share")
        .sortWithinPartitions("anchor", "share")
    )
    schema = f"{DOC_KEY_SCHEMA}, first_word bigint, end_word bigint, text string"
    return map_partitions(partitioned, scan_partition, schema)


def _sliding_windows(words: Sequence[str], window: int) -> Iterator[tuple[int, str]]:
    for start in range(len(words) - window + 1):
        yield start, " ".join(words[start : start + window])


def _confirm_repeated_passages(group: Sequence[_Segment], window: int) -> Iterator[str]:
    """Yield passages repeated among one anchor's segments, covering all repeated windows."""
    text_counts = Counter(segment.text for segment in group)
    yield from (text for text, count in text_counts.items() if count > 1)
    if len(text_counts) == 1 and len(group) > 1:
        return
    first_seen = {}
    for text_idx, text in enumerate(text_counts):
        # Merge windows into a passage only if they were also contiguous where first seen.
        words, spans_by_source = text.split(" "), defaultdict(list)
        for start, window_text in _sliding_windows(words, window):
            source_idx, source_start = first_seen.setdefault(
                window_text, (text_idx, start)
            )
            if (source_idx, source_start) != (text_idx, start):
                spans_by_source[source_idx, source_start - start].append(
                    (start, start + window)
                )
        for spans in spans_by_source.values():
            yield from (" ".join(words[start:end]) for start, end in merge_spans(spans))


def _locate_occurrences(
    shard: Sequence[Sequence[_Segment]], window: int
) -> Iterator[tuple]:
    automaton = ahocorasick.Automaton()
    for group in shard:
        for passage in _confirm_repeated_passages(group, window):
            automaton.add_word(f" {passage} ", passage.count(" ") + 1)
    if not len(automaton):
        return
    automaton.make_automaton()
    spans_by_text = {}
    for segment in (segment for group in shard for segment in group):
        if segment.text not in spans_by_text:
            padded = f" {segment.text} "
            matches = (
                (padded.count(" ", 0, pos), n_words)
                for pos, n_words in automaton.iter(padded)
            )
            spans_by_text[segment.text] = merge_spans(
                (end - n_words, end) for end, n_words in matches
            )
        for start, end in spans_by_text[segment.text]:
            offset = segment.first_word
            yield segment.doc, segment.digest, offset + start, offset + end, None


def _distinct_windows(group: Sequence[_Segment], window: int) -> Iterator[tuple]:
    seen = set()
    for segment in {segment.text: segment for segment in group}.values():
        for offset, window_text in _sliding_windows(segment.text.split(" "), window):
            if window_text not in seen:
                seen.add(window_text)
                start = segment.first_word + offset
                yield segment.doc, segment.digest, start, start + window, window_text


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple:
    if not spans:
        return None, len(text.split()), 0, []
    is_space = np.concatenate(([True], _IS_SPACE[np.frombuffer(text, np.uint8)]))
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    removed_spans = merge_spans(spans)
    retained_parts = []
    pos = 0
    for start, end in removed_spans:
        retained_parts.append(text[pos : word_offsets[start]])
        pos = word_offsets[end]
    remaining_text = b"".join([*retained_parts, text[pos:]])
    return (
        remaining_text,
        len(word_offsets) - 1,
        sum(end - start for start, end in removed_spans),
        removed_spans,
    )
