"""Deduplicate blocks of lines that a document shares with an earlier document.

Documents that share a line hash are paired, each pair is aligned with patience diff, and the
aligned blocks are deleted from the later document. A document is paired only with the *first*
document containing each of its lines, so the pair count is linear in the number of lines rather
than quadratic in the size of a duplicate group. Paired documents are always aligned in full. Long
documents are also aligned in overlapping sections to detect blocks that have moved far.

Rare lines are processed first, since they indicate real overlap and one alignment covers all lines
of a pair. The remaining shared lines are frequent: boilerplate, or lines from a large duplicate
group. They are paired in a second pass, so a duplicate is never missed just because it is frequent.
Only hashes are joined and aligned; the texts are moved once, to apply the deletions.
"""

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from roadtoll.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_stored,
    with_doc_key,
    select_key_and_bytes,
    text_or_empty,
    unpack_row,
)
from roadtoll.llm.groups import join_lookup, with_group_totals
from roadtoll.llm.hashing import string_hashes
from roadtoll.llm.patience import align
from roadtoll.llm.tasks import map_partitions
from roadtoll.storage import release, materialize_and_clean_shuffle

SECTION_LINES = 256
# Lines of context included on each side of a section during alignment.
CONTEXT_LINES = 64
# A line repeated within its document also gets a signature over this many lines, starting there.
RUN_LINES = 8

# ``whole`` is the ``first_line`` of the section that contains the entire document.
_SECTION_KEY = [*DOC_KEY, "first_line", "whole"]
_EARLIER_SECTION_KEY = [f"earlier_{column}" for column in _SECTION_KEY]
_SECTION_SCHEMA = f"""{DOC_KEY_SCHEMA}, first_line int, whole int, hashes binary, widths binary,
    words binary, line array<int>, signature array<bigint>"""
_WHOLE_TEXT = -1


class _MinBlockSize(NamedTuple):
    """Byte and word thresholds; a block that meets either is not considered a chance match."""

    width: int
    words: int


def delete_common_blocks(
    docs: DataFrame,
    min_block_bytes: int = 40,
    rare_up_to: int = 16,
    frequent_too: bool = True,
    min_block_words: int = 3,
) -> DataFrame:
    """Remove blocks of lines that align with a document that has a smaller id.

    Lines are split on line feeds and stripped of surrounding whitespace before comparison. A block
    is deleted if it reaches ``min_block_words`` or ``min_block_bytes``, or spans the whole
    document. If such blocks contain more than one line, the overlap is confirmed and the pair's
    smaller blocks are deleted too; otherwise they are kept as possible chance matches. Blank lines
    are deleted only along with adjacent text. The first document containing a line always keeps it.
    Like any diff, the alignment preserves order: if two nearby blocks are swapped, one is kept.

    A line is rare if it appears in at most ``rare_up_to`` sections. If ``frequent_too`` is false,
    documents are paired on rare lines only, which leaves boilerplate in otherwise unrelated texts.

    Replaces ``text`` with the remaining text, and adds ``n_lines`` (the input line count) and
    ``deleted_lines`` (zero-based). Null and blank texts are unchanged. Rows with the same id and
    text are treated identically, as neither is earlier; different texts with the same id are
    ordered by hash.
    """
    min_size = _MinBlockSize(max(min_block_bytes, 1), max(min_block_words, 1))

    def split_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, digest, text in rows:
            yield from (
                (doc, digest, *section) for section in _split_sections(text, min_size)
            )

    sections = map_partitions(
        select_key_and_bytes(docs), split_documents, _SECTION_SCHEMA
    ).dropDuplicates(_SECTION_KEY)
    sections = materialize_and_clean_shuffle(sections, "line_hashes")
    shared_lines = materialize_and_clean_shuffle(
        _find_shared_lines(sections), "shared_lines"
    )
    is_rare = col("group_size") <= rare_up_to
    pass_results = [
        _find_lines_to_delete(shared_lines.where(is_rare), sections, min_size)
    ]
    if frequent_too:
        remaining_lines = shared_lines.where(~is_rare).join(
            pass_results[0], [*DOC_KEY, "line"], "anti"
        )
        pass_results.append(_find_lines_to_delete(remaining_lines, sections, min_size))
    sorted_lines = sort_array(collect_set("line")).alias("deleted")
    deletions = materialize_and_clean_shuffle(
        reduce(DataFrame.union, pass_results).groupBy(*DOC_KEY).agg(sorted_lines),
        "deleted",
    )
    release(sections, shared_lines, *pass_results)
    return _delete_lines(docs, deletions)


def _split_sections(text: bytes, min_size: _MinBlockSize) -> Iterator[tuple]:
    """Yield each section's line hashes, line sizes and the signatures used to find candidate pairs.

    A line's signatures include as many following lines as it takes to reach the minimum block size,
    in words and in bytes (usually none). A repeated line doesn't identify where it was copied from,
    so the run starting at it also gets a signature, as does the whole text. Signatures are hashed
    separately from lines, so pairing and aligning unrelated texts would take two 64-bit collisions.

    A text that doesn't fit in its first section gets an extra section with all of its lines and no
    signatures.
    """
    lines = [line.strip() for line in text.split(b"\n")]
    hashes = string_hashes(lines)
    widths = np.fromiter(map(len, lines), np.int32, len(lines))
    word_counts = np.array(
        [len(line.split(None, min_size.words - 1)) for line in lines], np.int32
    )
    block_ends = list(
        zip(
            _find_block_ends(word_counts, min_size.words),
            _find_block_ends(widths, min_size.width),
        )
    )
    line_counts = Counter(lines)
    full_section_id = _WHOLE_TEXT if len(lines) > SECTION_LINES + CONTEXT_LINES else 0
    if full_section_id == _WHOLE_TEXT:
        yield full_section_id, full_section_id, hashes.tobytes(), widths.tobytes(), word_counts.tobytes(), [], []
    for start in range(0, len(lines), SECTION_LINES):
        line_by_block = (
            {b"\n".join([b"whole", *lines]): _WHOLE_TEXT}
            if not start and any(lines)
            else {}
        )
        for first, ends in enumerate(block_ends[start : start + SECTION_LINES], start):
            if line_counts[lines[first]] > 1:
                ends = (*ends, max(first + RUN_LINES - 1, min(ends)))
            for last in set(ends):
                if lines[first] and last < len(lines):
                    line_by_block.setdefault(
                        b"\n".join([b"block", *lines[first : last + 1]]), first
                    )
        signatures = string_hashes(list(line_by_block)).view(np.int64)
        context_slice = slice(
            max(start - CONTEXT_LINES, 0), start + SECTION_LINES + CONTEXT_LINES
        )
        buffers = (
            values[context_slice].tobytes() for values in (hashes, widths, word_counts)
        )
        yield context_slice.start, full_section_id, *buffers, list(
            line_by_block.values()
        ), signatures


def _find_block_ends(sizes: np.ndarray, min_size: int) -> list[int]:
    """For each starting line, return the line index at which the block reaches ``min_size``."""
    cumulative_sizes = sizes.cumsum()
    return cumulative_sizes.searchsorted(cumulative_sizes - sizes + min_size).tolist()


def _find_shared_lines(sections: DataFrame) -> DataFrame:
    """Find lines shared with an earlier document, with their first section and section count."""
    signatures = sections.select(*_SECTION_KEY, inline(arrays_zip("line", "signature")))
    shared_lines = with_group_totals(
        signatures, ["signature"], _SECTION_KEY, least=struct(*_SECTION_KEY), min_size=2
    )
    earlier_key_cols = (
        col("group_least")[column].alias(f"earlier_{column}") for column in _SECTION_KEY
    )
    return shared_lines.select(
        *_SECTION_KEY, "line", "group_size", *earlier_key_cols
    ).where("doc != earlier_doc OR digest != earlier_digest")


def _find_lines_to_delete(
    shared_lines: DataFrame, sections: DataFrame, min_size: _MinBlockSize
) -> DataFrame:
    """Align each candidate pair and materialize the lines to delete from its later document."""

    def align_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc, digest, first_line, widths, word_counts, *hash_buffers in rows:
            later, earlier = (
                np.frombuffer(hashes, np.int64).tolist() for hashes in hash_buffers
            )
            widths, word_counts = (
                np.frombuffer(sizes, np.int32).tolist()
                for sizes in (widths, word_counts)
            )
            lines = _filter_chance_matches(
                align(later, earlier), widths, word_counts, min_size
            )
            yield doc, digest, [max(first_line, 0) + line for line in lines]

    starts_expr = "stack(2, first_line, earlier_first_line, whole, earlier_whole) AS (here, there)"
    pairs = shared_lines.selectExpr("*", starts_expr)
    pairs = pairs.withColumns(
        {"first_line": col("here"), "earlier_first_line": col("there")}
    )
    pairs = pairs.select(*_SECTION_KEY, *_EARLIER_SECTION_KEY).distinct()
    earlier_sections = sections.select(*_SECTION_KEY, "hashes").toDF(
        *_EARLIER_SECTION_KEY, "earlier_hashes"
    )
    joined = join_lookup(
        pairs, earlier_sections, _EARLIER_SECTION_KEY, _SECTION_KEY
    ).join(sections, _SECTION_KEY)
    joined = joined.select(
        *DOC_KEY, "first_line", "widths", "words", "hashes", "earlier_hashes"
    )
    aligned = map_partitions(joined, align_pairs, f"{DOC_KEY_SCHEMA}, lines array<int>")
    return materialize_and_clean_shuffle(
        aligned.select(*DOC_KEY, explode("lines").alias("line")), "deleted_lines"
    )


def _filter_chance_matches(
    matches: list[tuple[int, int]],
    widths: list[int],
    word_counts: list[int],
    min_size: _MinBlockSize,
) -> list[int]:
    """Return the left-side line indices of an alignment, excluding possible chance matches."""
    strong_matches, weak_matches = [], []
    for block in _split_contiguous_blocks(matches):
        n_bytes, n_words = (
            sum(sizes[line] for line in block) for sizes in (widths, word_counts)
        )
        if (
            n_bytes >= min_size.width
            or n_words >= min_size.words
            or len(block) == len(widths)
        ):
            strong_matches += block
        elif n_words:
            weak_matches += block
    overlap_confirmed = sum(word_counts[line] > 0 for line in strong_matches) > 1
    return strong_matches + weak_matches if overlap_confirmed else strong_matches


def _split_contiguous_blocks(matches: list[tuple[int, int]]) -> Iterator[list[int]]:
    """Yield the left-side indices of each run of matches that is contiguous on both sides."""
    keyed_matches = (
        ((left - i, right - i), left) for i, (left, right) in enumerate(matches)
    )
    for _, run in groupby(keyed_matches, lambda match: match[0]):
        yield [left for _, left in run]


def _delete_lines(docs: DataFrame, deletions: DataFrame) -> DataFrame:
    joined = join_stored(with_doc_key(docs), deletions)
    remaining_lines = array_except(sequence(lit(0), size("lines") - 1), "deleted")
    remaining_text = array_join(
        transform(remaining_lines, lambda line: get("lines", line)), "\n"
    )
    return unpack_row(
        # The explode makes Spark split each text once instead of once per retained line.
        joined.withColumn(
            "lines", explode(array(split(text_or_empty("row.text"), "\n")))
        ),
        text=when(col("deleted").isNull(), col("row.text")).otherwise(remaining_text),
        n_lines=when(col("row.text") != "", size("lines")).otherwise(0).cast("bigint"),
        deleted_lines=coalesce("deleted", array()),
    )
