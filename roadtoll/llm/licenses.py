"""Detect license notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words, in any
order. Words are ranked by corpus frequency, rarest first. Three filters then prune pairs that
cannot match (Xiao, Wang, Lin and Yu, "Efficient similarity joins", 2008):

* prefix: a block must contain one of the template's rarest words, since only a limited number of
  words may be missing;
* length: it must contain at least as many template words as the minimum overlap;
* position: after the first shared word, enough words must remain on both sides.

The exact overlap is computed for the remaining candidates. Only built-in Spark functions are used,
and the texts are read once and never shuffled.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    lit,
    posexplode,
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
    join_stored,
    with_doc_key,
    lower_ascii,
    split_words,
    text_or_empty,
)
from roadtoll.llm.groups import join_lookup
from roadtoll.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from roadtoll.storage import create_small_df, stash

# Any ASCII character other than a digit or lowercase letter separates words.
WORD_DELIMITER = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A block ends at a blank line or at a line that ends a sentence, so wrapped sentences stay intact.
BLOCK_DELIMITER = r"[.!?\n][ \t\r]*\n"
# Broadcast the template index if it has at most this many word entries.
BROADCAST_ENTRIES = 2_000_000

_INDEX_SCHEMA = """rank int, template int, label string, needed int, template_position int,
    template_ranks array<int>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    phrases: Sequence[tuple[str, str]] = LICENSE_PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, and license ``mentions`` and ``matches``.

    ``templates`` and ``phrases`` are (label, text) pairs; matching ignores ASCII case. A mention
    holds the ``word`` position and ``label`` of a phrase whose words appear consecutively. A match
    holds the ``block`` index, the ``template`` index, its ``label``, and the ``containment``: the
    fraction of the template's words found in the block, which is at least ``threshold``. Both
    arrays are sorted by position in the text.

    Null and empty texts yield zero words and empty arrays. All matches are reported, including
    ties. Duplicate input rows each produce an output row. Other columns are ignored.
    """
    template_words = [(label, set(_words(text))) for label, text in templates]
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    vocabulary = sorted(set().union(*(words for _, words in template_words)))
    scanned = stash(_scan(docs, vocabulary, phrases), "license_words")
    blocks = scanned.select(*DOC_KEY, posexplode("blocks").alias("block", "words"))
    matches = (
        _similarity_join(
            blocks,
            template_words,
            _sort_words_by_frequency(blocks, vocabulary),
            threshold,
        )
        .groupBy(*DOC_KEY)
        .agg(
            collect_set(struct("block", "template", "label", "containment")).alias(
                "matches"
            )
        )
    )
    return join_stored(scanned, stash(matches, "license_matches")).select(
        "doc_id",
        "n_words",
        "mentions",
        sort_array(coalesce("matches", array())).alias("matches"),
    )


def _words(text: str) -> list[str]:
    if words := list(
        filter(None, re.split(WORD_DELIMITER, text.encode().lower().decode()))
    ):
        return words
    raise ValueError(f"The wording {text!r} has no words.")


def _scan(
    docs: DataFrame, vocabulary: Sequence[str], phrases: Sequence[tuple[str, str]]
) -> DataFrame:
    """Extract each text's word count, mentions and ``blocks``; blocks keep only template words."""
    blocks = transform(
        split(text_or_empty("row.text"), BLOCK_DELIMITER),
        lambda block: split_words(lower_ascii(block), WORD_DELIMITER),
    )
    no_mentions = array().cast("array<struct<word: bigint, label: string>>")
    mentions = [
        coalesce(_find_mentions(label, _words(text)), no_mentions)
        for label, text in phrases
    ]

    def filter_to_vocabulary(block: Column) -> Column:
        return array_distinct(F.filter(block, lambda word: word.isin(*vocabulary)))

    return (
        with_doc_key(docs)
        .select(
            *DOC_KEY,
            col("row.doc_id").cast("bigint").alias("doc_id"),
            blocks.alias("blocks"),
        )
        .withColumn("words", flatten("blocks"))
        .select(
            *DOC_KEY,
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            sort_array(concat(no_mentions, *mentions)).alias("mentions"),
            transform("blocks", filter_to_vocabulary).alias("blocks"),
        )
    )


def _find_mentions(label: str, phrase: Sequence[str]) -> Column:
    """Find each start of ``phrase`` in ``words``; null if its last word is absent (common case)."""

    def is_phrase_start(pos: Column) -> Column:
        return reduce(
            and_, (get("words", pos + i) == word for i, word in enumerate(phrase))
        )

    def build_mention(pos: Column) -> Column:
        return struct(pos.cast("bigint").alias("word"), lit(label).alias("label"))

    starts = F.filter(sequence(lit(0), size("words") - 1), is_phrase_start)
    return when(array_contains("words", phrase[-1]), transform(starts, build_mention))


def _sort_words_by_frequency(blocks: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    """Sort the template words by the number of corpus blocks that contain them, rarest first."""
    counts = dict(
        blocks.select(explode("words").alias("word")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _similarity_join(
    blocks: DataFrame,
    templates: Sequence[tuple[str, set[str]]],
    ranked_words: Sequence[str],
    threshold: float,
) -> DataFrame:
    """Return matching (block, template) pairs, once per prefix word that passes the filters."""
    rank_by_word = {word: rank for rank, word in enumerate(ranked_words, 1)}
    index_rows = []
    min_block_words = len(ranked_words)
    n_entries = 0
    for template_id, (label, words) in enumerate(templates):
        ranks = sorted(rank_by_word[word] for word in words)
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        prefix = ranks[: len(ranks) - min_overlap + 1]
        index_rows += [
            (rank, template_id, label, min_overlap, pos, ranks)
            for pos, rank in enumerate(prefix)
        ]
        min_block_words = min(min_block_words, min_overlap)
        n_entries = n_entries + len(prefix) * len(ranks)
    index = create_small_df(blocks.sparkSession, index_rows, _INDEX_SCHEMA)

    ranked_words_col = split(lit(" ".join(ranked_words)), " ")
    ranks = transform(
        "words", lambda word: array_position(ranked_words_col, word).cast("int")
    )
    postings = (
        blocks.where(size("words") >= min_block_words)
        .select(*DOC_KEY, "block", sort_array(ranks).alias("ranks"))
        .select("*", posexplode("ranks").alias("position", "rank"))
    )
    if n_entries <= BROADCAST_ENTRIES:
        candidates = postings.join(broadcast(index), "rank")
    else:
        candidates = join_lookup(postings, index, ["rank"], [*DOC_KEY, "block"])
    return (
        candidates.where("size(ranks) >= needed")
        .where(
            "least(size(ranks) - position, size(template_ranks) - template_position) >= needed"
        )
        .withColumn("shared", size(array_intersect("ranks", "template_ranks")))
        .where("shared >= needed")
        .withColumn("containment", col("shared") / size("template_ranks"))
    )
