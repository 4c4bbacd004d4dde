"""Exact tokenization and token counting for texts of any length.

The ``tokenizers`` library needs about 100 bytes of memory per character, so very long texts are
encoded in overlapping chunks. A chunk boundary may split a word and produce incorrect tokens there.
Adjacent chunks are therefore spliced within their overlap, at a shared pre-token boundary.

This is exact because merges never cross a pre-token boundary, and the pre-tokenizer scans left to
right without lookbehind. The left chunk is aligned with the full text's tokenization, so its
boundaries are correct except near its end, where it lacks lookahead. From a correct boundary
onward, the right chunk is aligned too. An overlap with no shared boundary, such as one inside a
very long word, is doubled until it contains one or reaches the end of the text.
"""

import os
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Encoding, Tokenizer

from roadtoll.llm.documents import text_or_empty, with_struct_fields
from roadtoll.llm.tasks import make_struct_udf
from roadtoll.llm.word_cache import ID_BYTES, PROBE_TEXT, WordCache, pack_token_ids

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

# The split patterns look this far ahead for a contraction such as 'll.
_LOOKAHEAD_CHARS = 3


def vocabulary_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def count_tokens(
    docs: DataFrame,
    vocabulary: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_tokens``, ``n_chunks`` (number of spliced chunks) and UTF-8 ``n_bytes`` to ``docs``.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file readable by every executor. No special
    tokens are added, but a special token's string in the text counts as that token. Null and empty
    texts have no tokens. Rows, including duplicates, are counted independently without a shuffle.
    """
    if not 0 < 2 * overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and at most half a chunk.")

    def count_tokens_and_chunks(text: str) -> tuple[int, int]:
        sizes = [
            len(ids)
            for ids in encoder(vocabulary).chunks(text, chunk_chars, overlap_chars)
        ]
        return sum(sizes) // ID_BYTES, len(sizes)

    count_udf = make_struct_udf(
        docs.sparkSession, count_tokens_and_chunks, "n_tokens bigint, n_chunks int"
    )
    return with_struct_fields(docs, count_udf(text_or_empty())).withColumn(
        "n_bytes", octet_length(text_or_empty()).cast("bigint")
    )


class Encoder:
    """Encodes text as token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_file(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Within this margin of a chunk boundary, a special token or contraction may be truncated.
        self._margin = max(map(len, special_tokens), default=0) + _LOOKAHEAD_CHARS
        self._words = WordCache(self._tokenizer, self._uncached)
        probe = PROBE_TEXT.join(["", *special_tokens, ""])
        self._by_words = self._words.ids(probe) == self._uncached(probe)

    def ids(self, text: str) -> bytes:
        """Return packed token ids, using the word cache unless tokens can span multiple words."""
        return self._words.ids(text) if self._by_words else self._uncached(text)

    def chunks(
        self, text: str, chunk_chars: int, overlap_chars: int
    ) -> Iterator[bytes]:
        """Yield packed token ids for each chunk. A text that fits in one chunk needs no offsets."""
        if len(text) <= chunk_chars:
            yield self.ids(text)
        else:
            yield from self._spliced(text, chunk_chars, overlap_chars)

    def _uncached(self, text: str) -> bytes:
        return b"".join(self._spliced(text, CHUNK_CHARS, OVERLAP_CHARS))

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _spliced(
        self, text: str, chunk_chars: int, overlap_chars: int
    ) -> Iterator[bytes]:
        # The left chunk is text[start:end]; the previous chunk covers its first `n_skip` tokens.
        start, end, n_skip = 0, chunk_chars, 0
        left = self._encode(text[:end])
        next_start = end - overlap_chars
        while end < len(text):
            next_end = end + chunk_chars - overlap_chars
            right = self._encode(text[next_start:next_end])
            low = next_start + self._margin
            high = end - self._margin
            left_bounds = _pretoken_boundaries(left, start, low, high)
            right_bounds = _pretoken_boundaries(right, next_start, low, high)
            if common := left_bounds.keys() & right_bounds.keys():
                yield pack_token_ids(left.ids[n_skip : left_bounds[min(common)]])
                left = right
                start = next_start
                end = next_end
                n_skip = right_bounds[min(common)]
                next_start = end - overlap_chars
            else:
                end += end - next_start
                left = self._encode(text[start:end])
        yield pack_token_ids(left.ids[n_skip:])


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Encoder:
    """Return the encoder for a vocabulary file, cached per process for reuse across tasks."""
    return Encoder(vocabulary)


def _pretoken_boundaries(
    chunk: Encoding, start: int, low: int, high: int
) -> dict[int, int]:
    """Map text offset to token index for the chunk's pre-token boundaries in ``[low, high]``."""

    def get_offset(token_index: int) -> int:
        return start + chunk.token_to_chars(token_index)[0]

    indices = range(1, len(chunk))
    in_range = indices[
        bisect_left(indices, low, key=get_offset) : bisect_right(
            indices, high, key=get_offset
        )
    ]
    return {
        get_offset(token_index): token_index
        for token_index in reversed(in_range)
        if chunk.token_to_word(token_index) != chunk.token_to_word(token_index - 1)
    }
