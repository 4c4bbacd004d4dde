"""Tokenize text with a per-word cache, since most words in a corpus repeat.

The result is exact for GPT-2 and CLIP style split patterns, where a pre-token always ends when
whitespace follows non-whitespace or punctuation follows a letter.
"""

import re
import string
from array import array
from collections.abc import Callable, Iterable

from tokenizers import Tokenizer

ID_BYTES = 4
# Each process caches this many words (about 120 MB), plus a tenth as many other fragments.
CACHED_WORDS = 650_000
MAX_CACHED_CHARS = 32

_LATIN = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f"([{_LATIN}]+)([{re.escape(string.punctuation)}]*)")
_WORD_DELIMITER = re.compile(r" (?<=\S )")
_OTHER_SPACE = re.compile(r" (?<!\S )")
_BEFORE_LINE_FEED = re.compile(r"(?<=\S)(?=\n)")

# Exercises every code path below, to check that a tokenizer splits text as the cache assumes.
PROBE_TEXT = (
    f"It's 12 o'clock ,  we'll\n see: naïve   (東京) it.\nSo\n\nit \t is!? {_LATIN}. "
)
PROBE_TEXT += " ".join(f"so{mark}{mark}" for mark in string.punctuation)


def pack_token_ids(ids: Iterable[int]) -> bytes:
    """Pack token IDs as unsigned 32-bit integers."""
    return array("I", ids).tobytes()


class _TokenIdCache(dict):
    """A bounded cache of packed token IDs for short strings, populated on a cache miss."""

    def __init__(self, encode: Callable[[str], bytes], capacity: int):
        self._encode = encode
        self._capacity = capacity

    def __missing__(self, text: str) -> bytes:
        ids = self._encode(text)
        if len(self) >= self._capacity:
            # Evict the newest entries, since frequent words tend to be cached early.
            for _ in range(self._capacity // 8 + 1):
                self.popitem()
        # Don't cache fragments that span lines, since they rarely repeat.
        if len(text) <= MAX_CACHED_CHARS and text.rfind("\n") <= 0:
            self[text] = ids
        return ids


class WordCache:
    """A per-word token ID cache, about 30 times faster than the general-purpose ``encode``."""

    def __init__(self, tokenizer: Tokenizer, encode: Callable[[str], bytes]):
        self._after_space = _TokenIdCache(self._encode_after_space, CACHED_WORDS)
        self._fragments = _TokenIdCache(encode, CACHED_WORDS // 10)
        self._tokenize = tokenizer.model.tokenize
        # Precompute the normalized, pre-tokenized form of a space and of each Latin letter.
        prefix = _as_model_input(tokenizer, " a")
        self._spelling = {
            ord(c): _as_model_input(tokenizer, f" a{c}")[len(prefix) :] for c in _LATIN
        }
        self._space = prefix.removesuffix(self._spelling[ord("a")])

    def ids(self, text: str) -> bytes:
        """Return the packed token IDs for ``text``."""
        words = iter(
            _WORD_DELIMITER.split(text)
            if _OTHER_SPACE.search(text)
            else text.split(" ")
        )
        return self._fragments[next(words)] + b"".join(
            map(self._after_space.__getitem__, words)
        )

    def _encode_after_space(self, word: str) -> bytes:
        if word_match := _PLAIN_WORD.fullmatch(word):
            letters, punctuation = word_match.groups()
            if punctuation:
                return self._after_space[letters] + self._fragments[punctuation]
            tokens = self._tokenize(self._space + letters.translate(self._spelling))
            return pack_token_ids([token.id for token in tokens])
        head, *lines = _BEFORE_LINE_FEED.split(word)
        if not lines:
            return self._fragments[f" {word}"]
        return self._after_space[head] + b"".join(
            map(self._fragments.__getitem__, lines)
        )


def _as_model_input(tokenizer: Tokenizer, text: str) -> str:
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return text
    return "".join(
        pre_token for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    )
