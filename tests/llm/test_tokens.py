"""Tests that chunked and cached encoding match the reference tokenizer's IDs for the full text."""

from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from roadtoll.llm import word_cache
from roadtoll.llm.tokens import Encoder, count_tokens, vocabulary_path
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)

VOCABULARIES = ("byte_bpe_50k.json", "word_bpe_49k.json")
FRAGMENTS = (
    *" \n\t\r\x1c\u00a0\u2003'.,<|>7éßÜ!\u0301Σ東\U0001f600",
    *(
        "  ",
        "'ll",
        "'s",
        "the",
        " cat",
        "<|endoftext|>",
        "<|startoftext|>",
        "a" * 70,
        " " * 50,
    ),
)


@cache
def both(name):
    return Tokenizer.from_file(vocabulary_path(name)), Encoder(vocabulary_path(name))


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, max_examples=300, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), min_size=20, max_size=120), st.integers(1, 60)
)
def test_encoding_matches_reference_tokenizer(name, fragments, overlap):
    tokenizer, encoder = both(name)
    text = "".join(fragments)
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert unpack_token_ids(encoder.ids(text)) == expected
    assert (
        unpack_token_ids(b"".join(encoder.chunks(text, 2 * overlap + 3, overlap)))
        == expected
    )


def test_chunk_overlap_expands_inside_long_word():
    tokenizer, encoder = both(VOCABULARIES[0])
    text = f"{generate_text(1, 20)} {'ab' * 700} {generate_text(2, 400)}"
    chunks = list(encoder.chunks(text, 300, 60))
    assert len(chunks) > 3
    assert unpack_token_ids(b"".join(chunks)) == tokenizer.encode(text).ids


def test_token_counts_for_edge_case_rows(spark):
    rows = [*edge_case_rows(), (1, "a <|endoftext|> b")]
    counts_df = count_tokens(
        create_documents_df(spark, rows), vocabulary_path(VOCABULARIES[0])
    )
    tokenizer, _ = both(VOCABULARIES[0])
    assert sort_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "row").collect()
    ) == sort_rows(
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")), "mine")
        for doc_id, text in rows
    )
    assert counts_df.where("doc_id = 9006").first().n_chunks > 5


def test_empty_input(spark):
    counts_df = count_tokens(
        create_documents_df(spark, []), vocabulary_path(VOCABULARIES[0])
    )
    assert counts_df.select("n_tokens").collect() == []


def test_vocabulary_with_tokens_spanning_word_boundaries(tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARIES[1]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(use_regex=False)
    tokenizer.save(str(tmp_path / "across.json"))
    encoder = Encoder(str(tmp_path / "across.json"))
    text = generate_text(1, 200)
    assert unpack_token_ids(encoder.ids(text)) == tokenizer.encode(text).ids
    assert (
        unpack_token_ids(b"".join(encoder.chunks(text, 300, 60)))
        == tokenizer.encode(text).ids
    )


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(word_cache, "CACHED_WORDS", 40)
    tokenizer, _ = both(VOCABULARIES[0])
    text = ".\n".join(generate_text(seed, 20) for seed in range(50))
    assert (
        unpack_token_ids(Encoder(vocabulary_path(VOCABULARIES[0])).ids(text))
        == tokenizer.encode(text).ids
    )
