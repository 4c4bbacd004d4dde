"""Tests that sequence packing preserves all tokens, keeps padding low and balances cost."""

import random
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from roadtoll.llm.packing import (
    ATTENTION_WEIGHT,
    assemble_sequences,
    pack_balanced,
    assign_pools,
    pack_sequences,
)
from roadtoll.llm.tokens import vocabulary_path
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    shuffle_partitions,
)


def run_packing(spark, rows, num_partitions=3, **kwargs):
    docs_df = create_documents_df(spark, rows, num_partitions)
    return pack_sequences(
        docs_df, vocabulary_path("word_bpe_49k.json"), 1, **kwargs
    ).collect()


def assert_valid_packing(pieces, rows, capacity):
    """Assert each token is packed once, without gaps or overflow. Return the padding ratio."""
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    expected = Counter()
    actual = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update((doc_id, len(ids), *token) for token in enumerate(ids))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *t) for t in enumerate(ids, piece.start)
        )
        assert len(ids) == piece.length > 0
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    assert max(sequence_lengths.values()) <= capacity
    return 1 - sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_packs_each_token_once_with_low_padding(spark):
    rows = [
        *edge_case_rows(),
        *((n, generate_text(n, 5 + 7 * n % 300)) for n in range(300)),
    ]
    pieces = run_packing(spark, rows, capacity=512, pool_bytes=100_000)
    assert assert_valid_packing(pieces, rows, 512) < 0.02
    with shuffle_partitions(spark, 3):
        rerun_pieces = run_packing(
            spark, rows[::-1], 5, capacity=512, pool_bytes=100_000
        )
    assert sort_rows(rerun_pieces) == sort_rows(pieces)


def test_packs_heavily_duplicated_row(spark):
    rows = [(1, generate_text(1, 30))] * 200
    assert_valid_packing(
        run_packing(spark, rows, capacity=256, pool_bytes=2000), rows, 256
    )


def test_duplicate_rows_are_distributed_across_pools(spark):
    rows = [(n, generate_text(n, 10)) if n % 3 else (None, None) for n in range(6000)]
    pooled_df, num_pools = assign_pools(
        create_documents_df(spark, rows), pool_bytes=20_000
    )
    pool_sizes = Counter(row.pool for row in pooled_df.collect())
    assert pool_sizes.total() == len(rows)
    assert max(pool_sizes.values()) < 2 * len(rows) / num_pools


def test_assemble_sequences_concatenates_pieces_and_pads(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 3 * n)) for n in range(20)]
    )
    pieces_df = pack_sequences(
        docs_df, vocabulary_path("word_bpe_49k.json"), 1, capacity=128
    )
    sorted_pieces = sorted(pieces_df.collect(), key=lambda piece: piece.offset)
    sequences = assemble_sequences(pieces_df, pad_id=300, capacity=128).collect()
    assert len(sequences) == len({piece.sequence_id for piece in sorted_pieces})
    for sequence in sequences:
        pieces = [
            piece
            for piece in sorted_pieces
            if piece.sequence_id == sequence.sequence_id
        ]
        ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
        assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + [300] * (
            128 - len(ids)
        )
        assert sequence.piece_lengths == [piece.length for piece in pieces]


def test_empty_input(spark):
    assert run_packing(spark, []) == []


def cost(members):
    return sum(length + ATTENTION_WEIGHT * length * length for _, _, length in members)


def test_assigns_each_item_to_lowest_cost_sequence_with_capacity():
    lengths = [random.Random(n).randint(1, 2048) for n in range(200)]
    expected = [[] for _ in range(-(-sum(lengths) // 2048))]
    pending = [(-length, item, 0) for item, length in enumerate(lengths)]

    def get_free_capacity(members):
        return 2048 - sum(length for _, _, length in members)

    while pending := sorted(pending):
        neg_length, item, start = pending.pop(0)
        piece_length = min(-neg_length, max(map(get_free_capacity, expected)))
        min(
            (s for s in expected if get_free_capacity(s) >= piece_length), key=cost
        ).append((item, start, piece_length))
        pending += (
            [(neg_length + piece_length, item, start + piece_length)]
            if piece_length < -neg_length
            else []
        )
    assert pack_balanced(lengths, 2048, ATTENTION_WEIGHT) == expected


def test_long_items_are_balanced_across_sequences():
    sequences = pack_balanced([1024] * 4 + [64] * 64, 2048, ATTENTION_WEIGHT)
    assert len({round(cost(members), 6) for members in sequences}) == 1
