"""Tests that passage deduplication matches a brute-force count of all sliding windows."""

import random

import pytest

from roadtoll.llm.passages import remove_repeated_passages
from tests.llm.brute_force import remove_duplicate_passages
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
)


def assert_matches_brute_force(spark, rows, window, **kwargs):
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window, **kwargs
    ).collect()
    actual = (
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    )
    assert sort_rows(actual) == sort_rows(remove_duplicate_passages(rows, window))
    assert all(
        row.n_removed == sum(end - start for start, end in row.removed)
        for row in result
    )


def test_window_length_boundaries_and_edge_case_rows(spark):
    rows = edge_case_rows()
    for n, length in enumerate((34, 35, 36, 90)):
        passage = generate_text(100 + n, length)
        rows += [
            (n, f"{generate_text(n, 40)} {passage}"),
            (10 + n, passage.replace(" ", "\n\t") + " end"),
        ]
    rows += [(20, "la " * 35), (21, "do " * 36), (22, "re mi fa " * 400)]
    rows += [
        (23, f"{generate_text(23, 40)} between {generate_text(23, 40)}"),
        (None, generate_text(103, 50)),
    ]
    assert_matches_brute_force(spark, rows, 35)


@pytest.mark.parametrize("window", [1, 9])
def test_sharding_frequent_anchors_does_not_change_result(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randint(0, 40)))) for n in range(60)]
    rows += [
        (
            100 + n,
            f"{generate_text(n // 2, 3)} {generate_text(7, 30)} {generate_text(n, 4)}",
        )
        for n in range(80)
    ]
    assert_matches_brute_force(spark, rows, window, shard_stretches=16)


def test_removes_passages_from_all_duplicate_rows(spark):
    rows = (
        [(1, generate_text(1, 50))] * 40
        + [(None, generate_text(2, 35))] * 3
        + [(3, generate_text(3, 34))] * 3
    )
    assert_matches_brute_force(
        spark,
        [*rows, (4, f"{generate_text(4, 20)} {generate_text(1, 36)}")],
        35,
        shard_stretches=8,
    )


def test_preserves_remaining_whitespace_and_extra_columns(spark):
    rows = [(1, "keep\tthis\na b c and  that"), (2, "a b c"), (3, None)]
    result_df = remove_repeated_passages(create_documents_df(spark, rows), 3).select(
        "doc_id", "text", "cut"
    )
    assert sort_rows(result_df.collect()) == [
        (1, "keep\tthis\nand  that", "mine"),
        (2, "", "mine"),
        (3, None, "mine"),
    ]


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 35)
