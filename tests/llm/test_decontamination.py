"""Tests that decontamination finds exactly the benchmark items within the edit distance limit."""

import pickle
import random

import pytest

from roadtoll.llm.decontamination import ItemMatcher, find_benchmark_items
from roadtoll.storage import create_small_df
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)


def brute_force_edit_distance(item, words):
    """Return the item's minimum edit distance to any passage and that match's earliest end offset."""
    column = list(range(len(item) + 1))
    best = (len(item), 0)
    for end, word in enumerate(words, 1):
        prev_column, column = column, [0]
        for i, item_word in enumerate(item):
            column.append(
                min(
                    prev_column[i] + (item_word != word),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def create_benchmark_df(spark, rows):
    return create_small_df(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("error_rate", [0, 0.25, 0.5])
def test_matcher_agrees_with_brute_force_edit_distance(error_rate):
    rng = random.Random(5)
    items = [rng.choices("abcd", k=length) for length in (5, 6, 9, 14, 30, 80)]
    matcher = ItemMatcher(
        [(n, " ".join(item)) for n, item in enumerate(items)], error_rate, 5
    )
    for _ in range(120):
        words = [*rng.choices("abcd", k=rng.randint(0, 9)), *rng.choice(items)]
        for _ in range(rng.randint(0, 6)):
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randint(0, 2)] = rng.choices(
                "abcde", k=rng.randint(0, 2)
            )
        best_matches = (
            (n, *brute_force_edit_distance(item, words)) for n, item in enumerate(items)
        )
        expected = [
            match
            for match in best_matches
            if match[1] <= error_rate * len(items[match[0]])
        ]
        assert sorted(matcher.matches(" ".join(words))) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_finds_injected_items_among_edge_case_rows(spark, block_bytes):
    first_item = generate_text(1, 20)
    second_item = generate_text(2, 30)
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (3, None),
        (4, ""),
        (5, "One"),
    ]
    rows = [
        (1, f"{generate_text(11, 50)} {first_item} {generate_text(12, 50)}"),
        (2, f"{second_item.upper().replace(' ', ', ')}!\n{first_item}"),
        (
            3,
            " ".join(
                word if n % 5 != 2 else "other"
                for n, word in enumerate(first_item.split())
            ),
        ),
        (
            4,
            " ".join(
                word if n % 4 != 2 else "other"
                for n, word in enumerate(first_item.split())
            ),
        ),
        *[(None, second_item)] * 2,
        *edge_case_rows(),
    ]
    docs_df = create_documents_df(spark, rows)
    results = find_benchmark_items(
        docs_df, create_benchmark_df(spark, items), block_bytes=block_bytes
    ).collect()
    assert len(results) == len(rows)
    assert sort_rows(
        (r.doc_id, *map(tuple, r.leaks)) for r in results if r.contaminated
    ) == [
        (1, (1, 0, 70)),
        (2, (1, 0, 50), (2, 0, 30)),
        (3, (1, 4, 20)),
        *[(None, (2, 0, 30))] * 2,
    ]


def test_index_stays_small_for_many_items_with_common_prefix():
    items = [
        (n, f"which of the following is {generate_text(n, 35)}") for n in range(10_000)
    ]
    matcher = ItemMatcher(items, 0.2, 5)
    assert len(pickle.dumps(matcher)) < 2 * sum(len(text.encode()) for _, text in items)
    assert list(matcher.matches(f"{generate_text(20_000, 30)} {items[77][1]}")) == [
        (77, 0, 70)
    ]


def test_handles_empty_inputs(spark):
    result_df = find_benchmark_items(
        create_documents_df(spark, [(1, "text")]), create_benchmark_df(spark, [])
    )
    assert result_df.select("contaminated").collect() == [(False,)]
    benchmark_df = create_benchmark_df(spark, [(None, generate_text(1, 20))])
    assert (
        find_benchmark_items(create_documents_df(spark, []), benchmark_df).collect()
        == []
    )
