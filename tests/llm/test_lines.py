"""Tests that common blocks are removed from later documents while a copy of each line is kept."""

import random
from itertools import pairwise

from roadtoll.llm.lines import delete_common_blocks
from roadtoll.llm.patience import align
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)


def text(*lines):
    """Join lines into a document, expanding integers to 12-word lines and using strings as is."""
    return "\n".join(
        line if isinstance(line, str) else generate_text(line, 12) for line in lines
    )


def run_line_dedup(spark, rows, **kwargs):
    result_df = delete_common_blocks(create_documents_df(spark, rows), **kwargs)
    return sort_rows(result_df.select("doc_id", "text").collect())


def lcs_length(a, b):
    row = [0] * (len(b) + 1)
    for a_item in a:
        prev_row, row = row, [0]
        for j, b_item in enumerate(b):
            row.append(
                prev_row[j] + 1 if a_item == b_item else max(prev_row[j + 1], row[j])
            )
    return row[-1]


def test_alignment_is_valid_and_matches_lcs_for_unique_items():
    rng = random.Random(4)
    for _ in range(300):
        a, b = (rng.sample(range(20), rng.randint(0, 15)) for _ in range(2))
        assert len(align(a, b)) == lcs_length(a, b)
        a, b = (rng.choices(range(5), k=rng.randint(0, 15)) for _ in range(2))
        matches = align(a, b)
        assert all(a[i] == b[j] for i, j in matches)
        assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))
        assert bool(matches) == bool(set(a) & set(b))


def test_alignment_matches_lcs_for_repeated_items():
    rng = random.Random(5)
    for _ in range(100):
        a, b = (2 * rng.choices(range(5), k=rng.randint(0, 20)) for _ in range(2))
        assert len(align(["start", *a, "end"], b)) == lcs_length(a, b)
    sequence = rng.choices(range(20), k=12_000)
    for fraction in (0.99, 0.1):
        subsequence = [item for item in sequence if rng.random() < fraction]
        for a, b in ((subsequence, sequence), (sequence, subsequence)):
            matches = align(a, b)
            assert (
                [a[i] for i, _ in matches] == [b[j] for _, j in matches] == subsequence
            )
            assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))


def test_unique_lines_anchor_the_alignment():
    assert align("--x", "x--") == [(2, 0)]


def test_removes_common_blocks_from_later_document(spark):
    cases = [
        (1, text(1, "Yes.", "", 2, 3), None),
        (2, text(10, 1, "Yes.", "", 2, 11), text(10, 11)),
        (3, text(12, "Yes.", 13, f" {text(3)}\r"), text(12, "Yes.", 13)),
        (4, text(20, 21, 22), None),
        (5, text(22, 20, 21), text(22)),
        (6, "Short.", None),
        (7, "Short.", ""),
        *((10 + n, text(30 + n, f"verse number {n}"), None) for n in range(4)),
        (20, text(40, *(f"verse number {n}" for n in range(4))), text(40)),
        (21, text(*(f"verse number {n}" for n in range(4)), 41), text(41)),
        (22, text(50, 50, 50), None),
        *((30 + n, text(70 + n, f"verse {n}"), None) for n in range(4)),
        (40, text(80, *(f"verse {n}" for n in range(4))), None),
        (41, text(*(f"verse {n}" for n in range(4)), 81), text(81)),
        (None, text(60, 50), text(60)),
    ]
    cases += [(doc_id, content, None) for doc_id, content in edge_case_rows()]
    expected = (
        (doc_id, before if after is None else after) for doc_id, before, after in cases
    )
    assert run_line_dedup(spark, [case[:2] for case in cases]) == sort_rows(expected)


def test_single_line_matches_if_it_meets_word_or_byte_threshold(spark):
    rows = [
        (1, text(1, "All rights reserved.", 2, "Thank you.", 3, "x" * 40)),
        (2, text(4, "All rights reserved.", 5)),
        (3, text(6, "Thank you.", 7)),
        (4, text(8, "x" * 40, 9)),
    ]
    assert run_line_dedup(spark, rows) == [
        rows[0],
        (2, text(4, 5)),
        rows[2],
        (4, text(8, 9)),
    ]


def test_removes_short_lines_from_near_duplicate_but_keeps_paragraph_breaks(spark):
    first = text(1, 2, 3, "Yes.", 4, "So it is.", 5, "", 6)
    second = text(1, 2, 13, "Yes.", 14, "So it is.", 15, "", 16)
    assert run_line_dedup(spark, [(1, first), (2, second)]) == [
        (1, first),
        (2, text(13, 14, 15, "", 16)),
    ]


def test_keeps_only_first_occurrence_when_line_order_is_consistent(spark):
    rng = random.Random(6)
    seen = set()
    rows = []
    expected = []
    for doc_id in range(120):
        lines = sorted({int(rng.paretovariate(0.3)) for _ in range(8)})
        rows.append((doc_id, text(*lines)))
        expected.append((doc_id, text(*(line for line in lines if line not in seen))))
        seen.update(lines)
    assert run_line_dedup(spark, rows, rare_up_to=4) == sort_rows(expected)


def test_second_pass_removes_frequent_lines(spark):
    rows = [(n, text(100 + n, 1, 2)) for n in range(40)]
    assert run_line_dedup(spark, rows) == sort_rows(
        [rows[0], *((n, text(100 + n)) for n in range(1, 40))]
    )
    assert run_line_dedup(spark, rows, frequent_too=False) == sort_rows(rows)


def test_removes_blocks_spanning_sections_of_long_documents(spark):
    chapters = [text(*(f"verse {n} {verse}" for verse in range(7))) for n in range(400)]
    first = "\n".join(chapters[:200])
    second = "\n".join(chapters[200:])
    rows = [
        (-1, first),
        *enumerate(chapters),
        (1000, text(1, second, 2)),
        (1001, first),
    ]
    expected = [
        (-1, first),
        *enumerate([""] * 200 + chapters[200:]),
        (1000, text(1, 2)),
        (1001, ""),
    ]
    assert run_line_dedup(spark, rows) == sort_rows(expected)


def generate_log_pair(seed, line_values):
    """Return 2,000 lines sampled from ``line_values``, an edited copy, and the inserted lines."""
    rng = random.Random(seed)
    lines = rng.choices(line_values, k=2000)
    inserted = range(1000 * seed, 1000 * seed + 40)
    edited = [line for line in lines if rng.random() < 0.97]
    for index, line in zip(
        sorted(rng.sample(range(len(edited)), len(inserted))), inserted
    ):
        edited.insert(index, line)
    return lines, edited, inserted


def test_exact_duplicates_of_long_text_with_repeated_lines(spark):
    content = text(*generate_log_pair(1, range(20))[0])
    rows = [(n, content) for n in range(20)]
    assert run_line_dedup(spark, rows) == sort_rows(
        [rows[0], *((n, "") for n in range(1, 20))]
    )


def test_near_duplicates_of_long_texts_with_repeated_lines(spark):
    rows, expected = [], []
    for seed, line_values in (
        (1, range(20)),
        (2, [20, 21]),
        (3, ["on", "off", "idle"]),
    ):
        lines, edited, inserted = generate_log_pair(seed, line_values)
        rows += [(seed, text(*lines)), (10 + seed, text(*edited))]
        expected += [(seed, text(*lines)), (10 + seed, text(*inserted))]
    assert run_line_dedup(spark, rows) == sort_rows(expected)


def test_duplicates_match_source_whose_lines_all_appear_earlier(spark):
    lines, edited, inserted = generate_log_pair(1, range(20))
    sources = [(1, text(*range(20))), (2, text(*lines))]
    duplicates = [(3, edited), (4, lines[1500:1700]), (5, lines[1000:] + lines[:1000])]
    rows = sources + [(doc_id, text(*duplicate)) for doc_id, duplicate in duplicates]
    assert run_line_dedup(spark, rows)[2:] == [(3, text(*inserted)), (4, ""), (5, "")]


def test_empty_input(spark):
    assert run_line_dedup(spark, []) == []
