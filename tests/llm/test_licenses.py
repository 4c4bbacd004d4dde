"""Tests that the filtered similarity join matches a brute-force block-template comparison."""

import random

import pytest

from roadtoll.llm import licenses
from tests.llm.brute_force import find_licenses
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)


def scan_license_labels(spark, rows, **kwargs):
    result = licenses.scan_licenses(
        create_documents_df(spark, rows), **kwargs
    ).collect()
    actual = [
        (doc_id, n_words, list(map(tuple, mentions)), list(map(tuple, matches)))
        for doc_id, n_words, mentions, matches in result
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, *find_licenses(text, **kwargs)) for doc_id, text in rows
    )
    return {row.doc_id: {match.label for match in row.matches} for row in result}


def test_detects_license_notices_among_edge_case_rows(spark):
    wrapped_notice = (
        "# Redistribution and use in source and binary forms, with or\n"
        "# without CHANGES, are permitted provided that the following conditions are met"
    )
    rows = [
        (
            1,
            f"{generate_text(1, 30)}.\nReleased under the MIT license.\nmit-License, Apache\nLICENSE",
        ),
        (2, f"{generate_text(2, 30)}\n\n{wrapped_notice}"),
        (3, "Licensed under CC BY-NC 4.0."),
        (
            4,
            "All is well.\nRights are reserved.\nmit licenses, émit license, general public",
        ),
        (None, "the GNU General Public License"),
        *[(5, "All rights reserved.")] * 2,
    ]
    labels = scan_license_labels(spark, [*edge_case_rows(), *rows])
    assert [labels[n] for n in (1, 2, 4)] == [{"mit"}, {"bsd"}, set()]
    assert labels[3] == {"creative-commons", "cc-by-nc"}


@pytest.mark.parametrize(
    ("threshold", "broadcast_entries"), [(0.5, 0), (0.8, 10**6), (1.0, 10**6)]
)
def test_candidate_filters_preserve_all_matches(
    spark, monkeypatch, threshold, broadcast_entries
):
    monkeypatch.setattr(licenses, "BROADCAST_ENTRIES", broadcast_entries)
    rng = random.Random(3)

    def generate_sentence():
        return " ".join(
            rng.choices("abcdefghijklmn", range(1, 15), k=rng.randint(1, 16))
        )

    templates = [(f"label{n % 5}", generate_sentence()) for n in range(12)]
    rows = [(n, ".\n".join(generate_sentence() for _ in range(4))) for n in range(80)]
    assert any(
        scan_license_labels(
            spark, rows, templates=templates, threshold=threshold
        ).values()
    )


def test_empty_input_and_empty_templates(spark):
    assert scan_license_labels(spark, []) == {}
    assert scan_license_labels(spark, [(1, "MIT License")], templates=[]) == {1: set()}
