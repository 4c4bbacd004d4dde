"""Tests that SimHash groups match a brute-force pairwise comparison."""

import random

import pytest

from roadtoll.llm import simhash
from roadtoll.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicate_groups,
)
from roadtoll.storage import create_small_df
from tests.llm.brute_force import fingerprint, linked_values, simhash_groups
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)


def near_duplicate_rows():
    near_duplicates = [
        (n, f"{generate_text(n % 3, 900)} {generate_text(n, n // 3)}")
        for n in range(30)
    ]
    return [
        *edge_case_rows(),
        *near_duplicates,
        (40, generate_text(0, 900).replace("k", "K")),
    ]


def test_fingerprints_and_groups_match_brute_force(spark):
    actual = near_duplicate_groups(
        create_documents_df(spark, near_duplicate_rows())
    ).collect()
    assert sort_rows(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == sort_rows(simhash_groups(near_duplicate_rows()))
    assert len({row.fingerprint for row in actual if row.component_id == 0}) > 2


def test_fingerprint_is_independent_of_shingle_block_size(monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_SHINGLES", 7)
    for text in (generate_text(n_words, n_words) for n_words in range(40)):
        assert simhash.fingerprint(text.encode()) % 2**64 == fingerprint(text)


@pytest.mark.parametrize(("max_bits", "bucket_limit"), [(3, 1024), (3, 24), (5, 64)])
def test_splitting_oversized_buckets_preserves_clusters(spark, max_bits, bucket_limit):
    rng, values = random.Random(1), [0, -1]
    for _ in range(400):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(1, max_bits + 2))
        )
        values.append(((rng.choice(values) ^ flip_mask) + 2**63) % 2**64 - 2**63)
    fingerprints_df = create_small_df(
        spark, [(value,) for value in set(values)], "fingerprint bigint"
    )
    clusters = dict(
        cluster_fingerprints(fingerprints_df, max_bits, bucket_limit).collect()
    )
    min_by_cluster = {
        clusters.get(value, value): value for value in sorted(values, reverse=True)
    }
    assert {v: min_by_cluster[clusters.get(v, v)] for v in values} == linked_values(
        set(values), max_bits
    )


def test_keeps_exactly_one_row_per_group(spark):
    docs_df = create_documents_df(spark, near_duplicate_rows())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    reference_rows = simhash_groups(near_duplicate_rows())
    group_by_hash = linked_values({value for _, value, _ in reference_rows}, 3)
    expected = {
        (group_by_hash[value], component_id)
        for _, value, component_id in reference_rows
    }
    actual = (
        (group_by_hash[fingerprint(row.text)], row.doc_id)
        for row in deduped_df.collect()
    )
    assert sort_rows(actual) == sort_rows(expected)


def test_empty_input(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
