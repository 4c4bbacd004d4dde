"""Tests that reports on a sample corpus match plain Python reference implementations."""

import hashlib
import zlib

import pytest
from tokenizers import Tokenizer

from roadtoll.llm import queries
from roadtoll.llm.tokens import vocabulary_path
from tests.llm import brute_force
from tests.llm.corpus import sort_rows


@pytest.fixture(scope="module")
def texts(spark, small):
    return dict(queries.read_table(spark, small).select("doc_id", "text").collect())


def test_packed_pieces(spark, small, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.PACKING_VOCABULARY))
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, small).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        token_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            b"".join(n.to_bytes(4, "little") for n in token_ids)
        )


def test_repeated_passage_report(spark, small, texts):
    assert sort_rows(
        queries.repeated_passage_report(spark, small).collect()
    ) == sort_rows(
        (*fields, hashlib.sha256(" ".join(remaining_words).encode()).hexdigest())
        for *fields, remaining_words in brute_force.remove_duplicate_passages(
            texts.items(), 35
        )
    )


def test_near_duplicate_report(spark, small, texts):
    assert sort_rows(
        queries.near_duplicate_report(spark, small).collect()
    ) == sort_rows(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force.simhash_groups(
            texts.items()
        )
    )


def test_shard_manifest(spark, small, texts):
    manifest = queries.shard_manifest(spark, small).collect()
    assert {row.shard for row in manifest} == set(range(8))
    assert sort_rows(row[:3] for row in manifest) == sort_rows(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    )


def test_license_report(spark, small, texts):
    report = queries.license_report(spark, small).collect()
    assert len(report) == len(texts)
    assert any(row.labels != row.base_labels for row in report)
    for row in report:
        n_words, mentions, matches = brute_force.find_licenses(texts[row.doc_id])
        starts = [start for start, _ in mentions] or [None]
        base_labels = {label for _, label in mentions}
        assert row[1:6] == (
            n_words,
            len(mentions),
            starts[0],
            starts[-1],
            ",".join(sorted(base_labels)),
        )
        assert row.labels == ",".join(
            sorted(base_labels | {match[2] for match in matches})
        )


def test_token_report(spark, small, texts):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.COUNTING_VOCABULARY))
    token_counts = {
        doc_id: len(tokenizer.encode(text)) for doc_id, text in texts.items()
    }
    assert sort_rows(queries.token_report(spark, small).collect()) == sort_rows(
        (doc_id, len(texts[doc_id].encode()), n, n > 1024)
        for doc_id, n in token_counts.items()
    )


def test_quality_report(spark, small, texts):
    report_df = queries.quality_report(spark, small).select(
        "doc_id", *brute_force.MEASURES
    )
    assert sort_rows(report_df.collect()) == sort_rows(
        (doc_id, *brute_force.quality_measures(text)) for doc_id, text in texts.items()
    )


def test_contamination_report(spark, small, texts):
    items = [
        row.text for row in queries.read_table(spark, small, "benchmark").collect()
    ]
    report = queries.contamination_report(spark, small).where("contaminated").collect()
    contaminated_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert {row.doc_id for row in report} == contaminated_ids != set()


def test_url_report(spark, small):
    report = queries.url_report(spark, small).collect()
    assert len(report) == queries.read_table(spark, small, "pages").count()
    for row in report:
        matching_rules = [
            (len(host + path), host + path, verdict)
            for host, path, verdict in queries.URL_RULES
            if f".{row.host}".endswith(f".{host}") and row.path.startswith(path)
        ]
        assert (row.rule, row.verdict) == max(
            matching_rules, default=(0, None, "allow")
        )[1:]


def test_common_block_report(spark, small, texts):
    def get_distinct_lines(contents):
        return {
            line.strip() for content in contents for line in content.split("\n")
        } - {""}

    deduped_texts = [
        row.text
        for row in queries.common_block_report(spark, small).collect()
        if row.text
    ]
    assert len(set(deduped_texts)) == len(deduped_texts) < len(texts)
    assert get_distinct_lines(deduped_texts) == get_distinct_lines(texts.values())
