"""Tests for exact quality metrics and for classifier accuracy and calibration on held-out rows."""

import numpy as np
import pytest

from roadtoll.llm import quality
from roadtoll.llm.quality import QualityModel, score_quality, train_quality_model
from roadtoll.llm.queries import read_table
from roadtoll.storage import create_small_df
from tests.llm.brute_force import MEASURES, quality_measures
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_text,
)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_metrics_for_edge_case_rows_without_labels(spark):
    rows = [
        *edge_case_rows(),
        (1, "a b\n\n \na b\na b \n \n#*$%&|<>!\na b"),
        (2, f"{generate_text(1, 5)} {generate_text(2, 40)} {generate_text(1, 5)}"),
        (3, f"{generate_text(1, 5)} {generate_text(2, 39)} {generate_text(1, 5)}"),
        (4, "so " * 6 + generate_text(4, 4)),
    ]
    docs_df = create_documents_df(spark, rows)
    scored_df = score_quality(docs_df, train_quality_model(docs_df, labels(spark, [])))
    expected = ((doc_id, *quality_measures(text)) for doc_id, text in rows)
    assert sort_rows(scored_df.select("doc_id", *MEASURES).collect()) == sort_rows(
        expected
    )
    assert scored_df.where("kept = base_failed OR p_good != 0.5").isEmpty()


@pytest.mark.parametrize("block", [1, 3, 16])
def test_margin_is_independent_of_ngram_block_size(monkeypatch, block):
    model = QualityModel(
        np.random.default_rng(0).normal(size=1 << quality.FEATURE_BITS)
    )
    texts = [
        text.encode()
        for text in ("", " ", "a b " * 8, generate_text(1, 20), "\U0001f600é" * 8)
    ]
    expected = [model.margin(text, text.split()) for text in texts]
    monkeypatch.setattr(quality, "BLOCK_POSITIONS", block)
    assert [model.margin(text, text.split()) for text in texts] == expected


def test_accuracy_and_calibration_on_held_out_labels(spark, medium):
    docs_df = read_table(spark, medium)
    labels_df = read_table(spark, medium, "labels")
    model = train_quality_model(docs_df, labels_df.where("doc_id % 3 > 0"))
    holdout_pdf = (
        score_quality(docs_df, model)
        .join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .toPandas()
    )
    assert holdout_pdf.kept[holdout_pdf.quality == 1].mean() >= 0.98
    assert (holdout_pdf.p_good[holdout_pdf.quality == 0] < 0.5).mean() >= 0.9
    assert ((holdout_pdf.p_good - holdout_pdf.quality) ** 2).mean() < 0.02
    assert holdout_pdf.p_good.mean() == pytest.approx(
        holdout_pdf.quality.mean(), abs=0.03
    )


def test_model_is_unaffected_by_invalid_labels_duplicates_and_partitioning(spark):
    rows = [
        (n, generate_text(n, 40).replace(" ", " " if n % 2 else "$$$ "))
        for n in range(200)
    ]
    clean_labels = [(n, n % 2) for n in range(200)]
    dirty_labels = [
        *clean_labels,
        *clean_labels[:9],
        (None, 1),
        (3, None),
        (4, 7),
        (5000, 0),
    ]
    clean_model = train_quality_model(
        create_documents_df(spark, rows), labels(spark, clean_labels), max_rows=120
    )
    docs_df = create_documents_df(spark, [*rows[::-1], *rows[:9], *edge_case_rows()], 5)
    dirty_model = train_quality_model(
        docs_df, labels(spark, dirty_labels), max_rows=120
    )
    assert np.array_equal(clean_model.weights, dirty_model.weights)
    assert (clean_model.slope, clean_model.intercept) == (
        dirty_model.slope,
        dirty_model.intercept,
    )
    accepted_rows = (
        score_quality(create_documents_df(spark, rows), clean_model)
        .where("kept")
        .select("doc_id")
        .collect()
    )
    assert sorted(row.doc_id for row in accepted_rows) == list(range(1, 200, 2))


@pytest.mark.parametrize("seed", range(3))
def test_learns_minority_class_from_three_examples(spark, seed):
    # The texts are synthetic, and the first three are deliberately corrupted.
    rows = [
        (n, generate_text(n, 40).replace(" ", " " if n >= 3 else "$$$ "))
        for n in range(40)
    ]
    docs_df = create_documents_df(spark, rows)
    labels_df = labels(spark, [(n, int(n >= 3)) for n in range(40)])
    scored_df = score_quality(
        docs_df, train_quality_model(docs_df, labels_df, seed=seed)
    )
    assert sorted(row.doc_id for row in scored_df.where("NOT kept").collect()) == [
        0,
        1,
        2,
    ]


def test_single_class_labels_and_empty_input(spark):
    docs_df = create_documents_df(spark, [(n, generate_text(n, 20)) for n in range(8)])
    model = train_quality_model(docs_df, labels(spark, [(n, 1) for n in range(8)]))
    assert score_quality(docs_df, model).where("kept").count() == 8
    empty_df = create_documents_df(spark, [])
    assert (
        score_quality(
            empty_df, train_quality_model(empty_df, labels(spark, []))
        ).collect()
        == []
    )
