"""Check that random forests are evaluated on held-out rows and produce consistent outputs."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from roadtoll.columns import FEATURES, INJURIES
from roadtoll.feeds import PERSONS
from roadtoll.model.study_forest import StudyForest
from roadtoll.plans import forests
from roadtoll.storage import exists
from tests.compare import query_reference_pandas, collect_sorted_rows
from tests.inputs import text, write_source


def approx_poisson(expected):
    """Match a Poisson count within five standard deviations of ``expected``."""
    return pytest.approx(expected, abs=5 * math.sqrt(expected))


def test_study_forest_beats_majority_class_baseline(spark, medium, tmp_path):
    scores = forests.train_severity_forest(spark, medium, str(tmp_path)).first()
    n_balanced = query_reference_pandas("label_index", medium).n_balanced.sum()
    assert scores.n_model_rows == len(query_reference_pandas("model_rows", medium))
    assert (scores.n_train, scores.n_test) == (
        approx_poisson(0.7 * n_balanced),
        approx_poisson(0.3 * n_balanced),
    )
    assert scores.weighted_recall >= scores.majority_share + 0.03
    assert spark.read.parquet(f"{tmp_path}/forest_scores").first().seconds > 0


def test_confusion_matrix_has_all_cells(spark, awkward):
    confusion_pdf = forests.forest_confusion(spark, awkward).toPandas()
    assert (
        len(confusion_pdf)
        == len(confusion_pdf.drop_duplicates(["injury", "predicted_injury"]))
        == 16
    )
    for label in query_reference_pandas("label_index", awkward).itertuples():
        class_pdf = confusion_pdf[confusion_pdf.injury == label.injury]
        assert class_pdf.n.sum() == approx_poisson(0.3 * label.n_balanced)
        assert class_pdf.row_pct.sum() == pytest.approx(100)


def test_confusion_matrix_is_readable_after_vector_file_cleanup(
    spark, stray_code, monkeypatch
):
    original_predictions = StudyForest.predictions
    vector_files = []
    held_out_counts = []

    def recording_predictions(study):
        vector_files.extend(study.points.inputFiles())
        held_out_counts.append(study.held_out.count())
        return original_predictions(study)

    monkeypatch.setattr(StudyForest, "predictions", recording_predictions)
    confusion_df = forests.forest_confusion(spark, stray_code)
    assert vector_files and not any(exists(spark, path) for path in vector_files)
    assert held_out_counts == [confusion_df.toPandas().n.sum()]


def test_importances_favour_predictive_features(spark, medium):
    ranked_pdf = (
        forests.forest_feature_importance(spark, medium).toPandas().sort_values("rn")
    )
    importance = ranked_pdf.set_index("feature").importance
    assert sorted(importance.index) == sorted(FEATURES)
    assert importance.is_monotonic_decreasing and importance.sum() == pytest.approx(1)
    strong_features = ["max_severity", "vehicle_type", "safety_equipment_1", "victim"]
    weak_features = ["longitudinal_profile", "plan_layout", "infrastructure", "shock"]
    assert importance[strong_features].sum() > importance[weak_features].sum()


def test_max_fit_rows_does_not_change_reported_counts(spark, small, monkeypatch):
    original_fit = RandomForestClassifier.fit
    fit_row_counts = []

    def counting_fit(estimator, df):
        fit_row_counts.append(df.count())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", counting_fit)
    full_scores = forests.train_severity_forest(spark, small).first()
    capped_scores = forests.train_severity_forest(
        spark, small, max_fit_rows=200
    ).first()
    assert fit_row_counts == [full_scores.n_train, approx_poisson(200)]
    assert capped_scores[:4] == full_scores[:4]


def test_importances_map_to_correct_features_with_outlier_code(spark, stray_code):
    ranked_df = forests.forest_feature_importance(spark, stray_code)
    importance = dict(collect_sorted_rows(ranked_df, "feature", "importance"))
    assert sorted(importance) == sorted(FEATURES)
    assert importance["gender"] > 0.5
    assert importance["gender"] + importance["alone_pedestrian"] == pytest.approx(1)


def test_confusion_matrix_is_complete_with_outlier_code(spark, stray_code):
    cells = collect_sorted_rows(forests.forest_confusion(spark, stray_code))
    nonzero_cells = [
        (injury, predicted, pct) for injury, predicted, n, pct in cells if n
    ]
    assert len(cells) == 16 and nonzero_cells == [(1, 1, 100), (3, 3, 100)]


def test_fit_drops_unused_slots_and_preserves_rows_and_values(
    spark, stray_code, monkeypatch
):
    original_fit = RandomForestClassifier.fit
    fit_rows = []

    def recording_fit(estimator, df):
        fit_rows.extend(df.select("features", estimator.getFeaturesCol()).collect())
        active_slots = sorted(
            {
                slot
                for full_vector, _ in fit_rows
                for slot in full_vector.indices.tolist()
            }
        )
        for full_vector, compact_vector in fit_rows:
            assert full_vector.size > 999_999_999 and compact_vector.size == len(
                active_slots
            )
            assert compact_vector.toArray().tolist() == [
                full_vector[slot] for slot in active_slots
            ]
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestClassifier, "fit", recording_fit)
    scores = forests.train_severity_forest(spark, stray_code).first()
    assert len(fit_rows) == scores.n_train == 200 - scores.n_test
    assert scores.weighted_recall == 1


def test_large_fit_does_not_cache_unused_slots(spark, many_rows, fitted_slots):
    scores = forests.train_severity_forest(spark, many_rows).first()
    assert fitted_slots == [3]
    assert scores.n_model_rows == scores.n_train + scores.n_test == 400_000
    assert scores.weighted_recall == 1


def test_large_fit_produces_complete_confusion_matrix(spark, many_rows, fitted_slots):
    cells = collect_sorted_rows(forests.forest_confusion(spark, many_rows))
    nonzero_cells = [(injury, predicted, n) for injury, predicted, n, _ in cells if n]
    assert fitted_slots == [3]
    assert len(cells) == 16 and nonzero_cells == [
        (1, 1, approx_poisson(60_000)),
        (3, 3, approx_poisson(60_000)),
    ]


def test_vector_overflow_error_reports_code_and_column(spark, tmp_path):
    source = write_source(tmp_path, {PERSONS: [text(PERSONS, gender=2**31 - 1)]})
    with pytest.raises(ValueError, match="2147483647 in column gender"):
        forests.forest_feature_importance(spark, source)


def test_single_class_gives_zero_importances(spark, tmp_path):
    persons = [text(PERSONS, gender=code) for code in (1, 2, 3)] * 10
    ranked_df = forests.forest_feature_importance(
        spark, write_source(tmp_path, {PERSONS: persons})
    )
    assert collect_sorted_rows(ranked_df) == [
        (f, 0.0, rn) for rn, f in enumerate(sorted(FEATURES), start=1)
    ]


def test_training_on_empty_input_raises(spark, empty):
    with pytest.raises(ValueError, match="no rows"):
        forests.train_severity_forest(spark, empty)


def test_leak_free_forest_is_evaluated_on_held_out_accidents(spark, medium):
    scores_pdf = (
        forests.forest_leak_free(spark, medium)
        .toPandas()
        .set_index("injury")
        .sort_index()
    )
    split_pdf = query_reference_pandas("usable_rows", medium).merge(
        query_reference_pandas("split_by_accident", medium)
    )
    split_sizes = split_pdf.groupby(["side", "injury"]).size()
    assert list(scores_pdf.index) == list(INJURIES)
    assert list(scores_pdf.n_train) == list(split_sizes["train"])
    assert list(scores_pdf.support) == list(split_sizes["test"])
    assert scores_pdf.predicted.sum() == scores_pdf.support.sum()
    assert scores_pdf.class_recall.mean() > 0.27


def test_tuning_selects_best_mean_recall(spark, medium):
    trials_pdf = forests.forest_tuning(spark, medium).toPandas()
    usable_pdf = query_reference_pandas("usable_rows", medium)
    assert len(trials_pdf) == 12
    assert list(trials_pdf.n_test) == list(
        (usable_pdf.num_acc % 3).value_counts()[trials_pdf.fold]
    )
    mean_recalls = trials_pdf.groupby(["n_trees", "max_depth"]).weighted_recall.mean()
    chosen_pdf = trials_pdf[trials_pdf.chosen]
    assert (
        list(zip(chosen_pdf.n_trees, chosen_pdf.max_depth))
        == [mean_recalls.idxmax()] * 3
    )
    assert mean_recalls.max() > usable_pdf.injury.value_counts(normalize=True).max()


def test_tuning_on_single_accident_returns_null_scores(spark, tmp_path):
    trials_df = forests.forest_tuning(spark, write_source(tmp_path, {}))
    assert set(
        collect_sorted_rows(trials_df, "weighted_recall", "weighted_precision")
    ) == {(None, None)}
    chosen_trials = collect_sorted_rows(
        trials_df.where("chosen"), "n_trees", "max_depth", "fold", "n_test"
    )
    assert chosen_trials == [(8, 5, 0, 0), (8, 5, 1, 1), (8, 5, 2, 0)]
