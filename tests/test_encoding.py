"""Check feature vectors, labels and metrics against MLlib's transformers and evaluator."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

from roadtoll.columns import FEATURES
from roadtoll.feeds import PERSONS
from roadtoll.model.encoding import (
    CODED_FEATURES,
    COUNT_FEATURE,
    Layout,
    fit_class_order,
)
from roadtoll.model.metrics import confusion_counts, overall_scores
from roadtoll.model.rows import store_model_rows
from roadtoll.model.sampling import copy_killed
from roadtoll.model.study_forest import StudyForest
from roadtoll.plans.features import feature_vectors
from tests.compare import assert_same_rows, query_reference
from tests.inputs import text, write_source


@pytest.fixture(scope="module")
def rows(spark, awkward):
    """Return model rows with MLlib's one-hot vector in the ``expected`` column."""
    model_df = store_model_rows(spark, awkward)
    input_cols = [f if f == COUNT_FEATURE else f"{f}_part" for f in FEATURES]
    stages = [
        OneHotEncoder(
            inputCols=CODED_FEATURES, outputCols=[f"{f}_part" for f in CODED_FEATURES]
        ),
        VectorAssembler(inputCols=input_cols, outputCol="expected"),
    ]
    return Pipeline(stages=stages).fit(model_df).transform(model_df)


def encode_as_matrices(layout, df):
    pairs = (
        layout.store_vectors(df, ["expected"]).select("features", "expected").collect()
    )
    return [np.array([vector.toArray() for vector in column]) for column in zip(*pairs)]


def test_feature_vectors_match_mllib(rows):
    np.testing.assert_array_equal(*encode_as_matrices(Layout.learn(rows), rows))


def test_study_forest_uses_published_feature_vectors(spark, awkward):
    expected = {
        (
            row.num_acc,
            row.vehicle_id,
            row.dimension,
            *row.slot_indices,
            *row.slot_values,
        )
        for row in feature_vectors(spark, awkward).collect()
    }
    study = StudyForest.fit(store_model_rows(spark, awkward))
    vectors_df = study.training.union(study.held_out).select(
        "num_acc", "vehicle_id", "features"
    )
    assert {
        (*ids, v.size, *v.indices, *v.values) for *ids, v in vectors_df.collect()
    } == expected


def test_feature_indices_can_exceed_int32(spark, tmp_path):
    persons = [
        text(PERSONS, gender=code, victim=code) for code in (1, 2**31 - 2, 2**31 - 1)
    ]
    source = write_source(tmp_path, {PERSONS: persons})
    assert_same_rows(
        feature_vectors(spark, source), query_reference("feature_vectors", source)
    )


def test_class_order_matches_string_indexer(rows):
    indexer = StringIndexer(inputCol="injury", outputCol="label").fit(copy_killed(rows))
    assert list(map(str, fit_class_order(rows))) == indexer.labels


def test_weighted_metrics_match_mllib_with_unpredicted_class(spark):
    predictions_df = spark.range(500).selectExpr(
        "int(1 + id * id % 7 % 4) AS injury",
        "int(1 + id % 5 % 2 * 3) AS predicted_injury",
    )
    scores = overall_scores(confusion_counts(predictions_df)).first()
    eval_df = predictions_df.selectExpr(
        "double(injury) AS label", "double(predicted_injury) AS prediction"
    )
    for metric in ("recall", "precision"):
        evaluator = MulticlassClassificationEvaluator(
            metricName=f"weighted{metric.title()}"
        )
        assert scores[f"weighted_{metric}"] == pytest.approx(
            evaluator.evaluate(eval_df)
        )
