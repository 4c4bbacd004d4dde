"""Training, evaluation and inference jobs for the random forest injury model.

Training sets larger than ``max_fit_rows`` are uniformly downsampled to roughly that size for
fitting. Feature encoding, labels, counts and metrics always use the unsampled data.
"""

import logging
import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, col, desc, desc_nulls_last, lit, pmod, rank

from roadtoll.columns import UNKNOWN_INJURY
from roadtoll.concurrency import map_concurrently, run_concurrently
from roadtoll.functions.measures import percent_of_total, row_number_by, total
from roadtoll.model.forest import (
    LEAK_FREE_FEATURES,
    MAX_FIT_ROWS,
    code_points,
    fit_forest,
    predict,
    saved_forest,
)
from roadtoll.model.metrics import class_scores, confusion_counts, overall_scores
from roadtoll.model.rows import (
    count_model_rows,
    read_model_rows,
    select_model_rows,
    store_model_rows,
)
from roadtoll.model.sampling import accident_split_column
from roadtoll.model.study_forest import StudyForest
from roadtoll.operators.counting import count_by
from roadtoll.operators.wide import details
from roadtoll.sources.lines import Source
from roadtoll.sources.provenance import record_or_verify_provenance, resolve_output_dir
from roadtoll.sources.tables import read_tables
from roadtoll.storage import (
    exists,
    new_folder,
    publish,
    release,
    create_small_df,
    stash,
)

log = logging.getLogger(__name__)

FOLDS = 3
# Hyperparameter grid: number of trees and maximum depth.
TUNING_TREES = (8, 16)
TUNING_DEPTHS = (5, 8)
TUNING_PARALLELISM = 4

_SCORES_SCHEMA = "n_test bigint, majority_share double, weighted_recall double, weighted_precision double"


def train_severity_forest(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Train the study's forest from raw lines and report its weighted recall and precision."""
    output_dir = resolve_output_dir(spark, "train_severity_forest", source, output_dir)
    load_model_rows = partial(store_model_rows, spark, source)
    return publish_forest_scores(spark, load_model_rows, output_dir, max_fit_rows).drop(
        "seconds"
    )


def publish_forest_scores(
    spark: SparkSession,
    model_rows: Callable[[], DataFrame],
    output_dir: str,
    max_fit_rows: int,
) -> DataFrame:
    """Write ``forest_scores``: a single row with row counts, test metrics and elapsed seconds.

    ``model_rows`` returns the materialized model input. It isn't called if the output exists.
    """
    record_or_verify_provenance(
        spark, output_dir, "forest_scores", max_fit_rows=max_fit_rows
    )
    path = f"{output_dir}/forest_scores"
    if exists(spark, path):
        return spark.read.parquet(path)
    start_time = time.monotonic()
    model_df = model_rows()
    forest = StudyForest.fit(model_df, max_fit_rows)
    scores_df = overall_scores(confusion_counts(forest.predictions()))
    *row_counts, scores = run_concurrently(
        spark, model_df.count, forest.training.count, scores_df.first
    )
    elapsed_seconds = time.monotonic() - start_time
    release(model_df, forest.points)
    log.info(
        "Preparing, fitting and testing the forest took %.1f s: %s",
        elapsed_seconds,
        scores.asDict(),
    )
    schema = f"n_model_rows bigint, n_train bigint, {_SCORES_SCHEMA}, seconds double"
    return publish(
        create_small_df(spark, [(*row_counts, *scores, elapsed_seconds)], schema), path
    )


def forest_test_predictions(
    spark: SparkSession, source: Source, max_fit_rows: int = MAX_FIT_ROWS
) -> DataFrame:
    """Return the study forest's predicted injury and class probabilities for each test row."""
    return _train_study_forest(spark, source, max_fit_rows).predictions()


def forest_confusion(
    spark: SparkSession, source: Source, max_fit_rows: int = MAX_FIT_ROWS
) -> DataFrame:
    """Compute the study forest's confusion matrix on the test set.

    The counts are materialized eagerly, so the result references neither the model nor its
    feature data.
    """
    forest = _train_study_forest(spark, source, max_fit_rows)
    counts = stash(confusion_counts(forest.predictions()), "confusion")
    release(forest.points)
    return counts.withColumn("row_pct", percent_of_total("n", ["injury"]))


def forest_feature_importance(
    spark: SparkSession, source: Source, max_fit_rows: int = MAX_FIT_ROWS
) -> DataFrame:
    """Rank the study forest's features by importance."""
    forest = _train_study_forest(spark, source, max_fit_rows)
    release(forest.points)
    importances = forest.importances()
    importances_df = create_small_df(
        spark, list(importances.items()), "feature string, importance double"
    )
    return importances_df.withColumn(
        "rn", row_number_by([desc("importance"), "feature"])
    )


def baseline_weighted_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate a baseline that predicts the accident's maximum severity for every person."""
    counts = count_model_rows(read_tables(spark, source), ["injury", "max_severity"])
    class_metrics = class_scores(
        counts.withColumnRenamed("max_severity", "predicted_injury")
    )
    weighted_metrics = {
        f"weighted_{metric}": total(col(f"class_{metric}") * col("support"))
        / total("support")
        for metric in ("recall", "precision")
    }
    return class_metrics.where("support > 0").withColumns(weighted_metrics)


def forest_leak_free(
    spark: SparkSession, source: Source, max_fit_rows: int = MAX_FIT_ROWS
) -> DataFrame:
    """Evaluate a forest per injury class without the data leakage that inflates the study's scores.

    The train/test split is grouped by accident, only the training set is rebalanced, and
    ``max_severity`` is excluded from the features.
    """
    model_df = read_model_rows(spark, source).withColumn(
        "side", accident_split_column()
    )
    features_df = code_points(model_df, LEAK_FREE_FEATURES, ["side"])
    train_df = features_df.where("side = 'train'")
    test_df = features_df.where("side = 'test'")
    model = fit_forest(train_df, max_fit_rows=max_fit_rows)
    scores = class_scores(confusion_counts(predict(model, test_df, ["injury"])))
    return (
        count_by(train_df, ["injury"], "n_train")
        .join(scores, "injury", "right")
        .fillna(0)
    )


def forest_tuning(
    spark: SparkSession,
    source: Source,
    trees: Sequence[int] = TUNING_TREES,
    depths: Sequence[int] = TUNING_DEPTHS,
    folds: int = FOLDS,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Cross-validate the leak-free forest's tree count and depth, with folds grouped by accident.

    ``chosen`` marks the hyperparameters with the best mean weighted recall. Ties go to the smaller
    forest.
    """
    model_df = read_model_rows(spark, source).withColumn(
        "fold", pmod("num_acc", lit(folds))
    )
    features_df = code_points(model_df, LEAK_FREE_FEATURES, ["fold"])
    fold_sizes = dict(count_by(features_df, ["fold"]).collect())

    def evaluate_trial(trial: tuple[int, int, int]) -> tuple:
        n_trees, max_depth, fold = trial
        if fold not in fold_sizes or len(fold_sizes) == 1:
            return (*trial, fold_sizes.get(fold, 0), None, None, None)
        train_df = features_df.where(features_df.fold != fold)
        val_df = features_df.where(features_df.fold == fold)
        model = fit_forest(
            train_df, trees=n_trees, max_depth=max_depth, max_fit_rows=max_fit_rows
        )
        confusion = confusion_counts(predict(model, val_df, ["injury"]))
        return (*trial, *overall_scores(confusion).first())

    trials = [
        (n, depth, fold) for n in trees for depth in depths for fold in range(folds)
    ]
    results = map_concurrently(spark, evaluate_trial, trials, TUNING_PARALLELISM)
    release(features_df)
    param_cols = ["n_trees", "max_depth"]
    rank_window = Window.orderBy(desc_nulls_last("mean_recall"), *param_cols)
    return (
        create_small_df(
            spark, results, f"n_trees int, max_depth int, fold int, {_SCORES_SCHEMA}"
        )
        .withColumn(
            "mean_recall", avg("weighted_recall").over(Window.partitionBy(*param_cols))
        )
        .withColumn("chosen", rank().over(rank_window) == 1)
        .drop("majority_share", "mean_recall")
    )


def score_unknown_injuries(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Predict the injury class of people with no recorded outcome, using a saved forest.

    The model is loaded from ``injury_model`` in the output directory, or trained first if missing.
    """
    output_dir = output_dir or new_folder(spark, "score_unknown_injuries")
    details_df = stash(details(read_tables(spark, source)), "details")
    model_path = f"{output_dir}/injury_model"
    load_model_rows = partial(select_model_rows, details_df)
    model = saved_forest(
        spark, model_path, LEAK_FREE_FEATURES, load_model_rows, max_fit_rows
    )
    unlabeled_df = details_df.where(col("injury") == UNKNOWN_INJURY)
    return predict(model, unlabeled_df, ["num_acc", "vehicle_id", "victim"])


def _train_study_forest(
    spark: SparkSession, source: Source, max_fit_rows: int
) -> StudyForest:
    model_df = store_model_rows(spark, source)
    forest = StudyForest.fit(model_df, max_fit_rows)
    release(model_df)
    return forest
