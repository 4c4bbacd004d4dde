"""Recall and precision from a confusion matrix of ``injury``, ``predicted_injury`` and ``n``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from roadtoll.columns import INJURIES
from roadtoll.functions.measures import sum_counts_where, ratio_or_zero
from roadtoll.operators.counting import sum_counts_by

_CONFUSION_KEYS = ("injury", "predicted_injury")


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Return all 16 cells of the injury confusion matrix, with ``n`` set to 0 for empty cells."""
    cells_sql = ", ".join(
        f"({actual}, {predicted}, 0)" for actual in INJURIES for predicted in INJURIES
    )
    zero_counts = predictions.sparkSession.sql(f"VALUES {cells_sql}")
    return sum_counts_by(
        predictions.selectExpr(*_CONFUSION_KEYS, "1 AS n").union(zero_counts),
        _CONFUSION_KEYS,
    )


def class_scores(confusion_matrix: DataFrame) -> DataFrame:
    """Compute per-class support, predicted and correct counts, recall and precision."""
    unpivoted = confusion_matrix.selectExpr(
        "n",
        "injury = predicted_injury AS hit",
        "stack(2, injury, true, predicted_injury, false) AS (class, is_truth)",
    )
    is_actual = col("is_truth")
    return (
        unpivoted.groupBy(col("class").alias("injury"))
        .agg(
            sum_counts_where(is_actual).alias("support"),
            sum_counts_where(~is_actual).alias("predicted"),
            sum_counts_where(is_actual & col("hit")).alias("correct"),
        )
        .withColumn("class_recall", ratio_or_zero("correct", "support"))
        .withColumn("class_precision", ratio_or_zero("correct", "predicted"))
    )


def overall_scores(confusion_matrix: DataFrame) -> DataFrame:
    """Compute the test set size, majority class share, and weighted recall and precision."""
    return class_scores(confusion_matrix).agg(
        F.sum("support").alias("n_test"),
        try_divide(F.max("support"), F.sum("support")).alias("majority_share"),
        _support_weighted_mean("class_recall").alias("weighted_recall"),
        _support_weighted_mean("class_precision").alias("weighted_precision"),
    )


def _support_weighted_mean(metric_column: str) -> Column:
    return try_divide(F.sum(col(metric_column) * col("support")), F.sum("support"))
