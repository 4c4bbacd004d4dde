"""Standalone jobs for each step of preprocessing the wide table for the injury model."""

import logging

from pyspark.sql import DataFrame, SparkSession

from roadtoll.columns import MODEL_COLUMNS
from roadtoll.concurrency import run_concurrently
from roadtoll.functions.codes import has_injury_class
from roadtoll.functions.measures import percent_of_total
from roadtoll.model import sampling
from roadtoll.model.encoding import (
    Layout,
    encode_label,
    build_label_table,
    build_layout_table,
    fit_class_order,
)
from roadtoll.model.rows import (
    TRACE_COLUMNS,
    count_model_rows,
    is_encodable,
    read_model_rows,
    store_model_rows,
)
from roadtoll.model.sampling import KILLED_COPIES, SEED, TRAIN_SHARE
from roadtoll.operators.counting import count_by
from roadtoll.operators.tally import count_details
from roadtoll.operators.wide import details
from roadtoll.sources.lines import Source
from roadtoll.sources.provenance import record_or_verify_provenance, resolve_output_dir
from roadtoll.sources.tables import read_tables
from roadtoll.storage import publish, stash

log = logging.getLogger(__name__)


def injury_class_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return counts and percentages for the four injury classes, showing the class imbalance."""
    counts = count_details(read_tables(spark, source), ["injury"], has_injury_class())
    return counts.withColumn("pct", percent_of_total("n"))


def model_rows(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Return the valid model input rows, without identifier columns.

    Rows with a negative code can't be encoded. They are quarantined in ``set_aside`` and their
    count is logged.
    """
    output_dir = resolve_output_dir(spark, "model_rows", source, output_dir)
    candidates = stash(
        details(read_tables(spark, source)).where(has_injury_class()), "candidates"
    )
    path = f"{output_dir}/set_aside"
    quarantined_df = publish(candidates.where(~is_encodable()), path)
    log.warning(
        "Set aside %d rows with a negative code in %s", quarantined_df.count(), path
    )
    return candidates.where(is_encodable()).selectExpr(*MODEL_COLUMNS)


def oversample_killed(
    spark: SparkSession,
    source: Source,
    mean_copies: float = KILLED_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """Rebalance the model rows by oversampling fatalities with replacement (12x by default).

    The sample is materialized so it stays consistent across reads, even after executor loss.
    """
    model_df = read_model_rows(spark, source).selectExpr(*MODEL_COLUMNS)
    return stash(
        sampling.poisson_sample_killed(model_df, mean_copies, seed), "balanced"
    )


def oversample_exact(
    spark: SparkSession, source: Source, copies: int = KILLED_COPIES
) -> DataFrame:
    """Rebalance the model rows deterministically, with ``copies`` numbered rows per fatality."""
    return sampling.copy_killed(
        read_model_rows(spark, source).selectExpr(*MODEL_COLUMNS), copies
    )


def split_random(
    spark: SparkSession,
    source: Source,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Randomly assign each model row to the train or test split (``side``).

    The result is materialized so the assignment stays consistent across reads.
    """
    model_df = read_model_rows(spark, source).selectExpr(*MODEL_COLUMNS)
    return stash(
        model_df.withColumn("side", sampling.random_split_column(train_share, seed)),
        "split",
    )


def split_by_accident(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Write a train/test split of the model rows, keeping each accident in a single split.

    The ``split/side=train`` and ``split/side=test`` partitions are written in one pass. Returns
    each accident's split and row count, computed from the written data.
    """
    output_dir = resolve_output_dir(spark, "split_by_accident", source, output_dir)
    record_or_verify_provenance(
        spark, output_dir, "split", train_share=train_share, seed=seed
    )
    model_df = read_model_rows(spark, source).selectExpr("num_acc", *MODEL_COLUMNS)
    split_df = model_df.withColumn(
        "side", sampling.accident_split_column(train_share, seed)
    )
    published_df = publish(split_df, f"{output_dir}/split", partition_by="side")
    return count_by(published_df, ["num_acc", "side"], "n_rows")


def onehot_layout(spark: SparkSession, source: Source) -> DataFrame:
    """Return the one-hot layout: each column's size and offset, and the vector dimension."""
    return build_layout_table(read_model_rows(spark, source))


def label_index(spark: SparkSession, source: Source) -> DataFrame:
    """Map injury classes to label indices, assigned by class frequency after rebalancing."""
    return build_label_table(count_model_rows(read_tables(spark, source), ["injury"]))


def feature_vectors(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each model row as a label and a sparse one-hot feature vector."""
    model_df = store_model_rows(spark, source)
    layout, class_order = run_concurrently(
        spark, lambda: Layout.learn(model_df), lambda: fit_class_order(model_df)
    )
    return layout.encode(model_df, TRACE_COLUMNS).select(
        "num_acc",
        "vehicle_id",
        encode_label(class_order),
        "dimension",
        "slot_indices",
        "slot_values",
    )
