"""Check that sampling and splits follow the expected distributions and account for every row."""

import math
from collections import Counter

import numpy as np
import pytest

from roadtoll.columns import KILLED, MODEL_COLUMNS
from roadtoll.model.sampling import random_split_column, poisson_sample_killed
from roadtoll.plans.features import (
    model_rows,
    oversample_killed,
    split_by_accident,
    split_random,
)
from tests.compare import (
    assert_same_rows,
    query_reference,
    query_reference_pandas,
    collect_sorted_rows,
)


def test_oversampling_affects_only_killed_class(spark, awkward):
    counts_before = Counter(
        query_reference_pandas("model_rows", awkward).itertuples(index=False)
    )
    counts_after = Counter(collect_sorted_rows(oversample_killed(spark, awkward)))
    assert set(counts_after) <= set(counts_before)
    assert all(
        counts_after[row] == n
        for row, n in counts_before.items()
        if row.injury != KILLED
    )
    expected = 12 * sum(n for row, n in counts_before.items() if row.injury == KILLED)
    actual = sum(counts_after[row] for row in counts_before if row.injury == KILLED)
    assert 0 < expected and abs(actual - expected) <= 5 * math.sqrt(expected)


@pytest.mark.parametrize("mean", [0.5, 12])
def test_copy_counts_are_poisson_distributed(spark, mean):
    killed_df = spark.range(40_000).selectExpr("id", f"{KILLED} AS injury")
    copy_counts = np.bincount(
        poisson_sample_killed(killed_df, mean).toArrow()["id"], minlength=40_000
    )
    for count in range(20):
        probability = math.exp(-mean) * mean**count / math.factorial(count)
        assert np.mean(copy_counts == count) == pytest.approx(probability, abs=0.01)


def test_split_is_independent_of_oversampling(spark):
    killed_df = spark.range(20_000).selectExpr("id", f"{KILLED} AS injury")
    splits = (
        poisson_sample_killed(killed_df, 1)
        .select(random_split_column().alias("side"))
        .toPandas()
        .side
    )
    assert (splits == "train").mean() == pytest.approx(0.7, abs=0.015)


def test_random_split_returns_each_row_once(spark, small):
    split_df = split_random(spark, small)
    assert_same_rows(split_df.drop("side"), query_reference("model_rows", small))
    for _, class_pdf in split_df.toPandas().groupby("injury"):
        deviation = (class_pdf.side == "train").sum() - 0.7 * len(class_pdf)
        assert abs(deviation) <= 5 * math.sqrt(0.21 * len(class_pdf))


def test_split_by_accident_writes_disjoint_train_and_test_sets(
    spark, awkward, tmp_path
):
    split_by_accident(spark, awkward, str(tmp_path))
    train_df, test_df = (
        spark.read.parquet(f"{tmp_path}/split/side={s}") for s in ("train", "test")
    )
    assert train_df.join(test_df, "num_acc").isEmpty()
    assert_same_rows(
        train_df.union(test_df).select(*MODEL_COLUMNS),
        query_reference("model_rows", awkward),
    )


def test_rows_with_negative_codes_are_excluded_and_counted(
    spark, awkward, tmp_path, caplog
):
    n_valid = model_rows(spark, awkward, str(tmp_path)).count()
    n_excluded = spark.read.parquet(f"{tmp_path}/set_aside").count()
    assert (
        0
        < n_excluded
        == query_reference_pandas("injury_class_counts", awkward).n.sum() - n_valid
    )
    assert f"Set aside {n_excluded} rows" in caplog.text
