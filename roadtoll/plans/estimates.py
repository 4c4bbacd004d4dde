"""Exploratory summary statistics computed in bounded memory, regardless of input size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
)

from roadtoll.columns import CODED_COLUMNS
from roadtoll.feeds import PERSONS
from roadtoll.functions.codes import age, has_plausible_age
from roadtoll.functions.measures import running_total, total
from roadtoll.operators.counting import sum_counts_by, aggregate_by_factor
from roadtoll.operators.tally import count_details
from roadtoll.operators.wide import details
from roadtoll.settings import unless_set
from roadtoll.sources.lines import Source
from roadtoll.sources.tables import read_table, read_tables
from roadtoll.storage import stash

# 2^14 buckets give a HyperLogLog sketch a standard error of 0.8 percent.
SKETCH_LOG_BUCKETS = 14
# A task falls back to sort-based aggregation above this many sketches (default: 128).
# 4,096 sketches use 64 MB.
_SKETCH_AGG_CONF = {"spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"}

QUARTILES = {"age_p25": 0.25, "age_p50": 0.5, "age_p75": 0.75}

# Minimum estimated share of person rows for a key to be reported. A frequent-items sketch of size
# MAX_TRACKED_KEYS overestimates a share by less than 0.0003, so keys with at least 0.2 percent are
# always reported and keys under 0.1 percent never are. This also keeps the count below 1,000.
HEAVY_KEY_MIN_SHARE = 0.0015
MAX_TRACKED_KEYS = 10_000
MAX_HEAVY_KEYS = 1_000
# Pre-merge sketches into this many groups so that no task receives a sketch from every partition.
MERGE_GROUPS = 256


def approx_accident_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct accident count for each factor and code using HyperLogLog."""
    approx_accidents = hll_sketch_estimate(
        hll_sketch_agg("num_acc", SKETCH_LOG_BUCKETS)
    )
    estimates = aggregate_by_factor(
        details(read_tables(spark, source)),
        CODED_COLUMNS,
        count("*").alias("person_rows"),
        approx_accidents.alias("approx_accidents"),
    )
    with unless_set(spark, _SKETCH_AGG_CONF):
        return stash(estimates, "accident_estimates")


def approx_age_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute age quartiles by role and injury, excluding implausible ages.

    With only 120 plausible ages, a histogram is both exact and smaller than a quantile sketch.
    """
    group_cols = ["victim", "injury"]
    counts = count_details(
        read_tables(spark, source), [*group_cols, "year", "year_born"]
    )
    histogram = sum_counts_by(
        counts.where(has_plausible_age()), [*group_cols, age().cast("int").alias("age")]
    )
    cumulative_share = running_total("n", ["age"], group_cols) / total("n", group_cols)
    quartiles = [
        F.min(when(col("reached") >= quantile, col("age"))).alias(name)
        for name, quantile in QUARTILES.items()
    ]
    return (
        histogram.withColumn("reached", cumulative_share)
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"), *quartiles)
    )


def approx_heavy_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Detect skewed keys: accident numbers and vehicle ids with an implausible share of persons.

    Builds frequent-items sketches in a single pass, without shuffling the raw keys.
    """
    keys = read_table(spark, source, PERSONS).selectExpr(
        f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
        "stack(2, 'num_acc', string(num_acc), 'vehicle_id', vehicle_id) AS (key_kind, key_value)",
    )
    return (
        keys.groupBy("key_kind", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(key_value, {MAX_TRACKED_KEYS}) AS sketch"),
            count("*").alias("n"),
        )
        .groupBy("key_kind")
        .agg(
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYS}) AS sketch"),
            F.sum("n").alias("n"),
        )
        .selectExpr(
            "key_kind",
            f"inline(approx_top_k_estimate(sketch, {MAX_HEAVY_KEYS})) AS (key_value, approx_rows)",
            "n",
        )
        .where(col("approx_rows") >= HEAVY_KEY_MIN_SHARE * col("n"))
        .drop("n")
    )
