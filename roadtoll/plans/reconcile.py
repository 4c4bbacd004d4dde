"""Reconciliation checks that compute the same metric in two ways and report discrepancies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from roadtoll.feeds import PERSONS
from roadtoll.functions.codes import (
    EQUIPMENT_COLUMNS,
    any_equipment,
    equipment_group,
    first_equipment,
    no_equipment,
    no_first_equipment,
)
from roadtoll.functions.measures import percent_of_total
from roadtoll.operators.accidents import aggregate_by_accident
from roadtoll.operators.counting import count_by
from roadtoll.operators.wide import join_feeds, prepare_tables
from roadtoll.sources.lines import Source
from roadtoll.sources.tables import read_table, read_tables

# Two percentages match if their absolute difference is below this tolerance.
SHARE_TOLERANCE = 1e-6


def recon_person_count(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each accident's person count in the wide table against the persons feed."""
    return compare_person_counts(*_read_persons_and_details(spark, source))


def recon_max_severity(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each accident's maximum severity in the wide table against its maximum raw code.

    The values are compared without mapping, so a mismatch shows where the encodings disagree.
    """
    return compare_worst_outcomes(*_read_persons_and_details(spark, source, "inj_raw"))


def recon_equipment_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compare outcome shares with equipment classified by all three fields versus the first."""
    return compare_equipment_shares(read_table(spark, source, PERSONS))


def compare_person_counts(persons: DataFrame, details_df: DataFrame) -> DataFrame:
    """Compare source person counts with the wide table's ``ct``.

    Returns both counts, the wide table's row count and a status for each accident in either input.
    """
    source_counts_df = persons.groupBy("num_acc").agg(count("*").alias("source_ct"))
    details_counts_df = details_df.groupBy("num_acc").agg(
        F.max("ct").alias("details_ct"), count("*").alias("details_rows")
    )
    return (
        source_counts_df.join(details_counts_df, "num_acc", "full")
        .fillna(0, ["details_rows"])
        .withColumn("status", _reconciliation_status("source_ct", "details_ct"))
    )


def compare_worst_outcomes(persons: DataFrame, details_df: DataFrame) -> DataFrame:
    """Return max ``inj_raw``, ``max_severity`` and a status for each accident in either input."""
    source_max_df = persons.groupBy("num_acc").agg(F.max("inj_raw").alias("raw_max"))
    details_max_df = details_df.groupBy("num_acc").agg(
        F.max("max_severity").alias("details_max")
    )
    return source_max_df.join(details_max_df, "num_acc", "full").withColumn(
        "status", _reconciliation_status("raw_max", "details_max")
    )


def compare_equipment_shares(persons: DataFrame) -> DataFrame:
    """Compare the four equipment share reports in a single pass over ``persons``.

    Unknown outcomes are -1 under the three-field rule and 0 under the first-field rule, so they
    appear as separate, unmatched rows.
    """
    grouped_df = count_by(persons, [*EQUIPMENT_COLUMNS, "severity", "injury"])
    classified_df = grouped_df.select(
        "*",
        equipment_group(any_equipment(), no_equipment()).alias("by_three"),
        equipment_group(first_equipment(), no_first_equipment()).alias("by_first"),
    ).selectExpr(
        "n",
        "stack(2, true, by_three, severity, false, by_first, injury) AS (three, equipment, code)",
    )
    counts_df = (
        classified_df.where("equipment IS NOT NULL")
        .groupBy("equipment", "code")
        .agg(
            expr("sum(n) FILTER (WHERE three) AS n_three"),
            expr("sum(n) FILTER (WHERE NOT three) AS n_first"),
        )
    )
    within_tolerance = F.abs(col("pct_three") - col("pct_first")) < SHARE_TOLERANCE
    return counts_df.select(
        "equipment",
        "code",
        "n_three",
        percent_of_total("n_three", ["equipment"]).alias("pct_three"),
        "n_first",
        percent_of_total("n_first", ["equipment"]).alias("pct_first"),
    ).withColumn("agrees", coalesce(within_tolerance, lit(False)))


def _read_persons_and_details(
    spark: SparkSession, source: Source, *also: str
) -> tuple[DataFrame, DataFrame]:
    """Return the persons and wide tables, parsing only the person columns a check requires."""
    tables = read_tables(spark, source)
    pruned_df = tables[PERSONS].select("num_acc", "vehicle_id", "severity", *also)
    tables = prepare_tables(tables.with_derived(PERSONS, pruned_df))
    return tables[PERSONS], join_feeds(tables, aggregate_by_accident(tables[PERSONS]))


def _reconciliation_status(source_col: str, details_col: str) -> Column:
    return (
        when(isnull(details_col), "missing_in_details")
        .when(col(source_col) == col(details_col), "match")
        .otherwise("mismatch")
    )
