"""Reports comparing injury outcomes for people with and without safety equipment."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from roadtoll.columns import HOSPITALIZED
from roadtoll.feeds import PERSONS
from roadtoll.functions.codes import (
    any_equipment,
    first_equipment,
    has_injury_class,
    no_equipment,
    no_first_equipment,
)
from roadtoll.functions.measures import sum_counts_where, percent_of_total
from roadtoll.operators.counting import count_by
from roadtoll.operators.tally import count_details
from roadtoll.sources.lines import Source
from roadtoll.sources.tables import read_table, read_tables


@dataclass(frozen=True)
class ShareReport:
    """Distribution of the ``outcome`` column among persons matching ``condition``."""

    condition: Callable[[], Column]
    outcome: str

    def from_persons(self, persons: DataFrame) -> DataFrame:
        """Compute the person count (``n``) and percentage (``pct``) per outcome in one pass."""
        counts = count_by(persons.where(self.condition()), [self.outcome])
        return counts.withColumn("pct", percent_of_total("n"))


SHARE_REPORTS = {
    "share_any_equipment": ShareReport(any_equipment, "severity"),
    "share_no_equipment": ShareReport(no_equipment, "severity"),
    "share_first_equipment": ShareReport(first_equipment, "injury"),
    "share_no_first_equipment": ShareReport(no_first_equipment, "injury"),
}


def share_any_equipment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the severity distribution for people who used any safety equipment."""
    return _build_share_report(spark, source, "share_any_equipment")


def share_no_equipment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the severity distribution for people with no recorded safety equipment."""
    return _build_share_report(spark, source, "share_no_equipment")


def share_first_equipment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the injury distribution for people with equipment in the first equipment field."""
    return _build_share_report(spark, source, "share_first_equipment")


def share_no_first_equipment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the injury distribution for people whose first equipment field is none or unknown."""
    return _build_share_report(spark, source, "share_no_first_equipment")


def equipment_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the persons in each share report's denominator.

    ``neither`` counts those excluded from both ``any_equipment`` and ``no_equipment`` by a
    negative code.
    """
    return read_table(spark, source, PERSONS).agg(
        count("*").alias("n_persons"),
        count_if(any_equipment()).alias("any_equipment"),
        count_if(no_equipment()).alias("no_equipment"),
        count_if(~any_equipment() & ~no_equipment()).alias("neither"),
        count_if(first_equipment()).alias("first_equipment"),
        count_if(no_first_equipment()).alias("no_first_equipment"),
    )


def equipment_odds_ratio(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the odds ratio of hospitalization or death with vs. without equipment, per role.

    The adjusted ratio is the Mantel-Haenszel estimate, stratified by vehicle type and road
    category to control for confounding. A ratio is null if its denominator is 0.
    """
    tables = read_tables(spark, source).with_columns(
        PERSONS, equipped=any_equipment(), serious=col("injury") >= HOSPITALIZED
    )
    stratum_cols = ["victim", "vehicle_type", "road_category"]
    counts = count_details(
        tables,
        [*stratum_cols, "equipped", "serious"],
        has_injury_class() & (any_equipment() | no_equipment()),
    )
    is_equipped = col("equipped")
    is_serious = col("serious")
    # Cast the 2x2 contingency counts to double: their products overflow bigint on large inputs.
    strata = counts.groupBy(*stratum_cols).agg(
        sum_counts_where(is_equipped & is_serious).cast("double").alias("a"),
        sum_counts_where(is_equipped & ~is_serious).cast("double").alias("b"),
        sum_counts_where(~is_equipped & is_serious).cast("double").alias("c"),
        sum_counts_where(~is_equipped & ~is_serious).cast("double").alias("d"),
        F.sum("n").alias("t"),
    )
    return strata.groupBy("victim").agg(
        F.sum("t").alias("n"),
        expr("try_divide(sum(a) * sum(d), sum(b) * sum(c)) AS crude_odds_ratio"),
        expr("try_divide(sum(a * d / t), sum(b * c / t)) AS adjusted_odds_ratio"),
    )


def _build_share_report(spark: SparkSession, source: Source, report: str) -> DataFrame:
    return SHARE_REPORTS[report].from_persons(read_table(spark, source, PERSONS))
