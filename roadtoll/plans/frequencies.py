"""Frequency tables over the wide table. Counts are of person-level rows, not accidents."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from roadtoll.functions.codes import age, has_plausible_age, is_driver
from roadtoll.functions.measures import percent_of_total, row_number_by
from roadtoll.operators.counting import sum_counts_by, count_by
from roadtoll.operators.tally import count_details
from roadtoll.sources.lines import Source
from roadtoll.sources.tables import read_tables

TOP_MANEUVERS = 10
UNKNOWN_AGE_BAND = -1


@dataclass(frozen=True)
class FrequencyReport:
    """Row counts (``ct``) grouped by ``keys`` and ranked (``rn``) by descending count.

    If ``section`` is set, rows are ordered by that key first, ascending, and the numbering
    continues across sections. Ties are broken by ascending key. Each key is a column of the wide
    table or the derived ``age``.
    """

    keys: tuple[str, ...]
    section: str | None = None
    drivers_only: bool = False
    top: int | None = None

    def from_source(self, spark: SparkSession, source: Source) -> DataFrame:
        """Compute the report directly from the feeds, without building the wide table."""
        person_filter = is_driver() if self.drivers_only else None
        return self._rank(
            count_details(read_tables(spark, source), self._inputs, person_filter)
        )

    def from_details(self, details_df: DataFrame) -> DataFrame:
        """Compute the report from an already materialized wide table."""
        filtered_df = details_df.where(is_driver()) if self.drivers_only else details_df
        return self._rank(count_by(filtered_df, self._inputs))

    @property
    def _inputs(self) -> list[str]:
        return [
            c
            for key in self.keys
            for c in (("year", "year_born") if key == "age" else (key,))
        ]

    def _rank(self, counts: DataFrame) -> DataFrame:
        if "age" in self.keys:
            counts = sum_counts_by(counts.withColumn("age", age()), self.keys)
        counts = counts.withColumnRenamed("n", "ct")
        sort_cols = [*filter(None, [self.section]), desc("ct"), *self.keys]
        if self.top:
            counts = counts.orderBy(*sort_cols).limit(self.top)
        return counts.withColumn("rn", row_number_by(sort_cols))


FREQUENCY_REPORTS = {
    "freq_month": FrequencyReport(("month",)),
    "freq_hour": FrequencyReport(("hr",)),
    "freq_light_severity": FrequencyReport(
        ("light", "max_severity"), section="max_severity"
    ),
    "freq_weather_severity": FrequencyReport(
        ("atmospheric_condition", "max_severity"), section="max_severity"
    ),
    "freq_surface_severity": FrequencyReport(
        ("surface_condition", "max_severity"), section="max_severity"
    ),
    "freq_driver_gender_injury": FrequencyReport(
        ("gender", "injury"), section="injury", drivers_only=True
    ),
    "freq_driver_age": FrequencyReport(("age",), drivers_only=True),
    "top_maneuvers": FrequencyReport(("maneuver",), top=TOP_MANEUVERS),
}


def freq_month(spark: SparkSession, source: Source) -> DataFrame:
    """Rank months by the number of people involved in accidents, across all years."""
    return FREQUENCY_REPORTS["freq_month"].from_source(spark, source)


def freq_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Rank hours of the day by the number of people involved. Unknown hours map to hour 0."""
    return FREQUENCY_REPORTS["freq_hour"].from_source(spark, source)


def freq_light_severity(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate lighting against the accident's maximum severity."""
    return FREQUENCY_REPORTS["freq_light_severity"].from_source(spark, source)


def freq_weather_severity(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate weather against the accident's maximum severity."""
    return FREQUENCY_REPORTS["freq_weather_severity"].from_source(spark, source)


def freq_surface_severity(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate road surface condition against the accident's maximum severity."""
    return FREQUENCY_REPORTS["freq_surface_severity"].from_source(spark, source)


def freq_driver_gender_injury(spark: SparkSession, source: Source) -> DataFrame:
    """Cross-tabulate drivers' gender against their own injury."""
    return FREQUENCY_REPORTS["freq_driver_gender_injury"].from_source(spark, source)


def freq_driver_age(spark: SparkSession, source: Source) -> DataFrame:
    """Rank raw driver ages by frequency. An unknown birth year gives an age of about 2,000."""
    return FREQUENCY_REPORTS["freq_driver_age"].from_source(spark, source)


def top_maneuvers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten vehicle maneuvers by the number of people involved."""
    return FREQUENCY_REPORTS["top_maneuvers"].from_source(spark, source)


def top_maneuvers_by_severity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten maneuvers per maximum severity, with their share of the group's rows."""
    return (
        count_details(read_tables(spark, source), ["max_severity", "maneuver"])
        .withColumnRenamed("n", "ct")
        .withColumn("pct", percent_of_total("ct", ["max_severity"]))
        .withColumn("rn", row_number_by([desc("ct"), "maneuver"], ["max_severity"]))
        .where(col("rn") <= TOP_MANEUVERS)
    )


def driver_age_band_injury(spark: SparkSession, source: Source) -> DataFrame:
    """Return the driver injury distribution by ten-year age band and gender.

    Implausible ages are assigned to band -1.
    """
    counts = count_details(
        read_tables(spark, source),
        ["year", "year_born", "gender", "injury"],
        is_driver(),
    )
    age_band = when(has_plausible_age(), (age() - age() % 10).cast("int")).otherwise(
        UNKNOWN_AGE_BAND
    )
    return sum_counts_by(
        counts, [age_band.alias("age_band"), "gender", "injury"]
    ).withColumn("pct", percent_of_total("n", ["age_band", "gender"]))
