"""Accident and casualty reports grouped by accident circumstances."""

from itertools import compress, product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, expr, struct

from roadtoll.columns import CALENDAR_YEARS, CODED_COLUMNS, INJURY_NAMES
from roadtoll.feeds import CHARACTERISTICS, PERSONS, VEHICLES
from roadtoll.functions.codes import has_injury_class, is_killed
from roadtoll.functions.measures import sum_counts_where
from roadtoll.operators.counting import aggregate_by_factor, count_by
from roadtoll.operators.tally import count_details, is_first_in_accident
from roadtoll.operators.wide import details
from roadtoll.sources.lines import Source, read_code_labels
from roadtoll.sources.tables import read_tables

CONDITIONS = ("light", "atmospheric_condition", "surface_condition")
REPORTED_FACTORS = ("month", "hr", *CONDITIONS, "maneuver")


def accident_frequencies(spark: SparkSession, source: Source) -> DataFrame:
    """Report frequencies as both accident and person counts, so large accidents don't dominate."""
    counts_df = count_details(
        read_tables(spark, source), ["num_acc", "max_severity", *REPORTED_FACTORS]
    )
    is_first = [is_first_in_accident(col(factor)) for factor in REPORTED_FACTORS]
    return aggregate_by_factor(
        counts_df.withColumn("is_first", array(is_first)),
        REPORTED_FACTORS,
        F.sum("n").alias("person_rows"),
        expr("count_if(is_first[factor]) AS accidents"),
        also_by=["max_severity"],
    )


def severity_by_factor(spark: SparkSession, source: Source) -> DataFrame:
    """Report the label, the four injury class counts and the fatality rate per factor and code."""
    details_df = details(read_tables(spark, source)).where(has_injury_class())
    injury_counts = [
        sum_counts_where(col("injury") == code).alias(name)
        for code, name in INJURY_NAMES.items()
    ]
    labels_df = read_code_labels(spark, source).toDF("factor", "code", "code_text")
    return (
        aggregate_by_factor(
            details_df, CODED_COLUMNS, count("*").alias("n"), also_by=["injury"]
        )
        .groupBy("factor", "code")
        .agg(
            *injury_counts,
            (sum_counts_where(is_killed()) * 100.0 / F.sum("n")).alias("killed_pct")
        )
        .join(labels_df, ["factor", "code"], "left")
        .select("factor", "code", "code_text", *INJURY_NAMES.values(), "killed_pct")
    )


def conditions_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Count persons, deaths and accidents by light, weather and surface; null marks a subtotal."""
    tables = read_tables(spark, source).with_columns(PERSONS, died=is_killed())
    # The cube's grouping sets, ordered by grouping ID.
    grouping_sets = [
        compress(CONDITIONS, mask)
        for mask in product((True, False), repeat=len(CONDITIONS))
    ]
    is_first = [
        is_first_in_accident(struct("num_acc", *columns)) for columns in grouping_sets
    ]
    return (
        count_details(tables, ["num_acc", *CONDITIONS, "died"])
        .withColumn("is_first", array(is_first))
        .cube(*CONDITIONS)
        .agg(
            F.sum("n").alias("person_rows"),
            sum_counts_where(col("died")).alias("killed"),
            expr("count_if(is_first[int(grouping_id())]) AS accidents"),
        )
    )


def monthly_casualty_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Report monthly accidents and deaths, with prior-year and rolling 12-month death counts.

    Only valid calendar months are included, so the windows run over at most 2,400 rows.
    """
    is_valid_month = col("year").between(*CALENDAR_YEARS) & col("month").between(1, 12)
    tables = read_tables(spark, source).where({CHARACTERISTICS: is_valid_month})
    tables = tables.with_columns(PERSONS, died=is_killed())
    month_window = Window.orderBy(col("year") * 12 + col("month"))
    return (
        count_details(tables, ["num_acc", "year", "month", "died"])
        .groupBy("year", "month")
        .agg(
            count_distinct("num_acc").alias("accidents"),
            F.sum("n").alias("person_rows"),
            sum_counts_where(col("died")).alias("killed"),
        )
        .withColumn(
            "killed_year_before",
            F.sum("killed").over(month_window.rangeBetween(-12, -12)),
        )
        .withColumn(
            "killed_12_months", F.sum("killed").over(month_window.rangeBetween(-11, 0))
        )
    )


def vehicle_type_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Count total and fatal accidents for each pair of co-occurring vehicle types.

    To avoid a self-join on vehicles, each accident is reduced to its set of vehicle types, whose
    size is bounded by the code list. Only the distinct sets are exploded into pairs.
    """
    tables = read_tables(spark, source, (PERSONS, VEHICLES))
    vehicles = tables[VEHICLES].selectExpr(
        "num_acc_d AS num_acc", "vehicle_id", "vehicle_type"
    )
    deaths_df = count_by(tables[PERSONS].where(is_killed()), ["num_acc"], "deaths")
    type_sets_df = (
        count_by(vehicles.distinct(), ["num_acc", "vehicle_type"])
        .groupBy("num_acc")
        .agg(
            expr(
                "sort_array(collect_list(struct(vehicle_type, n > 1 AS several))) AS mix"
            )
        )
        .join(deaths_df, "num_acc", "left")
        .groupBy("mix")
        .agg(count("*").alias("accidents"), count("deaths").alias("fatal"))
    )
    return (
        type_sets_df.selectExpr("*", "inline(mix) AS (type_a, several)")
        .selectExpr("*", "explode(mix.vehicle_type) AS type_b")
        .where("type_a < type_b OR (type_a = type_b AND several)")
        .groupBy("type_a", "type_b")
        .agg(
            F.sum("accidents").alias("accidents"),
            F.sum("fatal").alias("fatal_accidents"),
        )
    )
