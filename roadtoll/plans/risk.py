"""Locations and risk factors of serious accidents, in which someone is hospitalized or killed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    struct,
)

from roadtoll.columns import HOSPITALIZED, INJURIES, KILLED
from roadtoll.feeds import CHARACTERISTICS, PERSONS, PLACES, Feed
from roadtoll.model.logistic import fit_logistic, probability
from roadtoll.operators.accidents import (
    RECENCY_COLUMNS,
    get_latest_records,
    aggregate_by_accident,
)
from roadtoll.operators.parsing import parse_valid_lines
from roadtoll.operators.sizing import never_broadcast
from roadtoll.operators.skew import salted_join
from roadtoll.plans.ingest import ingest_places_quoted
from roadtoll.sources.lines import Source, read_lines
from roadtoll.sources.tables import read_table
from roadtoll.storage import release, stash

RISK_FACTORS = (
    "light",
    "agglomeration",
    "intersection",
    "atmospheric_condition",
    "collision_type",
    "hr",
    "road_category",
    "plan_layout",
    "surface_condition",
)
RISK_PENALTY = 0.002
FIRST_SCORED_YEAR = 2021

MAIN_ROAD_CATEGORIES = (1, 2, 3)
SEGMENT_LENGTH_M = 1000
MIN_SERIOUS_ACCIDENTS = 3
_POST_SPACING_M = 1000
_SEGMENTS_PER_SECTION = 50


def serious_accident_risk(
    spark: SparkSession, source: Source, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Train on earlier years and predict the probability that each later accident is serious.

    The model is a ridge logistic regression on the hour, condition and road features in each
    accident's latest records. It is trained on all accidents before ``first_scored_year``,
    including those with an unknown year. The result is empty unless the training data contains
    both serious and non-serious accidents.
    """

    def read_latest_records(feed: Feed) -> DataFrame:
        df = parse_valid_lines(read_lines(spark, source, feed), feed, RECENCY_COLUMNS)
        return never_broadcast(
            get_latest_records(df, ["num_acc"]).drop(*RECENCY_COLUMNS)
        )

    labeled_df = (
        aggregate_by_accident(read_table(spark, source, PERSONS))
        .where(col("max_severity").isin(*INJURIES))
        .join(read_latest_records(CHARACTERISTICS), "num_acc")
        .join(read_latest_records(PLACES), "num_acc")
        .selectExpr(
            "num_acc",
            f"max_severity >= {HOSPITALIZED} AS serious",
            "year",
            *RISK_FACTORS,
        )
    )
    labeled_df = stash(labeled_df, "accidents")
    is_scored_year = col("year") >= first_scored_year
    train_counts_df = (
        labeled_df.where(~is_scored_year)
        .groupBy(*RISK_FACTORS)
        .agg(count("*").alias("n"), count_if("serious").alias("events"))
    )
    train_counts_df = stash(train_counts_df, "risk_cells")
    model = fit_logistic(train_counts_df, RISK_FACTORS, RISK_PENALTY)
    release(train_counts_df)
    scoring_df = labeled_df.where(is_scored_year & lit(not model.isEmpty()))
    return scoring_df.select(
        "num_acc", "serious", probability(model).alias("p_serious")
    )


def road_black_spots(
    spark: SparkSession,
    source: Source,
    stretch_m: int = SEGMENT_LENGTH_M,
    min_serious: int = MIN_SERIOUS_ACCIDENTS,
) -> DataFrame:
    """Find main-road segments (1 km by default) where serious accidents cluster.

    Each segment starts at a serious accident. It is a black spot if it has at least ``min_serious``
    serious accidents and no overlapping segment has more. Ties go to the earlier start position.

    Accidents are pre-aggregated per metre and each road is partitioned into overlapping sections,
    which bounds the work per task regardless of road length or accident volume.
    """
    max_offset_m = stretch_m - 1
    section_m = stretch_m * _SEGMENTS_PER_SECTION
    # Overlapping segments can start max_offset_m before a section and end twice that far after it.
    section_ids = sequence(
        floor((col("start_m") - 2 * max_offset_m) / section_m),
        floor((col("start_m") + max_offset_m) / section_m),
    )
    window = Window.partitionBy("road", "section").orderBy("start_m")
    rank_key = struct("serious_accidents", -col("start_m"))
    return (
        _count_accidents_by_position(spark, source)
        .withColumn("section", explode(section_ids))
        .withColumn("accidents", F.sum("n").over(window.rangeBetween(0, max_offset_m)))
        .withColumn(
            "serious_accidents",
            F.sum("n_serious").over(window.rangeBetween(0, max_offset_m)),
        )
        .where((col("n_serious") > 0) & (col("serious_accidents") >= min_serious))
        .withColumn(
            "unbeaten",
            rank_key
            == F.max(rank_key).over(window.rangeBetween(-max_offset_m, max_offset_m)),
        )
        .where(col("unbeaten") & (col("section") == floor(col("start_m") / section_m)))
        .select("road", "start_m", "accidents", "serious_accidents")
    )


def _count_accidents_by_position(spark: SparkSession, source: Source) -> DataFrame:
    """Count accidents (``n``, ``n_serious``) per main road and position.

    An accident with multiple positions on a road is counted once, at its minimum position.
    """
    post_position_m = col("no_of_upstream").cast("bigint") * _POST_SPACING_M
    positions_df = (
        ingest_places_quoted(spark, source)
        .where(col("road_category").isin(*MAIN_ROAD_CATEGORIES))
        .where("road != '' AND least(no_of_upstream, distance_from_upstream) >= 0")
        .withColumn("position", post_position_m + col("distance_from_upstream"))
        .where("position > 0")
        .groupBy("road", "num_acc")
        .agg(F.min("position").alias("start_m"))
    )
    casualties_df = read_table(spark, source, PERSONS).where(
        col("injury").isin(HOSPITALIZED, KILLED)
    )
    serious_df = never_broadcast(
        casualties_df.selectExpr("num_acc", "true AS serious").distinct()
    )
    return (
        salted_join(stash(positions_df, "positions"), serious_df, ["num_acc"], "left")
        .groupBy("road", "start_m")
        .agg(count("*").alias("n"), count("serious").alias("n_serious"))
    )
