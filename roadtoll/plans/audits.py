"""Data quality reports on the offices' raw data and its effect on the joins."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, isnotnull, lit

from roadtoll.columns import CALENDAR_YEARS
from roadtoll.feeds import (
    CHARACTERISTICS,
    FEEDS,
    PERSONS,
    PLACES,
    TEXT,
    VEHICLES,
    Feed,
    Field,
)
from roadtoll.functions.codes import is_killed
from roadtoll.functions.measures import total
from roadtoll.operators.components import connected_components
from roadtoll.operators.counting import aggregate_by_factor, count_by, union_all
from roadtoll.operators.parsing import parse_valid_lines, is_valid_line
from roadtoll.operators.sizing import never_broadcast
from roadtoll.operators.skew import salted_join
from roadtoll.operators.tally import count_feed_rows
from roadtoll.sources.lines import Source, read_code_labels, read_lines
from roadtoll.sources.tables import read_table, read_tables
from roadtoll.storage import stash

_VALID_YEAR_RANGE = f"BETWEEN {CALENDAR_YEARS[0]} AND year(received_at)"
# Earliest date consistent with the known date parts. An unknown year defaults to an early leap year.
_EARLIEST_POSSIBLE_TIMESTAMP = """try_make_timestamp_ntz(
    if(year = 0, 1904, year), if(month = 0, 1, month), if(day = 0, 1, day), 0, 0, 0)"""
_IMPLAUSIBLE_VALUE_RULES = {
    CHARACTERISTICS: {
        "impossible_hour": "hr NOT BETWEEN 0 AND 23",
        "impossible_date": (
            f"(year != 0 AND year NOT {_VALID_YEAR_RANGE})"
            f" OR coalesce({_EARLIEST_POSSIBLE_TIMESTAMP} > received_at, true)"
        ),
    },
    PERSONS: {
        "impossible_birth_year": f"year_born != 0 AND year_born NOT {_VALID_YEAR_RANGE}"
    },
}


def severity_recode_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report how raw injury codes map to the ordinal severity scale, with person counts."""
    return count_by(
        read_table(spark, source, PERSONS), ["inj_raw", "injury", "severity"]
    )


def field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each integer field: its range and counts of distinct, unknown and negative values."""
    return (
        _count_field_values(spark, source)
        .groupBy("source_table", "field_name")
        .agg(
            F.sum("n").alias("n"),
            expr("sum(if(code_value = 0, n, 0)) AS n_zero"),
            expr("sum(if(code_value < 0, n, 0)) AS n_negative"),
            count("*").alias("n_distinct"),
            F.min("code_value").alias("min_value"),
            F.max("code_value").alias("max_value"),
        )
    )


def unlisted_code_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report values that are missing from the code list, for the fields it covers."""
    labels_df = read_code_labels(spark, source)
    return (
        _count_field_values(spark, source)
        .join(labels_df, "field_name", "semi")
        .join(labels_df, ["field_name", "code_value"], "anti")
        .select("field_name", "code_value", "n")
    )


def implausible_value_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report parseable but impossible dates, hours and birth years by source office.

    The code list doesn't cover these fields, and the reports use them as is: a raw time of '830'
    counts as hour 83. Returns the number of valid lines (``n``) with each ``problem`` and their
    percentage of the office's valid lines in that feed. Unknown values (0) are allowed, but a date
    is flagged if its known parts match no day on or before the day the line was received.
    """

    def count_violations(feed: Feed, rules: Mapping[str, str]) -> DataFrame:
        valid_df = parse_valid_lines(
            read_lines(spark, source, feed), feed, ["office", "received_at"]
        )
        map_entries = ", ".join(
            f"'{name}', count_if({condition})" for name, condition in rules.items()
        )
        return (
            valid_df.groupBy("office")
            .agg(expr(f"map({map_entries}) AS counts"), count("*").alias("n_lines"))
            .selectExpr("office", "explode(counts) AS (problem, n)", "n_lines")
        )

    violations_df = union_all(
        count_violations(feed, rules)
        for feed, rules in _IMPLAUSIBLE_VALUE_RULES.items()
    )
    return violations_df.where("n > 0").selectExpr(
        "office", "problem", "n", "n * 100D / n_lines AS pct"
    )


def office_quality_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count invalid lines and duplicate valid lines for each feed and office.

    Lines are pre-aggregated by text, which distributes even the largest office across the cluster.
    """

    def read_line_texts(feed: Feed) -> DataFrame:
        return read_lines(spark, source, feed).selectExpr(
            f"'{feed.line_table}' AS source_table",
            "office",
            f"if({is_valid_line(feed)}, raw_line, NULL) AS good_text",
        )

    return (
        count_by(
            union_all(map(read_line_texts, FEEDS)),
            ["source_table", "office", "good_text"],
        )
        .groupBy("source_table", "office")
        .agg(
            F.sum("n").alias("n_lines"),
            expr("sum(if(good_text IS NULL, n, 0)) AS n_bad"),
            expr("sum(if(good_text IS NULL, n, 0)) * 100D / sum(n) AS bad_pct"),
            expr("sum(if(good_text IS NULL, 0, n - 1)) AS n_repeated"),
        )
    )


def join_loss_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report persons dropped from the wide table by unmatched feed, and the fan-out of the rest."""
    tables = read_tables(spark, source)
    joined_df = salted_join(
        tables[PERSONS].select("num_acc", "vehicle_id", "injury"),
        count_feed_rows(tables, VEHICLES, "vehicle_id"),
        ["vehicle_id"],
        "left",
        tables.hot_keys(PERSONS, "vehicle_id"),
    )
    return (
        joined_df.groupBy("num_acc", isnotnull("n_vehicles").alias("has_vehicle"))
        .agg(
            count("*").alias("n_persons"),
            count_if(is_killed()).alias("killed"),
            F.sum("n_vehicles").alias("n_matches"),
        )
        .join(count_feed_rows(tables, CHARACTERISTICS, "num_acc"), "num_acc", "left")
        .join(count_feed_rows(tables, PLACES, "num_acc"), "num_acc", "left")
        .groupBy(
            isnotnull("n_characteristics").alias("has_characteristics"),
            isnotnull("n_places").alias("has_place"),
            "has_vehicle",
        )
        .agg(
            F.sum("n_persons").alias("n_persons"),
            F.sum("killed").alias("killed"),
            expr(
                "coalesce(sum(n_matches * n_characteristics * n_places), 0) AS details_rows"
            ),
        )
    )


def vehicle_id_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Report IDs shared by multiple vehicle rows, which cause fan-out in the wide table.

    ``foreign_pairs`` counts matches between a person and another accident's vehicle. It is computed
    as total pairs minus same-accident pairs, so the pairs are never materialized.
    """
    tables = read_tables(spark, source, (PERSONS, VEHICLES))
    references_df = tables[VEHICLES].selectExpr(
        "vehicle_id", "num_acc_d AS num_acc", "true AS vehicle"
    )
    references_df = references_df.union(
        tables[PERSONS].selectExpr("vehicle_id", "num_acc", "false")
    )
    return (
        references_df.groupBy("vehicle_id", "num_acc")
        .agg(
            expr("count_if(vehicle) AS vehicles"),
            expr("count_if(NOT vehicle) AS persons"),
        )
        .groupBy("vehicle_id")
        .agg(
            F.sum("vehicles").alias("vehicle_rows"),
            expr("count_if(vehicles > 0) AS accidents"),
            F.sum("persons").alias("person_rows"),
            expr(
                "sum(persons) * sum(vehicles) - sum(persons * vehicles) AS foreign_pairs"
            ),
        )
        .where("vehicle_rows >= 2")
    )


def merged_vehicle_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Report distinct raw vehicle IDs that collide after cleaning.

    Cleaning replaces '-1' with '0' even inside an ID, so the wide table treats 'K7-15' and 'K705'
    as the same vehicle. Returns one row per colliding raw ID in either feed, with its counts of
    vehicle rows, person rows and distinct accidents.
    """

    def read_vehicle_ids(feed: Feed) -> DataFrame:
        feed_with_raw_id = replace(
            feed, fields=(*feed.fields, Field("sent_id", 1, TEXT))
        )
        return parse_valid_lines(
            read_lines(spark, source, feed), feed_with_raw_id
        ).selectExpr(
            "vehicle_id",
            "sent_id",
            f"{feed.columns[0]} AS num_acc",
            f"{feed == PERSONS} AS person",
        )

    # Each 0 in a cleaned ID has two possible raw forms, so an ID without a 0 can't collide.
    variants_df = (
        union_all(map(read_vehicle_ids, (VEHICLES, PERSONS)))
        .where("contains(vehicle_id, '0')")
        .groupBy("vehicle_id", "sent_id")
        .agg(
            expr("count_if(NOT person) AS vehicle_rows"),
            expr("count_if(person) AS person_rows"),
            count_distinct("num_acc").alias("accidents"),
        )
    )
    has_collision = total(lit(1), ["vehicle_id"]) > 1
    return (
        variants_df.withColumn("merged", has_collision).where("merged").drop("merged")
    )


def linked_accident_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group accidents that share vehicle IDs, directly or transitively.

    The wide table mixes the records of such accidents. The group ID is the smallest accident ID in
    the group. Each accident is linked only to the smallest one with the same vehicle ID, so an ID
    used in many accidents produces a star graph rather than a clique.
    """
    vehicles = read_table(spark, source, VEHICLES)
    references_df = stash(
        vehicles.selectExpr("vehicle_id", "num_acc_d AS num_acc"), "vehicle_uses"
    )
    shared_ids_df = never_broadcast(
        references_df.groupBy("vehicle_id")
        .agg(F.min("num_acc").alias("smallest"), F.max("num_acc").alias("greatest"))
        .where("smallest < greatest")
    )
    edges_df = salted_join(references_df, shared_ids_df, ["vehicle_id"]).where(
        "num_acc != smallest"
    )
    components_df = connected_components(edges_df.select("num_acc", "smallest"))
    return (
        references_df.select("num_acc")
        .distinct()
        .join(components_df.withColumnRenamed("node", "num_acc"), "num_acc", "left")
        .selectExpr(
            "num_acc",
            "coalesce(component, num_acc) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def _count_field_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each value in each integer field of the four feeds."""
    tables = read_tables(spark, source)
    return union_all(
        aggregate_by_factor(
            tables[feed], feed.attributes, count("*").alias("n")
        ).selectExpr(
            f"'{feed.line_table}' AS source_table",
            "factor AS field_name",
            "code AS code_value",
            "n",
        )
        for feed in FEEDS
    )
