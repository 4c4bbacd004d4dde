"""Jobs that build and query the per-accident rollup and the wide table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadtoll.columns import DETAIL_COLUMNS, SAFETY_COLUMNS
from roadtoll.feeds import CHARACTERISTICS, PERSONS, PLACES, VEHICLES, Feed
from roadtoll.operators.accidents import (
    RECENCY_COLUMNS,
    get_latest_records,
    aggregate_by_accident,
)
from roadtoll.operators.parsing import parse_valid_lines
from roadtoll.operators.sizing import bloom_prefilter, never_broadcast
from roadtoll.operators.skew import salted_join
from roadtoll.operators.tables import Tables
from roadtoll.operators.tally import count_details
from roadtoll.operators.wide import details
from roadtoll.plans.ingest import ingest_all
from roadtoll.sources.lines import Source, read_lines
from roadtoll.sources.provenance import resolve_output_dir
from roadtoll.sources.tables import read_accidents, read_table, read_tables
from roadtoll.storage import publish

log = logging.getLogger(__name__)

# The fixed set of accident IDs used for the study's spot check.
SPOT_CHECK_ACCIDENTS = (
    201900000001,
    201900000002,
    201900000003,
    201900000004,
    201900000166,
    201900000181,
    201900000414,
    201900000463,
)

# Compares person counts per injury outcome across the raw codes, typed table and wide table.
OUTCOME_COVERAGE_SQL = """
    WITH sent AS (
        SELECT CAST(translate(CAST(inj_raw AS string), '24', '42') AS int) AS injury,
               count(*) AS sent_persons
        FROM injury GROUP BY inj_raw
    ), typed AS (
        SELECT injury, count(*) AS persons,
               count(CASE WHEN safety_equipment_1 > 0 THEN 1 END) AS equipped_persons
        FROM safety GROUP BY injury
    ), wide AS (
        SELECT injury, count(*) AS details_rows, count(DISTINCT num_acc) AS accidents
        FROM details GROUP BY injury
    )
    SELECT injury, sent_persons, persons, equipped_persons,
           coalesce(details_rows, 0) AS details_rows, coalesce(accidents, 0) AS accidents
    FROM sent JOIN typed USING (injury) LEFT JOIN wide USING (injury)
"""


def rollup_accident(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per accident with its person count and maximum severity."""
    return aggregate_by_accident(read_table(spark, source, PERSONS))


def build_details(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the four feeds and publish the wide table used by the reports and the model.

    Also registers the temporary views ``details``, ``safety`` and ``injury``.
    """
    output_dir = resolve_output_dir(spark, "build_details", source, output_dir)
    return publish_details(ingest_all(spark, source, output_dir, strict), output_dir)


def publish_details(tables: Tables, output_dir: str) -> DataFrame:
    """Write ``details`` and its schema table ``details_schema``, and register the views."""
    details_df = publish(details(tables), f"{output_dir}/details")
    publish(describe_columns(details_df), f"{output_dir}/details_schema")
    log.info("Published %s/details:\n%s", output_dir, details_df.schema.treeString())
    register_views(tables[PERSONS], details_df)
    return details_df


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the zero-based position, name and type of each column."""
    columns = ", ".join(f"('{name}', '{sql_type}')" for name, sql_type in df.dtypes)
    return df.sparkSession.sql(f"SELECT posexplode(array({columns}))").selectExpr(
        "pos AS position", "col.col1 AS name", "col.col2 AS type"
    )


def register_views(
    persons: DataFrame, details_df: DataFrame, short_names: bool = False
) -> None:
    """Register the views ``details`` (wide table), ``safety`` (persons) and ``injury`` (raw codes).

    With ``short_names``, each column also gets an alias without underscores (``YearBorn``), and
    ``inj_raw`` gets the alias ``inj``, for compatibility with SQL written against those names.
    """
    views = {
        "details": details_df,
        "safety": persons.selectExpr(*SAFETY_COLUMNS),
        "injury": persons.select("num_acc", "inj_raw"),
    }
    for name, df in views.items():
        if short_names:
            long_names = [column for column in df.columns if "_" in column]
            df = df.withColumns(
                {c.removesuffix("_raw").replace("_", ""): col(c) for c in long_names}
            )
        df.createOrReplaceTempView(name)


def adhoc_sql_reports(
    spark: SparkSession,
    source: Source,
    sql: str = OUTCOME_COVERAGE_SQL,
    short_names: bool = False,
) -> DataFrame:
    """Run an ad hoc SQL query against the views ``injury``, ``safety`` and ``details``.

    The wide table isn't materialized, so its joins are pruned to the columns that ``sql`` uses.
    """
    tables = read_tables(spark, source).parsed_once(PERSONS)
    register_views(tables[PERSONS], details(tables), short_names)
    return spark.sql(sql)


def accident_lookup(
    spark: SparkSession, source: Source, accidents: Sequence[int] = SPOT_CHECK_ACCIDENTS
) -> DataFrame:
    """Return the wide table's person count and maximum severity for the given accidents."""
    tables = read_tables(spark, source, (VEHICLES,))
    for feed in (PERSONS, CHARACTERISTICS, PLACES):
        tables = tables.with_table(feed, read_accidents(spark, source, feed, accidents))
    tables = tables.stored(PERSONS)
    candidate_vehicles = bloom_prefilter(
        tables[VEHICLES], tables[PERSONS], "vehicle_id"
    )
    matched_df = count_details(
        tables.with_derived(VEHICLES, candidate_vehicles), ["num_acc"]
    )
    return aggregate_by_accident(tables[PERSONS]).join(matched_df, "num_acc", "semi")


def person_details_current(spark: SparkSession, source: Source) -> DataFrame:
    """Build a wide table with exactly one row per person, using the other feeds' latest records.

    A vehicle must belong to the person's own accident. Columns from an unmatched feed are null.
    """

    def read_latest(feed: Feed, *keys: str) -> DataFrame:
        valid_df = parse_valid_lines(
            read_lines(spark, source, feed), feed, RECENCY_COLUMNS
        )
        latest_df = get_latest_records(
            valid_df.withColumnRenamed("num_acc_d", "num_acc"), keys
        )
        return never_broadcast(latest_df.drop(*RECENCY_COLUMNS))

    tables = read_tables(spark, source, (PERSONS,)).parsed_once(PERSONS)
    accidents_df = never_broadcast(
        aggregate_by_accident(tables[PERSONS])
        .join(read_latest(CHARACTERISTICS, "num_acc"), "num_acc", "left")
        .join(read_latest(PLACES, "num_acc"), "num_acc", "left")
    )
    vehicle_keys = ("num_acc", "vehicle_id")
    joined_df = tables[PERSONS]
    for right_df, keys in (
        (read_latest(VEHICLES, *vehicle_keys), vehicle_keys),
        (accidents_df, ["num_acc"]),
    ):
        joined_df = salted_join(
            joined_df, right_df, keys, "left", tables.hot_keys(PERSONS, *keys)
        )
    return joined_df.selectExpr(
        *(column for column in DETAIL_COLUMNS if column != "num_acc_d")
    )
