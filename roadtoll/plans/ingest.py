"""Ingest raw lines into typed tables and quarantine malformed records.

The output directory contains one table per feed (e.g. ``persons``) and a ``quarantine`` table
partitioned by ``source_table``. If ``output_dir`` is omitted, a job writes to a new directory under
``spark.checkpoint.dir``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from roadtoll.concurrency import map_concurrently, run_concurrently
from roadtoll.feeds import CHARACTERISTICS, FEEDS, PERSONS, PLACES, VEHICLES, Feed
from roadtoll.functions.binding import with_pushdown_barrier
from roadtoll.functions.cleaning import split_outside_quotes, remove_quotes
from roadtoll.operators import parsing
from roadtoll.operators.counting import union_all
from roadtoll.operators.skew import salted_join
from roadtoll.operators.tables import Tables
from roadtoll.sources.lines import Source, read_lines
from roadtoll.sources.provenance import record_or_verify_provenance, resolve_output_dir
from roadtoll.storage import publish

_ROAD_POSITION = 2


def ingest_persons(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the persons feed into a typed table, mapping the outcome to an ordinal scale.

    The outcome is stored in three columns: ``inj_raw`` holds the source code, while ``injury`` and
    ``severity`` range from unharmed (1) to killed (4). Unknown is 0 in the first two and -1 in
    ``severity``.
    """
    return ingest(spark, source, PERSONS, output_dir, strict)


def ingest_characteristics(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the characteristics feed: accident date, hour, light, weather and collision type."""
    return ingest(spark, source, CHARACTERISTICS, output_dir, strict)


def ingest_places(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the places feed, which describes the road where each accident occurred."""
    return ingest(spark, source, PLACES, output_dir, strict)


def ingest_vehicles(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the vehicles feed."""
    return ingest(spark, source, VEHICLES, output_dir, strict)


def ingest(
    spark: SparkSession,
    source: Source,
    feed: Feed,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write a feed's typed table and quarantine partition, and return the typed table.

    In ``strict`` mode, an invalid line fails the job instead and no table is written.
    """
    output_dir = resolve_output_dir(
        spark, f"ingest_{feed.name}", source, output_dir, [feed]
    )
    return _write_feed(read_lines(spark, source, feed), feed, output_dir, strict)


def ingest_all(
    spark: SparkSession, source: Source, output_dir: str, strict: bool = False
) -> Tables:
    """Ingest all four feeds into ``output_dir``, which downstream jobs can use as their source."""

    def ingest_feed(feed: Feed) -> DataFrame:
        return _write_feed(read_lines(spark, source, feed), feed, output_dir, strict)

    return Tables(dict(zip(FEEDS, map_concurrently(spark, ingest_feed, FEEDS))))


def ingest_rejects(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every feed's invalid lines for repair, unmodified and with a rejection reason."""
    output_dir = resolve_output_dir(spark, "ingest_rejects", source, output_dir)

    def quarantine_invalid_lines(feed: Feed) -> DataFrame:
        invalid_df = parsing.find_invalid_lines(
            read_lines(spark, source, feed), feed, ["delivery_id"]
        )
        return _write_quarantine(invalid_df, feed, output_dir)

    return union_all(map_concurrently(spark, quarantine_invalid_lines, FEEDS))


def strict_delivery_load(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Load only fully valid deliveries: one invalid line in any file rejects all four files.

    Returns one row per delivery with its validation result and row counts in the output tables.
    """
    output_dir = resolve_output_dir(spark, "strict_delivery_load", source, output_dir)
    for feed in FEEDS:
        record_or_verify_provenance(spark, output_dir, feed.name, whole_deliveries=True)
    lines = {feed: read_lines(spark, source, feed) for feed in FEEDS}
    validation_df = publish(_validate_deliveries(lines), f"{output_dir}/deliveries")
    accepted_df = validation_df.where("accepted").select("delivery_id")

    def load_feed(feed: Feed) -> DataFrame:
        accepted_lines = salted_join(lines[feed], accepted_df, ["delivery_id"], "semi")
        parsed_df = parsing.parse_valid_lines(accepted_lines, feed, ["delivery_id"])
        published_df = publish(parsed_df, f"{output_dir}/{feed.name}")
        return published_df.select("delivery_id", lit(feed.name).alias("feed"))

    loaded_counts_df = (
        union_all(map_concurrently(spark, load_feed, FEEDS))
        .groupBy("delivery_id")
        .agg(
            *(count_if(col("feed") == f.name).alias(f"{f.name}_loaded") for f in FEEDS)
        )
    )
    return validation_df.join(loaded_counts_df, "delivery_id", "left").fillna(0)


def ingest_places_quoted(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the places feed with quote-aware splitting to recover road names containing commas.

    ``plain_reading`` reports the result of a naive comma split of the same line: the 'same'
    values, 'different' values because the fields shifted, or 'rejected'.
    """
    # Mask commas inside quoted fields so the standard parser can handle the line.
    masked_line_expr = (
        "array_join(transform(quoted, field -> replace(field, ',', ';')), ',')"
    )
    road_expr = remove_quotes(f"get(quoted, {_ROAD_POSITION})")
    lines = (
        read_lines(spark, source, PLACES)
        .selectExpr("raw_line AS sent", f"{split_outside_quotes('raw_line')} AS quoted")
        .selectExpr(
            "sent",
            f"{road_expr} AS road",
            f"{with_pushdown_barrier(masked_line_expr)} AS raw_line",
        )
    )
    values_expr = f"struct({', '.join(PLACES.columns)})"
    return parsing.parse_valid_lines(
        lines, PLACES, ["sent", "road", "raw_line"]
    ).selectExpr(
        "num_acc",
        "road",
        *PLACES.attributes,
        f"""CASE WHEN sent = raw_line THEN 'same'
                 WHEN NOT {parsing.is_valid_line(PLACES, "sent")} THEN 'rejected'
                 WHEN {parsing.parse_line(PLACES, "sent")} = {values_expr} THEN 'same'
                 ELSE 'different' END AS plain_reading""",
    )


def _write_feed(
    lines: DataFrame, feed: Feed, output_dir: str, strict: bool
) -> DataFrame:
    record_or_verify_provenance(
        lines.sparkSession, output_dir, feed.name, strict=strict
    )
    table_path = f"{output_dir}/{feed.name}"
    if strict:
        return publish(parsing.parse_lines_strict(lines, feed), table_path)
    # The second scan evaluates only one regex, which is cheaper than caching the entire feed.
    parsed_df, _ = run_concurrently(
        lines.sparkSession,
        lambda: publish(parsing.parse_valid_lines(lines, feed), table_path),
        lambda: _write_quarantine(
            parsing.find_invalid_lines(lines, feed, ["delivery_id"]), feed, output_dir
        ),
    )
    return parsed_df


def _write_quarantine(invalid_df: DataFrame, feed: Feed, output_dir: str) -> DataFrame:
    published_df = publish(
        invalid_df, f"{output_dir}/quarantine/source_table={feed.line_table}"
    )
    return published_df.select(lit(feed.line_table).alias("source_table"), "*")


def _validate_deliveries(lines: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count total and invalid lines per delivery across all feeds, and add an ``accepted`` flag."""
    flagged_dfs = (
        raw_df.selectExpr("delivery_id", f"NOT {parsing.is_valid_line(feed)} AS bad")
        for feed, raw_df in lines.items()
    )
    return (
        union_all(flagged_dfs)
        .groupBy("delivery_id")
        .agg(count("*").alias("n_lines"), count_if("bad").alias("n_bad"))
        .withColumn("accepted", col("n_bad") == 0)
    )
