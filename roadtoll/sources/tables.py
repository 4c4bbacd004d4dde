"""Read a source's feeds as typed tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadtoll.feeds import FEEDS, Feed
from roadtoll.operators.parsing import filter_by_accidents, parse_valid_lines
from roadtoll.operators.sizing import sample_files
from roadtoll.operators.tables import Tables
from roadtoll.sources.lines import (
    Source,
    find_lines_path,
    read_lines,
    require_lines_path,
)
from roadtoll.storage import exists


def read_tables(
    spark: SparkSession, source: Source, feeds: tuple[Feed, ...] = FEEDS
) -> Tables:
    """Read the valid rows of each feed.

    The source may also be the output directory of an ingest job. In that case its typed tables are
    read directly, with column pruning and filter pushdown, and parsing is skipped.
    """
    tables = Tables()
    for feed in feeds:
        if _is_ingested(spark, source, feed):
            ingested_df = spark.read.schema(feed.schema).parquet(
                f"{source}/{feed.name}"
            )
            tables = tables.with_table(feed, ingested_df.selectExpr(*feed.columns))
        else:
            lines = read_lines(spark, source, feed)
            tables = tables.with_lines(feed, lines, sample_files(lines))
    return tables


def read_table(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Read the valid rows of a single feed."""
    return read_tables(spark, source, (feed,))[feed]


def read_accidents(
    spark: SparkSession, source: Source, feed: Feed, accident_ids: Sequence[int]
) -> DataFrame:
    """Read a feed's valid rows for the given accident IDs without parsing any other lines."""
    if _is_ingested(spark, source, feed):
        return read_table(spark, source, feed).where(
            col(feed.columns[0]).isin(list(accident_ids))
        )
    return parse_valid_lines(
        filter_by_accidents(read_lines(spark, source, feed), accident_ids), feed
    )


def feed_path(spark: SparkSession, source: Source, feed: Feed) -> str:
    """Return the file, directory or glob pattern that ``read_tables`` reads for a feed."""
    if _is_ingested(spark, source, feed):
        return f"{source}/{feed.name}"
    return require_lines_path(spark, source, feed)


def _is_ingested(spark: SparkSession, source: Source, feed: Feed) -> bool:
    if isinstance(source, Mapping) or find_lines_path(spark, source, feed):
        return False
    return exists(spark, f"{source}/{feed.name}")
