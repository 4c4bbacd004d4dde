"""Streaming ingestion of the raw feeds into typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from roadtoll.concurrency import map_concurrently
from roadtoll.feeds import FEEDS, Feed
from roadtoll.operators import parsing
from roadtoll.operators.counting import union_all
from roadtoll.sources.lines import Source, stream_lines
from roadtoll.sources.loads import AppendTable
from roadtoll.storage import new_folder
from roadtoll.streaming.runner import TriggerConfig, get_checkpoint_path, run_stream

_LINEAGE_COLUMNS = ("delivery_id", "received_at")
_LINEAGE_SCHEMA = "delivery_id bigint, received_at timestamp_ntz"
_QUARANTINE_SCHEMA = (
    f"{_LINEAGE_SCHEMA}, raw_line string, reason string, bad_position int"
)


def stream_ingest_lines(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each feed's valid lines to its typed table and quarantine the invalid lines.

    The output has the same layout as the batch ingest, plus delivery ID and arrival time columns,
    and can be the source of other jobs. Returns loaded and rejected line counts per feed and day.
    """
    output_dir = output_dir or new_folder(spark, "stream_ingest_lines")

    def ingest_feed(feed: Feed) -> DataFrame:
        typed_table = AppendTable(
            spark, f"{output_dir}/{feed.name}", f"{feed.schema}, {_LINEAGE_SCHEMA}"
        )
        quarantine_table = AppendTable(
            spark,
            f"{output_dir}/quarantine/source_table={feed.line_table}",
            _QUARANTINE_SCHEMA,
        )

        def process_batch(batch_name: str, batch_df: DataFrame) -> None:
            with parsing.sorted_out(batch_df, feed, _LINEAGE_COLUMNS) as (
                valid_df,
                invalid_df,
            ):
                typed_table.write(batch_name, valid_df)
                quarantine_table.write(batch_name, invalid_df)

        stream_df = stream_lines(spark, source, feed, pace.batch_bytes)
        run_stream(
            stream_df.select("raw_line", *_LINEAGE_COLUMNS),
            get_checkpoint_path(typed_table),
            process_batch,
            pace,
        )
        loaded_df = typed_table.read().selectExpr("received_at", "true AS good")
        rejected_df = quarantine_table.read().selectExpr("received_at", "false AS good")
        return loaded_df.union(rejected_df).withColumn(
            "source_table", lit(feed.line_table)
        )

    return (
        union_all(map_concurrently(spark, ingest_feed, FEEDS))
        .groupBy("source_table", col("received_at").cast("date").alias("received_date"))
        .agg(
            expr("count_if(good) AS n_loaded"), expr("count_if(NOT good) AS n_rejected")
        )
    )
