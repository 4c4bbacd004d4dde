"""Helpers for running streaming queries that write each micro-batch to tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from roadtoll.settings import unless_set
from roadtoll.sources.loads import AppendTable

_BATCH_PREFIX = "batch-"

# Per-accident state outgrows the executor heap, so store it on local disk with RocksDB.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval for a streaming query.

    A micro-batch reads about ``batch_bytes`` of files from each feed. With an ``interval`` such as
    '5 minutes', the job polls for new files until its query is stopped.
    """

    batch_bytes: int = 64 << 30
    interval: str | None = None


def run_stream(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[str, DataFrame], object],
    trigger_config: TriggerConfig,
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` with each micro-batch's name and rows until the query terminates.

    On restart, Spark replays the unfinished batch with the same files and the same batch name.
    """
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                f"{_BATCH_PREFIX}{batch_id}", batch_df
            )
        )
        .trigger(**trigger)
    )
    with unless_set(
        stream_df.sparkSession, _STATE_STORE_CONF if output_mode == "update" else {}
    ):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def parse_batch_number(batch_name: str) -> int:
    """Extract the zero-based micro-batch ID from a name generated by ``run_stream``."""
    return int(batch_name.removeprefix(_BATCH_PREFIX))


def maintain_aggregate_table(
    table: AppendTable,
    aggregate_df: DataFrame,
    output_mode: str,
    trigger_config: TriggerConfig,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataFrame:
    """Sync ``table`` with a streaming aggregate, applying ``transform``, and return its rows."""

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        if batch_name in table.loads():
            # The batch is already written, but Spark must evaluate it to commit its state.
            batch_df.write.format("noop").mode("append").save()
        table.write(batch_name, transform(batch_df))

    run_stream(
        aggregate_df,
        get_checkpoint_path(table),
        process_batch,
        trigger_config,
        output_mode,
    )
    return table.read()


def get_checkpoint_path(table: AppendTable) -> str:
    """Return the streaming checkpoint location, a hidden directory inside ``table``."""
    return f"{table.path}/_checkpoint"
