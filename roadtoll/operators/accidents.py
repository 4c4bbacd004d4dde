"""Aggregate or deduplicate records to one row per accident or vehicle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number

# Among records with the same key, the one that sorts highest on these columns is the latest.
RECENCY_COLUMNS = ("received_at", "delivery_id", "raw_line")
RECENCY_SCHEMA = "received_at timestamp_ntz, delivery_id bigint, raw_line string"

ROLLUP_SCHEMA = "num_acc bigint, ct int, max_severity int"


def aggregate_by_accident(persons: DataFrame) -> DataFrame:
    """Compute each accident's person count (``ct``) and worst outcome (``max_severity``).

    Both use partial aggregation, so even a large accident shuffles one row per input partition.
    """
    return persons.groupBy("num_acc").agg(
        count("*").cast("int").alias("ct"), F.max("severity").alias("max_severity")
    )


def get_latest_records(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key according to ``RECENCY_COLUMNS``.

    Spark also applies the one-row window group limit before the shuffle, so a hot key doesn't
    send all of its records to a single task.
    """
    recency_window = Window.partitionBy(*keys).orderBy(*map(desc, RECENCY_COLUMNS))
    return (
        df.withColumn("age", row_number().over(recency_window))
        .where("age = 1")
        .drop("age")
    )
