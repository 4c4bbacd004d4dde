"""Streaming enrichment of person records with accident conditions or injury predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadtoll.feeds import CHARACTERISTICS, PERSONS, PLACES, VEHICLES, Feed
from roadtoll.model.forest import (
    LEAK_FREE_FEATURES,
    MAX_FIT_ROWS,
    predict,
    saved_forest,
)
from roadtoll.model.rows import select_model_rows
from roadtoll.operators.parsing import parse_valid_lines
from roadtoll.operators.sizing import bloom_prefilter, never_broadcast
from roadtoll.operators.skew import JoinSide, find_hot_keys, salt_sides
from roadtoll.operators.wide import FEED_JOIN_KEYS, details, join_feeds, prefilter_feeds
from roadtoll.sources.lines import Source, stream_lines
from roadtoll.sources.loads import AppendTable, HistoryTable
from roadtoll.sources.tables import read_tables
from roadtoll.storage import new_folder, release
from roadtoll.streaming.runner import TriggerConfig, get_checkpoint_path, run_stream

# Maximum difference between the arrival times of two lines for them to be joined.
MATCH_WINDOW_DAYS = 30

# An accident's maximum severity and person count are unknown while its persons are still arriving.
ARRIVAL_FEATURES = tuple(feature for feature in LEAK_FREE_FEATURES if feature != "ct")

_ADJACENT_PERIODS_EXPR = "explode(sequence(period - 1, period + 1)) AS period"
_PERSON_COLUMNS = ("vehicle_id", "victim", "injury")
_ACCIDENT_COLUMNS = ("year", "month", "day", "hr", "light", "atmospheric_condition")
_PAIR_SCHEMA = "num_acc bigint, vehicle_id string, " + ", ".join(
    f"{column} int" for column in (*_PERSON_COLUMNS[1:], *_ACCIDENT_COLUMNS)
)
_ARRIVAL_SCHEMA = f"{_PAIR_SCHEMA}, feed string, received_at timestamp_ntz, period int"


def stream_person_conditions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Enrich each person with the accident's date, light and weather, regardless of arrival order.

    Files can arrive out of ``received_at`` order, so a watermark would drop matches, while a
    stream-stream join without one would keep a skewed accident in one task's state indefinitely.
    Instead, arrivals are stored by 30-day period, and each micro-batch is joined with itself and
    with earlier arrivals in the same or adjacent periods. Each pair is emitted once, when its
    second line is processed.
    """
    output_dir = output_dir or new_folder(spark, "stream_person_conditions")
    pairs_table = AppendTable(spark, f"{output_dir}/person_conditions", _PAIR_SCHEMA)
    arrivals_table = HistoryTable(
        spark, f"{output_dir}/person_conditions_arrivals", _ARRIVAL_SCHEMA
    )

    def read_feed_stream(feed: Feed, columns: tuple[str, ...]) -> DataFrame:
        parsed_df = parse_valid_lines(
            stream_lines(spark, source, feed, pace.batch_bytes), feed, ["received_at"]
        )
        return parsed_df.selectExpr(
            "num_acc",
            *columns,
            f"'{feed.name}' AS feed",
            "received_at",
            f"int(floor(unix_date(date(received_at)) / {MATCH_WINDOW_DAYS})) AS period",
        )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        new_df = arrivals_table.write(batch_name, batch_df)
        adjacent_periods = [
            row[0]
            for row in new_df.selectExpr(_ADJACENT_PERIODS_EXPR).distinct().collect()
        ]
        history_df = arrivals_table.read(before=batch_name).where(
            col("period").isin(adjacent_periods)
        )
        history_df = bloom_prefilter(history_df, new_df, "num_acc")
        pairs_table.write(
            batch_name,
            _join_arrivals(new_df, new_df.union(history_df)).union(
                _join_arrivals(history_df, new_df)
            ),
        )

    stream_df = read_feed_stream(PERSONS, _PERSON_COLUMNS).unionByName(
        read_feed_stream(CHARACTERISTICS, _ACCIDENT_COLUMNS), allowMissingColumns=True
    )
    run_stream(stream_df, get_checkpoint_path(pairs_table), process_batch, pace)
    return pairs_table.read()


def _join_arrivals(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Join person rows in ``left_df`` to characteristics in ``right_df`` within the match window."""
    sides = (
        left_df.where(col("feed") == PERSONS.name).selectExpr(
            "num_acc", *_PERSON_COLUMNS, "received_at AS person_at", "period"
        ),
        right_df.where(col("feed") == CHARACTERISTICS.name).selectExpr(
            "num_acc",
            *_ACCIDENT_COLUMNS,
            "received_at AS accident_at",
            _ADJACENT_PERIODS_EXPR,
        ),
    )
    join_keys, (persons_df, accidents_df) = salt_sides(
        ["num_acc"], *(JoinSide(df, find_hot_keys(df, ["num_acc"])) for df in sides)
    )
    return (
        persons_df.join(never_broadcast(accidents_df), [*join_keys, "period"])
        .where(f"abs(person_at - accident_at) <= INTERVAL {MATCH_WINDOW_DAYS} DAYS")
        .select("num_acc", *_PERSON_COLUMNS, *_ACCIDENT_COLUMNS)
    )


def stream_score_persons(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    max_fit_rows: int = MAX_FIT_ROWS,
) -> DataFrame:
    """Predict each incoming person's injury using the static accident, place and vehicle data.

    The random forest is loaded from ``arrival_model`` in the output directory. If missing, it is
    first trained on the lines available at startup. All batches and restarts use the saved model.
    """
    output_dir = output_dir or new_folder(spark, "stream_score_persons")
    passthrough_columns = ["num_acc", "vehicle_id", "injury"]
    predictions_table = AppendTable(
        spark,
        f"{output_dir}/predicted_injuries",
        "num_acc bigint, vehicle_id string, injury int, predicted_injury int",
    )
    tables = read_tables(spark, source).stored(CHARACTERISTICS, PLACES, VEHICLES)
    tables = tables.probed(*FEED_JOIN_KEYS)
    model_path = f"{output_dir}/arrival_model"
    model = saved_forest(
        spark,
        model_path,
        ARRIVAL_FEATURES,
        lambda: select_model_rows(details(tables)),
        max_fit_rows,
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        batch_tables = tables.with_lines(PERSONS, batch_df).stored(PERSONS)
        scored_df = predict(
            model, join_feeds(prefilter_feeds(batch_tables)), passthrough_columns
        )
        predictions_table.write(
            batch_name, scored_df.select(*passthrough_columns, "predicted_injury")
        )
        release(batch_tables[PERSONS])

    stream_df = stream_lines(spark, source, PERSONS, pace.batch_bytes)
    run_stream(
        stream_df.select("raw_line"),
        get_checkpoint_path(predictions_table),
        process_batch,
        pace,
    )
    release(*tables.typed.values())
    return predictions_table.read()
