"""Incrementally maintained streaming aggregates.

Lines can arrive months late, most often for serious injuries, and must still be counted. These
jobs therefore set no watermark. They keep a small state per accident on disk indefinitely and
never retain the raw lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from roadtoll.columns import CALENDAR_YEARS
from roadtoll.concurrency import map_concurrently
from roadtoll.feeds import CHARACTERISTICS, PERSONS, PLACES, VEHICLES
from roadtoll.functions.codes import any_equipment, equipment_group, no_equipment
from roadtoll.functions.measures import percent_of_total
from roadtoll.operators.accidents import ROLLUP_SCHEMA, aggregate_by_accident
from roadtoll.operators.counting import sum_counts_by, count_by
from roadtoll.operators.parsing import parse_valid_lines
from roadtoll.operators.sizing import bloom_prefilter, never_broadcast
from roadtoll.operators.skew import salted_join
from roadtoll.operators.tables import Tables
from roadtoll.operators.tally import count_feed_rows
from roadtoll.sources.lines import Source, stream_lines
from roadtoll.sources.loads import HistoryTable, KeyedTable, SnapshotTable
from roadtoll.sources.tables import read_tables
from roadtoll.storage import cached, new_folder, release, stash
from roadtoll.streaming.runner import (
    TriggerConfig,
    get_checkpoint_path,
    maintain_aggregate_table,
    run_stream,
)

# An accident is reported late if its first line arrives more than this many days after it occurred.
LATE_AFTER_DAYS = 30

# Add an accident's current count to its new severity and retract its previous count from the old one.
_SEVERITY_DELTAS_EXPR = "stack(2, max_severity, matches * n, old_severity, -old_matches * n) AS (max_severity, n)"


def stream_rollup_accident(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the person count and maximum severity for each accident.

    Each micro-batch upserts only the accidents that changed.
    """
    output_dir = output_dir or new_folder(spark, "stream_rollup_accident")
    path = f"{output_dir}/accident_rollup"
    table = KeyedTable(spark, path, ROLLUP_SCHEMA, "num_acc", unique=True)
    persons_df = parse_valid_lines(
        stream_lines(spark, source, PERSONS, pace.batch_bytes), PERSONS
    )
    return maintain_aggregate_table(
        table, aggregate_by_accident(persons_df), "update", pace
    )


def stream_equipment_shares(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the severity distribution for people with and without safety equipment."""
    output_dir = output_dir or new_folder(spark, "stream_equipment_shares")
    schema = "equipment string, severity int, n bigint, pct double"
    table = SnapshotTable(spark, f"{output_dir}/equipment_shares", schema)
    persons_df = (
        parse_valid_lines(
            stream_lines(spark, source, PERSONS, pace.batch_bytes), PERSONS
        )
        .withColumn("equipment", equipment_group(any_equipment(), no_equipment()))
        .where("equipment IS NOT NULL")
    )
    return maintain_aggregate_table(
        table,
        count_by(persons_df, ["equipment", "severity"]),
        "complete",
        pace,
        lambda counts_df: counts_df.withColumn(
            "pct", percent_of_total("n", ["equipment"])
        ),
    )


def stream_daily_accidents(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Count total and late-reported accidents by accident date.

    An accident is marked 'seen' on its first line for a date, and 'on_time' on its first on-time
    line. The late count is the difference between the two, so it is independent of processing
    order. Marks are stored by month, and each micro-batch reads only the months it contains.
    """
    output_dir = output_dir or new_folder(spark, "stream_daily_accidents")
    daily_table = SnapshotTable(
        spark,
        f"{output_dir}/daily_accidents",
        "accident_date date, accidents bigint, late_accidents bigint",
    )
    marks_table = HistoryTable(
        spark,
        f"{output_dir}/accident_marks",
        "accident_date date, num_acc bigint, mark string, period int",
    )

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as distinct_df:
            months = [
                row.period for row in distinct_df.select("period").distinct().collect()
            ]
            existing_df = marks_table.read(before=batch_name).where(
                col("period").isin(months)
            )
            existing_df = bloom_prefilter(existing_df, distinct_df, "num_acc")
            new_df = marks_table.write(
                batch_name, distinct_df.join(existing_df, distinct_df.columns, "anti")
            )
        deltas_df = new_df.selectExpr(
            "accident_date",
            "if(mark = 'seen', 1, 0) AS accidents",
            "if(mark = 'seen', 1, -1) AS late_accidents",
        )
        sum_exprs = (
            F.sum(column).alias(column) for column in ("accidents", "late_accidents")
        )
        totals_df = (
            daily_table.read(before=batch_name)
            .union(deltas_df)
            .groupBy("accident_date")
            .agg(*sum_exprs)
        )
        daily_table.write(batch_name, totals_df)

    stream_df = stream_lines(spark, source, CHARACTERISTICS, pace.batch_bytes)
    run_stream(
        _accident_marks(stream_df),
        get_checkpoint_path(daily_table),
        process_batch,
        pace,
    )
    return daily_table.read()


def stream_light_severity(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain counts by lighting and maximum severity as person records arrive.

    A late record can raise an accident's severity, moving all its earlier rows to another group.
    Each micro-batch therefore retracts the old counts of affected accidents and adds the new ones.
    """
    output_dir = output_dir or new_folder(spark, "stream_light_severity")
    counts_table = SnapshotTable(
        spark, f"{output_dir}/light_severity", "light int, max_severity int, ct bigint"
    )
    accidents_table = KeyedTable(
        spark,
        f"{output_dir}/light_severity_accidents",
        "num_acc bigint, matches bigint, max_severity int, old_matches bigint, old_severity int",
        "num_acc",
        unique=True,
    )
    vehicle_counts_df, light_counts_df = _materialize_static_counts(spark, source)

    def process_batch(batch_name: str, batch_df: DataFrame) -> None:
        batch_tables = Tables().with_lines(PERSONS, batch_df).stored(PERSONS)
        stored_df = never_broadcast(
            accidents_table.read_for(batch_tables[PERSONS], before=batch_name)
        )
        matches_df = _count_vehicle_matches(batch_tables, vehicle_counts_df)
        changed_df = accidents_table.write(
            batch_name, _merge_with_stored_totals(matches_df, stored_df)
        )
        release(batch_tables[PERSONS])
        filtered_lights_df = never_broadcast(
            bloom_prefilter(light_counts_df, changed_df, "num_acc")
        )
        deltas_df = changed_df.join(filtered_lights_df, "num_acc").selectExpr(
            "light", _SEVERITY_DELTAS_EXPR
        )
        totals_df = sum_counts_by(
            deltas_df.union(counts_table.read(before=batch_name)),
            ["light", "max_severity"],
            "ct",
        )
        counts_table.write(batch_name, totals_df.where("ct > 0"))

    stream_df = stream_lines(spark, source, PERSONS, pace.batch_bytes)
    run_stream(
        stream_df.select("raw_line"),
        get_checkpoint_path(counts_table),
        process_batch,
        pace,
    )
    release(vehicle_counts_df, light_counts_df)
    return counts_table.read()


def _accident_marks(lines: DataFrame) -> DataFrame:
    """Derive 'seen' and 'on_time' marks from valid characteristics lines with a valid date."""
    on_time_expr = f"datediff(date(received_at), accident_date) <= {LATE_AFTER_DAYS}"
    return (
        parse_valid_lines(lines, CHARACTERISTICS, ["received_at"])
        .where(col("year").between(*CALENDAR_YEARS))
        .selectExpr(
            "*",
            "date(try_make_timestamp_ntz(year, month, day, 0, 0, 0)) AS accident_date",
        )
        .where("accident_date IS NOT NULL")
        .selectExpr(
            "accident_date",
            "num_acc",
            f"explode(if({on_time_expr}, array('seen', 'on_time'), array('seen'))) AS mark",
            "year * 100 + month AS period",
        )
    )


def _materialize_static_counts(spark: SparkSession, source: Source) -> list[DataFrame]:
    """Materialize counts from the static feeds: vehicles per ID, and rows per accident and light."""
    static_tables = read_tables(spark, source, (CHARACTERISTICS, PLACES, VEHICLES))
    vehicle_counts_df = count_by(static_tables[VEHICLES], ["vehicle_id"], "n_vehicles")
    light_counts_df = (
        count_feed_rows(static_tables, CHARACTERISTICS, "num_acc", ["light"])
        .join(count_feed_rows(static_tables, PLACES, "num_acc"), "num_acc")
        .selectExpr("num_acc", "light", "n_characteristics * n_places AS n")
    )
    return map_concurrently(
        spark, lambda df: stash(df, "partners"), [vehicle_counts_df, light_counts_df]
    )


def _count_vehicle_matches(
    batch_tables: Tables, vehicle_counts_df: DataFrame
) -> DataFrame:
    """Return the batch's person-vehicle match count and maximum severity per accident."""
    persons_df = batch_tables[PERSONS].select("num_acc", "vehicle_id", "severity")
    filtered_vehicles_df = never_broadcast(
        bloom_prefilter(vehicle_counts_df, persons_df, "vehicle_id")
    )
    hot_keys = batch_tables.hot_keys(PERSONS, "vehicle_id")
    return (
        salted_join(persons_df, filtered_vehicles_df, ["vehicle_id"], "left", hot_keys)
        .groupBy("num_acc")
        .agg(
            expr("coalesce(sum(n_vehicles), 0) AS matches"),
            F.max("severity").alias("max_severity"),
        )
    )


def _merge_with_stored_totals(
    batch_totals_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return each batch accident's updated totals and its previous totals (null if it is new)."""
    previous_df = stored_df.selectExpr(
        "num_acc", "matches AS old_matches", "max_severity AS old_severity"
    )
    return batch_totals_df.join(previous_df, "num_acc", "left").selectExpr(
        "num_acc",
        "matches + coalesce(old_matches, 0) AS matches",
        "greatest(max_severity, old_severity) AS max_severity",
        "old_matches",
        "old_severity",
    )
