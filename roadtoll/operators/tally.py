"""Count rows of the wide table without building it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, collect_set, expr, lit

from roadtoll.columns import ID_COLUMNS
from roadtoll.feeds import CHARACTERISTICS, PERSONS, PLACES, VEHICLES, Feed
from roadtoll.operators.counting import sum_counts_by, count_by
from roadtoll.operators.sizing import never_broadcast
from roadtoll.operators.skew import salted_join
from roadtoll.operators.tables import Tables


def count_details(
    tables: Tables, columns: Sequence[str], person_filter: Column | None = None
) -> DataFrame:
    """Return the counts of ``details(tables).where(person_filter).groupBy(columns)`` as ``n``.

    ``columns`` may include ``num_acc``, ``max_severity`` and any attribute of the four tables.

    Each feed is pre-aggregated by join key and requested columns, and the joins multiply counts
    instead of rows. Duplicate lines therefore never fan out, the persons table is read once, and
    an accident with many rows is reduced to a few before any shuffle by accident.
    """
    predicate = lit(True) if person_filter is None else person_filter
    joined_df = (
        _count_vehicle_matches(tables, columns, predicate)
        .where("n_matches > 0")
        .join(count_feed_rows(tables, CHARACTERISTICS, "num_acc", columns), "num_acc")
        .join(count_feed_rows(tables, PLACES, "num_acc", columns), "num_acc")
    )
    counts_df = joined_df.selectExpr(
        *columns, "n_matches * n_characteristics * n_places AS n"
    )
    # Each side is unique per accident and codes, so per-accident counts need no further aggregation.
    return counts_df if "num_acc" in columns else sum_counts_by(counts_df, columns)


def is_first_in_accident(value: Column) -> Column:
    """Flag the first row per accident and ``value``, so counting flags counts distinct accidents.

    A distinct count would hold all of a task's accidents in memory, once per grouping. This holds
    only one accident's values, and ``count_details`` already returns rows in the required order.
    """
    preceding_rows = Window.partitionBy("num_acc").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return ~array_contains(collect_set(value).over(preceding_rows), value)


def count_feed_rows(
    tables: Tables, feed: Feed, key: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Count a feed's rows as ``n_<feed>``, grouped by join key and any of ``columns`` it has."""
    counts_df = count_by(
        tables[feed],
        [key, *_requested_feed_columns(tables, feed, columns)],
        f"n_{feed.name}",
    )
    return never_broadcast(counts_df)


def _count_vehicle_matches(
    tables: Tables, columns: Sequence[str], predicate: Column
) -> DataFrame:
    """Count selected persons' vehicle matches (``n_matches``) by accident and requested columns."""
    person_columns = _requested_feed_columns(tables, PERSONS, columns)
    group_columns = [
        "num_acc",
        *person_columns,
        *_requested_feed_columns(tables, VEHICLES, columns),
    ]

    def join_vehicles_and_group(
        persons: DataFrame, *extra_columns: str | Column
    ) -> GroupedData:
        return salted_join(
            persons.select("num_acc", "vehicle_id", *person_columns, *extra_columns),
            count_feed_rows(tables, VEHICLES, "vehicle_id", columns),
            ["vehicle_id"],
            "left",
            tables.hot_keys(PERSONS, "vehicle_id"),
        ).groupBy(*group_columns)

    if "max_severity" not in columns:
        match_count = F.sum("n_vehicles").alias("n_matches")
        return join_vehicles_and_group(tables[PERSONS].where(predicate)).agg(
            match_count
        )

    # Keep persons who fail the predicate or have no vehicle until max_severity has been computed.
    counts_df = join_vehicles_and_group(
        tables[PERSONS], "severity", predicate.alias("chosen")
    ).agg(
        expr("sum(if(chosen, n_vehicles, 0)) AS n_matches"),
        F.max("severity").alias("max_severity"),
    )
    if group_columns == ["num_acc"]:
        return counts_df
    max_severity = F.max("max_severity").over(Window.partitionBy("num_acc"))
    return counts_df.withColumn("max_severity", max_severity)


def _requested_feed_columns(
    tables: Tables, feed: Feed, columns: Sequence[str]
) -> list[str]:
    return [c for c in columns if c in tables[feed].columns and c not in ID_COLUMNS]
