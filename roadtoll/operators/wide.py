"""The wide table: persons joined with their accident, place and vehicle."""

from dataclasses import replace

from pyspark.sql import DataFrame

from roadtoll.columns import DETAIL_COLUMNS, ID_COLUMNS
from roadtoll.concurrency import run_concurrently
from roadtoll.feeds import CHARACTERISTICS, PERSONS, PLACES, VEHICLES, Feed
from roadtoll.operators.accidents import aggregate_by_accident
from roadtoll.operators.sizing import bloom_prefilter, never_broadcast
from roadtoll.operators.skew import JoinSide, salt_sides
from roadtoll.operators.tables import Tables

FEED_JOIN_KEYS = (
    (CHARACTERISTICS, "num_acc"),
    (PLACES, "num_acc"),
    (VEHICLES, "vehicle_id"),
)
_ALL_JOIN_KEYS = ((PERSONS, "num_acc"), (PERSONS, "vehicle_id"), *FEED_JOIN_KEYS)


def details(tables: Tables) -> DataFrame:
    """Build the 42-column wide table, including each accident's person count and maximum severity.

    Persons are inner joined to characteristics and places on the accident ID, and to vehicles on
    the vehicle ID alone, regardless of accident. Duplicate keys therefore fan out. A person with no
    match in one of the feeds produces no row but still counts toward ``ct`` and ``max_severity``.
    """
    tables = prepare_tables(tables)
    return join_feeds(tables, aggregate_by_accident(tables[PERSONS])).selectExpr(
        *DETAIL_COLUMNS
    )


def prepare_tables(tables: Tables) -> Tables:
    """Materialize persons, which the joins read twice, while detecting hot keys in other feeds."""
    parsed, probed = run_concurrently(
        tables.spark,
        lambda: tables.parsed_once(PERSONS),
        lambda: tables.probed(*FEED_JOIN_KEYS),
    )
    return replace(parsed, hot=probed.hot)


def join_feeds(tables: Tables, *per_accident_dfs: DataFrame) -> DataFrame:
    """Inner join the four feeds and any additional tables that have one row per accident.

    Persons are shuffled twice, by vehicle and by accident; all other tables once. Vehicles are
    joined first to avoid shuffling the many accident columns with the persons. They are joined last
    only if they have hot keys, whose fan-out would skew accidents in ways sampling can't detect.
    """
    hot_keys = tables.probed(*_ALL_JOIN_KEYS).hot

    def make_side(df: DataFrame, feed: Feed, key: str) -> JoinSide:
        return JoinSide(
            df, hot_keys[feed, key], [c for c in ID_COLUMNS if c in feed.columns]
        )

    vehicle_keys, (persons, vehicles) = salt_sides(
        ["vehicle_id"],
        *(make_side(tables[feed], feed, "vehicle_id") for feed in (PERSONS, VEHICLES)),
    )
    accident_keys, (persons, *accident_dfs) = salt_sides(
        ["num_acc"],
        make_side(persons, PERSONS, "num_acc"),
        *(
            make_side(tables[feed], feed, "num_acc")
            for feed in (CHARACTERISTICS, PLACES)
        ),
        *map(JoinSide, per_accident_dfs),
    )
    # Join each table directly to persons so that an accident filter is pushed down to all of them.
    joins = [(df, accident_keys) for df in accident_dfs]
    joins.insert(
        len(joins) if hot_keys[VEHICLES, "vehicle_id"] else 0, (vehicles, vehicle_keys)
    )
    joined_df = persons
    for df, join_keys in joins:
        joined_df = joined_df.join(never_broadcast(df), join_keys)
    return joined_df.drop(*accident_keys[1:], *vehicle_keys[1:])


def prefilter_feeds(tables: Tables) -> Tables:
    """Prefilter the other feeds to avoid shuffling them in full for a small batch of persons.

    The join result is unchanged. Hot keys are detected first because every read of a prefiltered
    table rebuilds its Bloom filter.
    """
    tables = tables.probed(*FEED_JOIN_KEYS)
    for feed, key in FEED_JOIN_KEYS:
        tables = tables.with_derived(
            feed, bloom_prefilter(tables[feed], tables[PERSONS], key)
        )
    return tables
