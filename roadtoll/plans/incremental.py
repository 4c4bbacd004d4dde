"""Incremental loads that apply new, late-arriving and corrected lines to stored tables.

Each job ingests the files not yet loaded into its table, regardless of their lines' timestamps.
Spark's file stream checkpoint tracks the processed files. Rerunning a job with the same
``output_dir`` resumes any interrupted load and picks up new files. Input files must be immutable.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from roadtoll.columns import DETAIL_SCHEMA
from roadtoll.concurrency import map_concurrently
from roadtoll.feeds import CHARACTERISTICS, FEEDS, PERSONS, PLACES, VEHICLES, Feed
from roadtoll.operators.accidents import (
    RECENCY_COLUMNS,
    RECENCY_SCHEMA,
    ROLLUP_SCHEMA,
    get_latest_records,
    aggregate_by_accident,
)
from roadtoll.operators.counting import union_all
from roadtoll.operators.parsing import parse_valid_lines
from roadtoll.operators.sizing import bloom_prefilter, never_broadcast
from roadtoll.operators.skew import salted_join
from roadtoll.operators.tables import Tables
from roadtoll.operators.wide import details, prefilter_feeds
from roadtoll.sources.lines import Source, stream_lines
from roadtoll.sources.loads import AppendTable, CompactedTable, KeyedTable
from roadtoll.sources.provenance import record_or_verify_provenance
from roadtoll.storage import cached, new_folder, release, stash
from roadtoll.streaming.runner import (
    TriggerConfig,
    parse_batch_number,
    get_checkpoint_path,
    run_stream,
)

# Default cutoff: lines received before it form the base table, and the rest the incremental load.
CUTOFF = datetime(2021, 7, 1)
YEARLY_CUTOFFS = (datetime(2020, 7, 1), CUTOFF)

_ACCIDENT_KEYED_FEEDS = (PERSONS, CHARACTERISTICS, PLACES)
_MERGED_SCHEMA = f"{ROLLUP_SCHEMA}, old_ct int, old_max_severity int"


def upsert_characteristics(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = YEARLY_CUTOFFS,
) -> DataFrame:
    """Upsert the latest valid characteristics record for each accident and return the table.

    New lines are split on ``received_at`` at each cutoff and applied as one load per period.
    """
    output_dir = output_dir or new_folder(spark, "upsert_characteristics")
    table = current_characteristics(spark, output_dir)

    def write_batch(batch_name: str, lines: DataFrame) -> None:
        for period_index, period_filter in enumerate(_build_period_filters(cutoffs)):
            upsert_lines(
                table, f"{batch_name}-period-{period_index}", lines.where(period_filter)
            )

    record_or_verify_provenance(
        spark, output_dir, "current_characteristics", cutoffs=sorted(cutoffs)
    )
    _load_new_files(source, CHARACTERISTICS, table, write_batch)
    return table.read().selectExpr(*CHARACTERISTICS.columns, "delivery_id")


def current_characteristics(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the current characteristics table, with the recency columns needed for upserts."""
    schema = f"{CHARACTERISTICS.schema}, {RECENCY_SCHEMA}"
    path = f"{output_dir}/current_characteristics"
    return KeyedTable(spark, path, schema, "num_acc", unique=True)


def upsert_lines(table: KeyedTable, load_name: str, lines: DataFrame) -> None:
    """Insert new accidents and update those that have a more recent record in ``lines``.

    Older records never overwrite newer ones, so loads can arrive out of order, overlap or repeat.
    """
    recency = struct(*RECENCY_COLUMNS)
    with cached(
        get_latest_records(
            parse_valid_lines(lines, CHARACTERISTICS, RECENCY_COLUMNS), ["num_acc"]
        )
    ) as incoming_df:
        existing_df = table.read_for(incoming_df, before=load_name).select(
            "num_acc", recency.alias("stored")
        )
        joined_df = incoming_df.join(never_broadcast(existing_df), "num_acc", "left")
        upserts_df = joined_df.where(isnull("stored") | (recency > col("stored")))
        table.write(load_name, upserts_df.drop("stored"))


def merge_accident_rollup(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Merge new person records into the stored rollup without re-aggregating existing ones.

    Returns each accident's merged values, its values from lines received before ``cutoff``, and a
    ``merge_action`` ('inserted', 'updated' or 'kept') describing the effect of the later lines.
    """
    output_dir = output_dir or new_folder(spark, "merge_accident_rollup")
    table = KeyedTable(
        spark, f"{output_dir}/merged_rollup", _MERGED_SCHEMA, "num_acc", unique=True
    )

    def write_batch(batch_name: str, lines: DataFrame) -> None:
        before_cutoff, since_cutoff = _build_period_filters([cutoff])
        merge_lines(
            table, f"{batch_name}-earlier", lines.where(before_cutoff), are_old=True
        )
        merge_lines(
            table, f"{batch_name}-later", lines.where(since_cutoff), are_old=False
        )

    record_or_verify_provenance(spark, output_dir, "merged_rollup", cutoff=cutoff)
    _load_new_files(source, PERSONS, table, write_batch)
    merge_action = (
        when(isnull("old_ct"), "inserted")
        .when(col("ct") > col("old_ct"), "updated")
        .otherwise("kept")
    )
    return table.read().withColumn("merge_action", merge_action)


def merge_lines(
    table: KeyedTable, load_name: str, lines: DataFrame, are_old: bool
) -> None:
    """Merge person lines into a stored rollup. Idempotent for a given ``load_name``."""
    pre_cutoff_exprs = ["old_ct", "old_max_severity"]
    if are_old:
        pre_cutoff_exprs = [
            "n + coalesce(old_ct, 0)",
            "greatest(worst, old_max_severity)",
        ]
    with cached(
        aggregate_by_accident(parse_valid_lines(lines, PERSONS)).toDF(
            "num_acc", "n", "worst"
        )
    ) as incoming_df:
        existing_df = table.read_for(incoming_df, before=load_name)
        merged_df = incoming_df.join(
            never_broadcast(existing_df), "num_acc", "left"
        ).selectExpr(
            "num_acc",
            "n + coalesce(ct, 0)",
            "greatest(worst, max_severity)",
            *pre_cutoff_exprs,
        )
        table.write(load_name, merged_df.toDF(*existing_df.columns))


def refresh_details(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Incrementally refresh the wide table, rebuilding only the accidents affected by new lines.

    Lines are parsed once into typed staging tables stored alongside it. The wide table has two
    layers: a base built from lines received before ``cutoff``, and a delta of accidents rebuilt
    since. Use ``refreshed_details`` to read the combined table. Returns the row changes the delta
    introduces for each accident month.
    """
    output_dir = output_dir or new_folder(spark, "refresh_details")
    record_or_verify_provenance(spark, output_dir, "refreshed_details", cutoff=cutoff)

    def stage_feed(feed: Feed) -> CompactedTable:
        schema = f"{feed.schema}, received_at timestamp_ntz, batch int"
        staging_table = CompactedTable(
            spark, f"{output_dir}/received_{feed.name}", schema
        )

        def write_batch(batch_name: str, lines: DataFrame) -> None:
            parsed_df = parse_valid_lines(lines, feed, ["received_at"])
            staging_table.write(
                batch_name,
                parsed_df.withColumn("batch", lit(parse_batch_number(batch_name))),
            )

        _load_new_files(source, feed, staging_table, write_batch)
        return staging_table

    staging_tables = dict(zip(FEEDS, map_concurrently(spark, stage_feed, FEEDS)))
    base_layer, delta_layer = _get_detail_layers(spark, output_dir)
    before_cutoff, since_cutoff = _build_period_filters([cutoff])
    match_all = lit(True)
    _rebuild_affected_accidents(
        base_layer, staging_tables, covered=before_cutoff, touching=before_cutoff
    )
    # Once the delta layer exists, late-arriving lines from before the cutoff can affect it too.
    change_filter = match_all if delta_layer.loads() else since_cutoff
    _rebuild_affected_accidents(
        delta_layer, staging_tables, covered=match_all, touching=change_filter
    )
    return _compute_monthly_changes(
        base_layer.read(), refreshed_details(spark, output_dir)
    )


def refreshed_details(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the wide table maintained by ``refresh_details``."""
    base_df, delta_df = (
        layer.read() for layer in _get_detail_layers(spark, output_dir)
    )
    rebuilt_keys = never_broadcast(delta_df.select("num_acc").distinct())
    unchanged_df = salted_join(base_df, rebuilt_keys, ["num_acc"], "anti")
    return delta_df.unionByName(unchanged_df)


def _load_new_files(
    source: Source,
    feed: Feed,
    table: AppendTable,
    write_batch: Callable[[str, DataFrame], None],
) -> None:
    lines = stream_lines(table.spark, source, feed, TriggerConfig().batch_bytes)
    run_stream(lines, get_checkpoint_path(table), write_batch, TriggerConfig())


def _build_period_filters(cutoffs: Sequence[datetime]) -> list[Column]:
    """Build disjoint, exhaustive ``received_at`` filters, with each cutoff starting a period."""
    before = [
        expr(f"received_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'")
        for cutoff in sorted(cutoffs)
    ]
    return [~start & end for start, end in pairwise([lit(False), *before, lit(True)])]


def _get_detail_layers(spark: SparkSession, output_dir: str) -> list[KeyedTable]:
    names = ("details_at_cutoff", "refreshed_details")
    return [
        KeyedTable(spark, f"{output_dir}/{name}", DETAIL_SCHEMA, "num_acc")
        for name in names
    ]


def _rebuild_affected_accidents(
    layer: KeyedTable,
    staging_tables: Mapping[Feed, CompactedTable],
    covered: Column,
    touching: Column,
) -> None:
    """Rebuild the accidents affected by new rows that match ``touching``.

    Accidents are rebuilt from all staged rows that match ``covered``. The load name encodes the
    number of batches included from each feed, e.g. 3_2_2_1.
    """
    batch_counts = [
        parse_batch_number(last) + 1 if (last := staging_tables[f].last_load()) else 0
        for f in FEEDS
    ]
    load_name = "_".join(map(str, batch_counts))
    if load_name == layer.last_load():
        return
    applied_counts = map(int, (layer.last_load() or "0_0_0_0").split("_"))
    staged_rows = {feed: staging_tables[feed].read().where(covered) for feed in FEEDS}
    new_rows = {
        f: staged_rows[f].where(touching & (col("batch") >= n))
        for f, n in zip(FEEDS, applied_counts)
    }
    tables = Tables(
        {feed: df.selectExpr(*feed.columns) for feed, df in staged_rows.items()}
    )
    if touching is covered and not layer.loads():
        # The initial load affects every accident, so Bloom filters would only add driver overhead.
        layer.write(load_name, details(tables))
        return
    persons = stash(
        _filter_affected_persons(tables[PERSONS], new_rows), "touched_persons"
    )
    layer.write(
        load_name, details(prefilter_feeds(tables.with_table(PERSONS, persons)))
    )
    release(persons)


def _filter_affected_persons(
    persons: DataFrame, new_rows: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return all persons in the accidents affected by ``new_rows``.

    Uses Bloom filters to avoid a shuffle, so a few false-positive accidents may be included. A new
    vehicle row affects every accident with a person referencing its id, not just its own accident.
    """
    vehicle_matches = bloom_prefilter(persons, new_rows[VEHICLES], "vehicle_id")
    key_sources = [vehicle_matches, *(new_rows[feed] for feed in _ACCIDENT_KEYED_FEEDS)]
    return bloom_prefilter(
        persons, union_all(df.select("num_acc") for df in key_sources), "num_acc"
    )


def _compute_monthly_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the rows added and removed per month between two snapshots of the wide table.

    The input is append-only, so comparing four of the 42 columns is sufficient: an accident with
    an unchanged ``ct`` retains all its previous rows, and one with a changed ``ct`` retains none.
    """
    keys = ["year", "month", "num_acc", "ct"]
    snapshots = before.selectExpr(*keys, "false AS is_new").union(
        after.selectExpr(*keys, "true")
    )
    return (
        snapshots.groupBy(*keys)
        .agg(expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new"))
        .groupBy("year", "month")
        .agg(
            F.sum("old").alias("rows_before"),
            F.sum("new").alias("rows_after"),
            expr("sum(greatest(new - old, 0)) AS rows_added"),
            expr("sum(greatest(old - new, 0)) AS rows_removed"),
        )
    )
