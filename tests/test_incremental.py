"""Check that incremental loads give the same tables regardless of batching, failures and reruns."""

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from roadtoll.feeds import CHARACTERISTICS, FEEDS, PERSONS, PLACES, VEHICLES
from roadtoll.jobs import JOBS
from roadtoll.plans import incremental
from roadtoll.sources.lines import read_lines
from tests.awkward import generate_edge_case_lines
from tests.compare import assert_same_rows, query_reference, collect_sorted_rows
from tests.inputs import Line, add_file, text, write_source
from tests.stops import stop_at_write

LATER_CUTOFF = datetime(2021, 10, 1)

parametrize_jobs = pytest.mark.parametrize(
    "job, table",
    [
        ("upsert_characteristics", "current_characteristics"),
        ("merge_accident_rollup", "merged_rollup"),
        ("refresh_details", "refreshed_details"),
    ],
)


@parametrize_jobs
def test_new_files_are_loaded_regardless_of_line_timestamps(
    spark, tmp_path, job, table
):
    lines = generate_edge_case_lines()
    output = f"{tmp_path}/out"
    future_dated_line = Line("unreadable", datetime(2099, 1, 1))
    source = write_source(
        tmp_path / "in", {f: [*lines[f][::3], future_dated_line] for f in FEEDS}
    )
    JOBS[job](spark, source, output)
    for feed in FEEDS:
        add_file(source, feed, lines[feed][1::3])
    with stop_at_write(f"{output}/{table}"):
        JOBS[job](spark, source, output)
    for feed in FEEDS:
        add_file(source, feed, lines[feed][2::3])
    assert_same_rows(JOBS[job](spark, source, output), query_reference(job, source))


def test_refresh_joins_late_vehicle_file_with_earlier_timestamp(spark, tmp_path):
    lines = {feed: [Line(text(feed), LATER_CUTOFF)] for feed in FEEDS} | {VEHICLES: []}
    source = write_source(tmp_path / "in", lines)
    output = f"{tmp_path}/out"
    assert incremental.refresh_details(spark, source, output).isEmpty()
    add_file(
        source,
        VEHICLES,
        [Line(text(VEHICLES), incremental.CUTOFF - timedelta(hours=1))],
    )
    assert collect_sorted_rows(incremental.refresh_details(spark, source, output)) == [
        (2020, 6, 0, 1, 1, 0)
    ]
    assert_same_rows(
        incremental.refreshed_details(spark, output),
        query_reference("build_details", source),
    )


def test_file_is_not_reloaded_when_mtime_changes(spark, tmp_path):
    path = tmp_path / "people.csv"
    path.write_text(f"{text(PERSONS)}\n{text(PERSONS)}\n")
    for mtime in (LATER_CUTOFF, LATER_CUTOFF + timedelta(days=1)):
        os.utime(path, (mtime.timestamp(), mtime.timestamp()))
        merged_df = incremental.merge_accident_rollup(
            spark, {"persons": str(path)}, f"{tmp_path}/out"
        )
        assert collect_sorted_rows(merged_df, "ct") == [(2,)]


@parametrize_jobs
def test_load_recovers_from_failure_and_is_idempotent(spark, tmp_path, job, table):
    lines = generate_edge_case_lines()
    output = f"{tmp_path}/out"
    early_lines = {
        feed: [line for line in lines[feed] if line.received_at < LATER_CUTOFF]
        for feed in lines
    }
    source = write_source(tmp_path / "in", early_lines)
    with stop_at_write(f"{output}/{table}", 1 if job == "refresh_details" else 2):
        JOBS[job](spark, source, output)
    JOBS[job](spark, source, output)
    for feed in lines:
        add_file(
            source,
            feed,
            [line for line in lines[feed] if line.received_at >= LATER_CUTOFF],
        )
    JOBS[job](spark, source, output)
    assert_same_rows(JOBS[job](spark, source, output), query_reference(job, source))


@pytest.mark.parametrize(
    "job",
    [
        "upsert_characteristics",
        "merge_accident_rollup",
        "refresh_details",
        "stream_person_conditions",
    ],
)
def test_handles_cutoff_boundary_and_extreme_timestamps(spark, tmp_path, job):
    cutoff = incremental.CUTOFF
    timestamps = [datetime.min, cutoff - timedelta.resolution, cutoff, datetime.max]
    lines = {
        feed: [Line(text(feed), ts, n) for n, ts in enumerate(timestamps)]
        for feed in FEEDS
    }
    source = write_source(tmp_path, lines)
    assert_same_rows(JOBS[job](spark, source), query_reference(job, source))


def test_upsert_handles_overlapping_and_out_of_order_batches(spark, awkward, tmp_path):
    table = incremental.current_characteristics(spark, str(tmp_path))
    lines_df = read_lines(spark, awkward, CHARACTERISTICS)
    batch_filters = [
        "year(received_at) > 2020",
        "delivery_id < 75",
        "year(received_at) = 2020",
    ]
    for batch_id, condition in enumerate(batch_filters):
        incremental.upsert_lines(table, f"load-{batch_id}", lines_df.where(condition))
    expected = query_reference("upsert_characteristics", awkward)
    assert_same_rows(table.read().select(expected.column_names), expected)


def test_upsert_breaks_ties_by_highest_delivery_id_then_raw_line(spark, tmp_path):
    lines = [
        Line(text(CHARACTERISTICS, light=9), delivery_id=1),
        Line(text(CHARACTERISTICS, light=3), delivery_id=2),
        Line(text(CHARACTERISTICS, light=2), delivery_id=2),
        Line(text(CHARACTERISTICS, light="NA"), LATER_CUTOFF),
    ]
    source = write_source(tmp_path, {CHARACTERISTICS: lines})
    assert collect_sorted_rows(
        incremental.upsert_characteristics(spark, source), "light"
    ) == [(3,)]


def test_incremental_refresh_matches_full_build(spark, awkward, tmp_path):
    incremental.refresh_details(spark, awkward, str(tmp_path))
    refreshed_df = incremental.refreshed_details(spark, str(tmp_path))
    assert_same_rows(refreshed_df, query_reference("build_details", awkward))


def test_late_vehicle_rewrites_only_affected_accidents(spark, tmp_path):
    lines = {
        feed: [text(feed, num_acc=n) for n in (1, 2)]
        for feed in (CHARACTERISTICS, PLACES)
    }
    lines[PERSONS] = [text(PERSONS, num_acc=n, vehicle_id=f"V{n}") for n in (1, 2)]
    lines[VEHICLES] = [text(VEHICLES, num_acc_d=n, vehicle_id=f"V{n}") for n in (1, 2)]
    lines[VEHICLES].append(
        Line(text(VEHICLES, num_acc_d=3, vehicle_id="V2"), LATER_CUTOFF)
    )
    source = write_source(tmp_path / "in", lines)
    changes_df = incremental.refresh_details(spark, source, f"{tmp_path}/out")
    assert collect_sorted_rows(changes_df) == [(2020, 6, 2, 3, 1, 0)]
    latest_partition = max(tmp_path.glob("out/refreshed_details/load=*"))
    assert collect_sorted_rows(
        spark.read.parquet(str(latest_partition)), "num_acc"
    ) == [(2,), (2,)]


def test_refresh_broadcasts_only_late_arriving_keys(
    spark, tmp_path, monkeypatch, capsys
):
    broadcast_row_count = spark.sparkContext.accumulator(0)
    original_broadcast = broadcast

    def count_rows(batches):
        for batch in batches:
            broadcast_row_count.add(batch.num_rows)
            yield batch

    def counting_broadcast(df):
        return original_broadcast(df.mapInArrow(count_rows, df.schema))

    monkeypatch.setattr(F, "broadcast", counting_broadcast)
    accident_ids = range(100)
    lines = {
        feed: [text(feed, num_acc=n) for n in accident_ids]
        for feed in (CHARACTERISTICS, PLACES)
    }
    lines[PERSONS] = [
        text(PERSONS, num_acc=n, vehicle_id=f"V{n}") for n in accident_ids
    ]
    lines[VEHICLES] = [
        text(VEHICLES, num_acc_d=n, vehicle_id=f"V{n}") for n in accident_ids
    ]
    lines[VEHICLES].append(Line(text(VEHICLES, vehicle_id="V2"), LATER_CUTOFF))
    changes_df = incremental.refresh_details(spark, write_source(tmp_path, lines))
    changes_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert collect_sorted_rows(changes_df) == [(2020, 6, 100, 101, 1, 0)]
    # The vehicle and accident keys are each broadcast twice: once to find the affected persons,
    # and once to find the rows they join to.
    assert broadcast_row_count.value == 4
