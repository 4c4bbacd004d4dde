"""Tests that streaming results match batch results regardless of line order, batching or restarts."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

import pytest

from roadtoll.feeds import CHARACTERISTICS, FEEDS, PERSONS
from roadtoll.jobs import JOBS
from roadtoll.plans.frequencies import freq_month
from roadtoll.streaming.landing import stream_ingest_lines
from roadtoll.streaming.matching import stream_person_conditions, stream_score_persons
from roadtoll.streaming.runner import TriggerConfig
from roadtoll.streaming.totals import stream_equipment_shares
from tests.awkward import generate_edge_case_lines
from tests.compare import assert_same_rows, query_reference, collect_sorted_rows
from tests.inputs import Line, add_file, text, write_source
from tests.stops import stop_at_write

ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)

# Maps each job to its streamed feeds and the last table written in a micro-batch.
STREAMS = {
    "stream_ingest_lines": (FEEDS, "quarantine/source_table=person_lines"),
    "stream_rollup_accident": ([PERSONS], "accident_rollup"),
    "stream_equipment_shares": ([PERSONS], "equipment_shares"),
    "stream_daily_accidents": ([CHARACTERISTICS], "daily_accidents"),
    "stream_light_severity": ([PERSONS], "light_severity"),
    "stream_person_conditions": ([PERSONS, CHARACTERISTICS], "person_conditions"),
}


def run_with_restart(spark, base_dir, job, streamed_feeds, last_table):
    """Run a job on shuffled lines in three files, interrupting it on the second and restarting it."""
    lines = generate_edge_case_lines()
    initial_lines = {
        feed: rows[::3] if feed in streamed_feeds else rows
        for feed, rows in lines.items()
    }
    source = write_source(base_dir / "in", initial_lines)
    output = f"{base_dir}/out"
    for feed in streamed_feeds:
        add_file(source, feed, lines[feed][1::3])
    with stop_at_write(f"{output}/{last_table}/", 2):
        job(spark, source, output, ONE_FILE_PER_BATCH)
    for feed in streamed_feeds:
        add_file(source, feed, lines[feed][2::3])
    return job(spark, source, output, ONE_FILE_PER_BATCH)


@pytest.mark.parametrize("job", STREAMS)
def test_recovers_from_mid_batch_failure(spark, awkward, tmp_path, job):
    result_df = run_with_restart(spark, tmp_path, JOBS[job], *STREAMS[job])
    assert_same_rows(result_df, query_reference(job, awkward))


@pytest.mark.parametrize("job", STREAMS)
def test_recovers_from_failure_between_write_and_commit(spark, awkward, tmp_path, job):
    JOBS[job](spark, awkward, str(tmp_path))
    commits = list(tmp_path.glob("*/_checkpoint/commits/*"))
    assert commits
    for commit in commits:
        commit.unlink()
    assert_same_rows(
        JOBS[job](spark, awkward, str(tmp_path)), query_reference(job, awkward)
    )


def test_batch_jobs_can_read_stream_ingested_tables(spark, awkward, tmp_path):
    stream_ingest_lines(spark, awkward, str(tmp_path))
    table_by_job = {f"ingest_{feed.name}": feed.name for feed in FEEDS} | {
        "ingest_rejects": "quarantine"
    }
    for job, table in table_by_job.items():
        expected = query_reference(job, awkward)
        actual_df = spark.read.parquet(f"{tmp_path}/{table}")
        assert_same_rows(actual_df.select(expected.column_names), expected)
    assert_same_rows(
        freq_month(spark, str(tmp_path)), query_reference("freq_month", awkward)
    )


def test_join_window_is_plus_or_minus_thirty_days_inclusive(spark, tmp_path):
    base_time = datetime(2020, 3, 15, 12)
    max_gap = timedelta(days=30)
    epsilon = timedelta(microseconds=1)
    gaps = {
        "too early": -max_gap - epsilon,
        "early": -max_gap,
        "late": max_gap,
        "too late": max_gap + epsilon,
    }
    person_lines = [
        Line(text(PERSONS, vehicle_id=name), base_time + gap)
        for name, gap in gaps.items()
    ]
    source = write_source(tmp_path / "in", {PERSONS: person_lines, CHARACTERISTICS: []})
    assert stream_person_conditions(spark, source, f"{tmp_path}/out").isEmpty()
    add_file(source, CHARACTERISTICS, [Line(text(CHARACTERISTICS), base_time)])
    joined_df = stream_person_conditions(spark, source, f"{tmp_path}/out")
    assert collect_sorted_rows(joined_df, "vehicle_id") == [("early",), ("late",)]


def test_new_file_with_old_modification_time_is_processed(spark, tmp_path):
    source = write_source(tmp_path / "in", {})
    stream_equipment_shares(spark, source, f"{tmp_path}/out")
    add_file(source, PERSONS, [text(PERSONS)])
    last_year = time.time() - timedelta(days=365).total_seconds()
    os.utime(f"{source}/person_lines.parquet/part-1.parquet", (last_year, last_year))
    assert collect_sorted_rows(
        stream_equipment_shares(spark, source, f"{tmp_path}/out"), "n"
    ) == [(2,)]


def test_processing_time_trigger_picks_up_new_text_files(spark, tmp_path):
    def add_file_and_await_commit(batch_id):
        (tmp_path / f"{batch_id}.csv").write_text(text(PERSONS))
        (tmp_path / f"{batch_id}.csv").rename(tmp_path / "in" / f"{batch_id}.csv")
        deadline = time.monotonic() + 120
        while not (
            tmp_path / f"out/equipment_shares/_checkpoint/commits/{batch_id}"
        ).exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    (tmp_path / "in").mkdir()
    source = {"persons": f"{tmp_path}/in"}
    trigger = TriggerConfig(interval="100 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_equipment_shares, spark, source, f"{tmp_path}/out", trigger
        )
        try:
            add_file_and_await_commit(0)
            add_file_and_await_commit(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result()) == [("with", 1, 2, 100.0)]


def test_each_person_is_scored_exactly_once(spark, awkward, tmp_path):
    scored_df = run_with_restart(
        spark, tmp_path, stream_score_persons, [PERSONS], "predicted_injuries"
    )
    expected = query_reference("build_details", awkward).select(
        ["num_acc", "vehicle_id", "injury"]
    )
    assert_same_rows(scored_df.drop("predicted_injury"), expected)
    assert set(collect_sorted_rows(scored_df, "predicted_injury")) <= {
        (1,),
        (2,),
        (3,),
        (4,),
    }


def test_stream_scoring_beats_majority_class_baseline(spark, medium):
    scored_pdf = (
        stream_score_persons(spark, medium).where("injury BETWEEN 1 AND 4").toPandas()
    )
    baseline_accuracy = scored_pdf.injury.value_counts(normalize=True).max()
    assert (scored_pdf.injury == scored_pdf.predicted_injury).mean() > baseline_accuracy
