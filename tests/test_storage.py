"""Tests for atomic table writes and idempotent loads."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from roadtoll.sources.loads import AppendTable, HistoryTable, KeyedTable, SnapshotTable
from roadtoll.storage import publish, release, create_small_df, stash
from tests.compare import collect_sorted_rows
from tests.stops import stop_at_write

SCHEMA = "key bigint, value int"


def test_publish_does_not_overwrite_existing_table(spark, tmp_path):
    publish(spark.range(2), f"{tmp_path}/table")
    assert collect_sorted_rows(publish(spark.range(5), f"{tmp_path}/table")) == [
        (0,),
        (1,),
    ]


def test_interrupted_publish_leaves_no_partial_output(spark, tmp_path):
    with stop_at_write(tmp_path):
        publish(spark.range(2), f"{tmp_path}/table")
    assert not list(tmp_path.iterdir())


def test_materialize_writes_to_checkpoint_dir(spark):
    files = stash(spark.range(3), "rows").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


@pytest.mark.parametrize(
    "kind, expected", [(AppendTable, [(1, 1), (2, 2)]), (SnapshotTable, [(2, 2)])]
)
def test_repeated_load_is_idempotent(spark, tmp_path, kind, expected):
    table = kind(spark, str(tmp_path), SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    for load_name, row in (("monday", (1, 1)), ("friday", (2, 2)), ("monday", (9, 9))):
        table.write(load_name, create_small_df(spark, [row], SCHEMA))
    assert table.loads() == ["monday", "friday"]
    assert collect_sorted_rows(table.read()) == expected
    assert collect_sorted_rows(table.read(before="friday")) == [(1, 1)]


def test_keyed_table_replaces_all_rows_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key", compact_after=2)
    expected_snapshots = [[]]
    for load, keys in enumerate([[1, 1, 2], [1, 3], [], [2, 2], [3, 4]]):
        rows = [(key, load) for key in keys]
        table.write(f"day-{load}", create_small_df(spark, rows, SCHEMA))
        expected_snapshots.append(
            sorted(rows + [row for row in expected_snapshots[-1] if row[0] not in keys])
        )
    assert len(table.loads()) > 5
    assert [
        collect_sorted_rows(table.read(before=f"day-{load}")) for load in range(6)
    ] == expected_snapshots


def test_keyed_table_returns_latest_rows_for_requested_keys_only(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "key", unique=True)
    for load, step in enumerate((1, 2, 3)):
        load_df = spark.range(0, 9_000, step).selectExpr(
            "id AS key", f"{load} AS value"
        )
        table.write(f"day-{load}", load_df)
    keys_df = spark.range(4, 7).toDF("key")
    assert collect_sorted_rows(table.read_for(keys_df)) == [(4, 1), (5, 0), (6, 2)]


def test_history_table_compacts_loads_and_prunes_partitions(spark, tmp_path):
    table = HistoryTable(
        spark, str(tmp_path), "key bigint, period int", compact_after=8
    )
    for batch_id in range(30):
        table.write(
            f"batch-{batch_id}",
            create_small_df(spark, [(batch_id, batch_id % 3)], table.schema),
        )
        assert len({Path(file).parents[1] for file in table.read().inputFiles()}) <= 8
    for path in tmp_path.glob("load=*/period=[02]/*.parquet"):
        path.write_text("made unreadable by the test")
    assert collect_sorted_rows(table.read().where("period = 1"), "key") == [
        (n,) for n in range(1, 30, 3)
    ]


def test_release_deletes_only_temporary_tables(spark, tmp_path):
    temp_df = stash(spark.range(3), "rows")
    published_df = publish(spark.range(3), f"{tmp_path}/table")
    files = [Path(urlparse(df.inputFiles()[0]).path) for df in (temp_df, published_df)]
    release(temp_df, published_df)
    assert [file.exists() for file in files] == [False, True]
