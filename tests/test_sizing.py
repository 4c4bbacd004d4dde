"""Check that file sampling and Bloom prefiltering reduce work without dropping required rows."""

import pytest

from roadtoll.operators import sizing
from tests.compare import collect_sorted_rows


def test_large_table_is_sampled_at_file_level(spark, tmp_path):
    spark.range(4_000, numPartitions=40).write.parquet(f"{tmp_path}/table")
    df = spark.read.parquet(f"{tmp_path}/table").selectExpr("id div 100 AS file")
    total_bytes = sum(path.stat().st_size for path in tmp_path.glob("table/*.parquet"))
    assert sizing.sample_files(df, about_bytes=0).count() == 4_000
    sample_df = sizing.sample_files(df, total_bytes // 2)
    rows_per_sampled_file = dict(collect_sorted_rows(sample_df.groupBy("file").count()))
    assert 0 < len(rows_per_sampled_file) < 40 and set(
        rows_per_sampled_file.values()
    ) == {100}
    for file_index, path in enumerate(sorted(tmp_path.glob("table/*.parquet"))):
        if file_index not in rows_per_sampled_file:
            path.write_text("made unreadable by the test")
    assert sample_df.count() == 100 * len(rows_per_sampled_file)


@pytest.fixture
def large_table(spark):
    return spark.range(2_000_000).selectExpr("id AS value", "id div 2 AS key")


def test_bloom_prefilter_reduces_large_table_to_incoming_keys(spark, large_table):
    incoming_df = spark.range(3).selectExpr("if(id = 0, -1, 5) AS key")
    assert collect_sorted_rows(
        sizing.bloom_prefilter(large_table, incoming_df, "key")
    ) == [(10, 5), (11, 5)]


def test_saturated_bloom_filter_has_no_false_negatives_or_partial_groups(
    large_table, monkeypatch
):
    monkeypatch.setattr(sizing, "FILTER_WORDS", 64)
    filtered_df = sizing.bloom_prefilter(
        large_table, large_table.where("key % 500 = 0"), "key"
    )
    assert filtered_df.where("key % 500 = 0").count() == 4_000
    assert collect_sorted_rows(
        filtered_df.groupBy("key").count().select("count").distinct()
    ) == [(2,)]
