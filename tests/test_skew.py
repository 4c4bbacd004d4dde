"""Check that hot keys are detected and salted without changing query results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, spark_partition_id

from roadtoll.feeds import FEEDS
from roadtoll.operators.skew import JoinSide, find_hot_keys, salt_sides, salted_join
from roadtoll.operators.wide import details
from roadtoll.plans.audits import join_loss_audit
from roadtoll.plans.frequencies import freq_month
from roadtoll.sources.tables import read_tables
from tests.compare import assert_same_rows, query_reference, collect_sorted_rows
from tests.inputs import text, write_source


def test_salting_balances_hot_key_across_partitions(spark):
    df = spark.range(1_500_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    hot_keys = find_hot_keys(df, ["key"])
    assert len(hot_keys) == 1
    join_keys, (salted_df, _) = salt_sides(
        ["key"], JoinSide(df, hot_keys), JoinSide(df.select("key").distinct())
    )
    partition_sizes_df = (
        salted_df.repartition(8, *join_keys).groupBy(spark_partition_id()).count()
    )
    assert partition_sizes_df.agg(F.max("count") / avg("count")).first()[0] < 1.5


def test_salting_distributes_duplicate_rows_from_one_file(spark, tmp_path):
    spark.range(50_000, numPartitions=1).selectExpr("1 AS key").write.parquet(
        f"{tmp_path}/rows"
    )
    df = spark.read.parquet(f"{tmp_path}/rows")
    _, (salted_df,) = salt_sides(["key"], JoinSide(df, find_hot_keys(df, ["key"])))
    assert salted_df.groupBy("salt_key").count().agg(F.max("count")).first()[0] < 2_000


def test_salts_do_not_depend_on_row_order(spark, as_if_large):
    def collect_salts(value_expr):
        df = spark.range(100, numPartitions=1).selectExpr(
            "1 AS key", f"{value_expr} AS value"
        )
        _, (salted_df,) = salt_sides(["key"], JoinSide(df, find_hot_keys(df, ["key"])))
        return dict(collect_sorted_rows(salted_df, "value", "salt_key"))

    salts_by_value = collect_salts("id")
    assert (
        salts_by_value == collect_salts("99 - id")
        and len(set(salts_by_value.values())) > 8
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    left_df = spark.range(300).selectExpr(
        "if(id % 3 = 0, 1, id % 50) AS key", "id % 9 AS a"
    )
    left_df = left_df.union(spark.range(20).selectExpr("NULL", "id"))
    right_df = spark.range(40).selectExpr("nullif(id % 25, 3) AS key", "id AS b")
    assert collect_sorted_rows(
        salted_join(left_df, right_df, ["key"], how)
    ) == collect_sorted_rows(left_df.join(right_df, "key", how))


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


def test_each_hot_key_is_salted_on_side_with_most_rows(spark, as_if_large):
    left_df = spark.range(110).selectExpr("if(id < 100, 1, 2) AS key", "id AS a")
    right_df = spark.range(110).selectExpr("if(id < 100, 2, 1) AS key", "id AS b")
    sides = (JoinSide(df, find_hot_keys(df, ["key"])) for df in (left_df, right_df))
    join_keys, (salted_left_df, salted_right_df) = salt_sides(["key"], *sides)
    assert (
        salted_left_df.where("key = 1").count()
        == salted_right_df.where("key = 2").count()
        == 100
    )
    joined_df = salted_left_df.join(salted_right_df, join_keys)
    assert collect_sorted_rows(joined_df, "key", "a", "b") == collect_sorted_rows(
        left_df.join(right_df, "key")
    )


@pytest.mark.parametrize("crowded", FEEDS, ids=lambda feed: feed.name)
def test_wide_table_matches_reference_with_skewed_feed(
    spark, as_if_large, tmp_path, crowded
):
    def generate_lines(feed):
        hot_key_lines = [text(feed, **{feed.attributes[0]: n % 7}) for n in range(40)]
        return [
            *(hot_key_lines if feed == crowded else hot_key_lines[:2]),
            text(feed, **{feed.columns[0]: 2}),
        ]

    source = write_source(tmp_path, {feed: generate_lines(feed) for feed in FEEDS})
    assert_same_rows(
        details(read_tables(spark, source)), query_reference("build_details", source)
    )


def test_reports_count_duplicates_without_join_explosion(spark, tmp_path):
    n_copies = 5_000
    source = write_source(tmp_path, {feed: [text(feed)] * n_copies for feed in FEEDS})
    assert collect_sorted_rows(freq_month(spark, source), "ct") == [(n_copies**4,)]
    assert collect_sorted_rows(join_loss_audit(spark, source), "details_rows") == [
        (n_copies**4,)
    ]
