"""Tests that group-level values are added to every row without sending a hot key to one task."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from roadtoll.llm.groups import join_lookup, with_copy_numbers, with_group_totals
from roadtoll.settings import unless_set

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_skewed_df(spark):
    return spark.range(6000).selectExpr("id", "if(id % 2 = 0, -1, id div 4) AS k")


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_group_totals_are_exact_and_hot_key_spans_partitions(spark):
    with unless_set(spark, NO_AQE_OR_BROADCAST_CONF):
        result_df = with_group_totals(
            create_skewed_df(spark), ["k"], ["id"], least=col("id")
        )
        group_totals = set(
            result_df.where("k < 1").select("k", "group_size", "group_least").collect()
        )
        assert group_totals == {(-1, 3000, 0), (0, 2, 1)}
        assert result_df.count() == 6000
        assert max_partition_size(result_df.where("k = -1")) < 1600


def test_duplicates_are_numbered_consecutively_across_partitions(spark):
    with unless_set(spark, NO_AQE_OR_BROADCAST_CONF):
        numbered_df = with_copy_numbers(
            spark.range(0, 4000, 1, 16).selectExpr("id % 2 AS k"), "k"
        )
        assert sorted(map(tuple, numbered_df.collect())) == [
            (k, n) for k in (0, 1) for n in range(2000)
        ]
        assert max_partition_size(numbered_df.where("k = 0")) <= 1000


def test_join_lookup_handles_unmatched_rows_and_distributes_hot_key(spark):
    lookup_df = spark.range(-1, 1).selectExpr("id AS k", "id * 10 AS v")
    with unless_set(spark, NO_AQE_OR_BROADCAST_CONF):
        matched_df = join_lookup(create_skewed_df(spark), lookup_df, ["k"], ["id"])
        assert matched_df.count() == 3002
        assert max_partition_size(matched_df) < 1600
        assert (
            join_lookup(
                create_skewed_df(spark), lookup_df, ["k"], ["id"], keep_unmatched=True
            ).count()
            == 6000
        )
