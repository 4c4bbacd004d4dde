"""Tests that a heavily duplicated row does not cause task skew when results are joined back."""

from collections import Counter

import pytest
from pyspark.sql.functions import least, lit, spark_partition_id

from roadtoll.llm.documents import select_key_and_bytes
from roadtoll.llm.licenses import scan_licenses
from roadtoll.llm.lines import delete_common_blocks
from roadtoll.llm.passages import keep_at_most_two_copies, remove_repeated_passages
from roadtoll.llm.queries import URL_RULES
from roadtoll.llm.simhash import near_duplicate_groups
from roadtoll.llm.urls import filter_urls
from roadtoll.settings import unless_set
from roadtoll.storage import create_small_df
from tests.llm.corpus import generate_text

COPIES = 8000
# Adaptive query execution (AQE) thresholds, scaled down for the test data.
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_repeated_rows_df(spark):
    text_col = lit(f"{generate_text(1, 40)}\nAll rights reserved.").alias("text")
    return spark.range(-8, COPIES, 1, 8).select(
        least("id", lit(0)).alias("doc_id"), text_col
    )


def filter_as_pages(docs):
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "'http://a.net/es/' AS url", "text AS html"
    )
    rules_df = create_small_df(
        docs.sparkSession, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(pages_df, rules_df).withColumnRenamed("page_id", "doc_id")


@pytest.mark.parametrize(
    "operator",
    [
        delete_common_blocks,
        remove_repeated_passages,
        scan_licenses,
        near_duplicate_groups,
        filter_as_pages,
    ],
)
def test_duplicate_rows_are_distributed_across_tasks(spark, operator):
    with unless_set(spark, SMALL_PARTITIONS_CONF):
        result_df = operator(create_repeated_rows_df(spark))
        rows = result_df.withColumn("task", spark_partition_id()).collect()
    rows_per_task = Counter(row.task for row in rows if row.doc_id == 0)
    assert rows_per_task.total() == COPIES
    assert max(rows_per_task.values()) <= COPIES / 2


def test_duplicates_are_limited_before_shuffle(spark):
    limited_df = keep_at_most_two_copies(
        select_key_and_bytes(create_repeated_rows_df(spark))
    )
    assert sorted(row.doc for row in limited_df.collect()) == [*range(-8, 0), 0, 0]
    plan = limited_df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan.rpartition("Exchange")[2]
