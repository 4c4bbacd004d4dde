"""Tests that each corpus pipeline stage removes exactly the expected content."""

import pytest
from pyspark.sql.functions import length

from corpus_pipeline import STAGES, run
from roadtoll.storage import create_small_df, stash
from tests.llm.corpus import create_documents_df, edge_case_rows, generate_text

# All texts are synthetic, including the deliberately corrupted ones.
CLEAN_ROWS = [
    (n, f"{generate_text(n, 30)}\n{generate_text(500 + n, 900)}") for n in range(60)
]
LOW_QUALITY_ROWS = [
    (100 + n, generate_text(100 + n, 60).replace(" ", "### ")) for n in range(40)
]
# Rows that each filtering stage is expected to drop.
REJECTED_ROWS_BY_STAGE = {
    "quality_rules": [*LOW_QUALITY_ROWS, (200, None), (201, "too short")],
    "line_dedup": [(210, CLEAN_ROWS[0][1])],
    "simhash_near_dedup": [(220, CLEAN_ROWS[1][1].replace("\n", " ") + " more")],
    "benchmark_decontamination": [
        (230, f"{generate_text(230, 80)} {generate_text(999, 25)}")
    ],
}
PARTIAL_DUPLICATE_ROW = (240, f"{generate_text(2, 30)}\n{generate_text(240, 70)}")
ROWS = [
    *CLEAN_ROWS,
    PARTIAL_DUPLICATE_ROW,
    *(row for rows in REJECTED_ROWS_BY_STAGE.values() for row in rows),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in CLEAN_ROWS + LOW_QUALITY_ROWS
    ]
    tables = {
        "documents": create_documents_df(spark, ROWS).withColumn(
            "n_chars", length("text").cast("bigint")
        ),
        "labels": create_small_df(spark, labels, "doc_id bigint, quality int"),
        "benchmark": create_small_df(
            spark, [(1, generate_text(999, 25))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_drops_expected_documents(spark, corpus):
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    for name, stage in STAGES[:-1]:
        filtered_df = stash(stage(spark, docs_df, corpus), name)
        assert filtered_df.dtypes == docs_df.dtypes
        assert ids(docs_df) - ids(filtered_df) == {
            doc_id for doc_id, _ in REJECTED_ROWS_BY_STAGE[name]
        }
        docs_df = filtered_df
    deduplicated_row = (
        docs_df.where("doc_id = 240").select("text", "n_chars", "kept", "row").first()
    )
    assert deduplicated_row == (
        generate_text(240, 70),
        len(generate_text(240, 70)),
        "mine",
        "mine",
    )


def test_full_pipeline_packs_clean_documents(spark, corpus):
    assert ids(run(spark, corpus)) == {
        doc_id for doc_id, _ in [*CLEAN_ROWS, PARTIAL_DUPLICATE_ROW]
    }


@pytest.mark.parametrize(("name", "stage"), STAGES, ids=[name for name, _ in STAGES])
def test_stage_handles_edge_cases_and_empty_input(spark, corpus, name, stage):
    dropped_ids_by_stage = {
        "quality_rules": {9001, 9002, 9003, 9004, 9005, 9007},
        "simhash_near_dedup": {9002, 9003},
    }
    docs_df = create_documents_df(spark, edge_case_rows())
    assert ids(docs_df) - ids(
        stage(spark, docs_df, corpus)
    ) == dropped_ids_by_stage.get(name, set())
    assert stage(spark, create_documents_df(spark, []), corpus).collect() == []
