"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns. Nulls,
duplicate rows, empty tables and extra columns are handled as documented in
``roadtoll.llm.documents`` and in each operator.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_TABLE
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, struct, when

from roadtoll.llm.decontamination import find_benchmark_items
from roadtoll.llm.documents import unpack_row
from roadtoll.llm.lines import delete_common_blocks
from roadtoll.llm.packing import pack_sequences
from roadtoll.llm.quality import score_quality, train_quality_model
from roadtoll.llm.queries import END_OF_DOCUMENT, PACKING_VOCABULARY, read_table
from roadtoll.llm.simhash import drop_near_duplicates
from roadtoll.llm.tokens import vocabulary_path
from roadtoll.storage import release, materialize_and_clean_shuffle


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rules or classifier, such as those with null text."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return unpack_row(
        score_quality(_nest_columns(docs), model).where("kept"), text=col("text")
    )


def delete_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines seen in an earlier document, and drop documents that become blank.

    ``n_chars`` is recomputed for modified documents. Unmodified documents are kept, even if empty.
    """
    is_modified = size("deleted_lines") > 0
    deduped_df = delete_common_blocks(_nest_columns(docs)).where(
        ~is_modified | col("text").rlike(r"\S")
    )
    columns = {"text": col("text")}
    if n_chars_type := dict(docs.dtypes).get("n_chars"):
        updated_n_chars = when(is_modified, length("text").cast(n_chars_type))
        columns["n_chars"] = updated_n_chars.otherwise(col("row.n_chars"))
    return unpack_row(deduped_df, **columns)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of SimHash near-duplicates, choosing the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged_df = find_benchmark_items(
        _nest_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_row(flagged_df.where("NOT contaminated"), text=col("text"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the chunks with their token ids."""
    chunks_df = pack_sequences(
        docs, vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", delete_copied_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        result_df = materialize_and_clean_shuffle(stage(spark, docs, sf_dir), name)
        release(docs)
        docs = result_df
    return docs


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting the other columns in ``row`` so operators can't overwrite them."""
    null_text = lit(None).cast("string")
    return docs.select(
        "doc_id", "text", struct("*").withField("text", null_text).alias("row")
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new Parquet table for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
