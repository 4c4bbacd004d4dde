"""Reports that run each operator with production settings on a full table in a corpus directory.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as
``NAME.parquet``. Reports use counts and checksums instead of texts and token ids, so runs are cheap
to store and compare. Call the operators directly to get the texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from roadtoll.llm.decontamination import find_benchmark_items
from roadtoll.llm.documents import text_or_empty
from roadtoll.llm.licenses import scan_licenses
from roadtoll.llm.lines import delete_common_blocks
from roadtoll.llm.packing import pack_sequences
from roadtoll.llm.passages import remove_repeated_passages
from roadtoll.llm.quality import score_quality, train_quality_model
from roadtoll.llm.sharding import assign_shards
from roadtoll.llm.simhash import near_duplicate_groups
from roadtoll.llm.tokens import count_tokens, vocabulary_path
from roadtoll.llm.urls import filter_urls
from roadtoll.storage import create_small_df

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SHARDS = 8
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(
    spark: SparkSession, corpus_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{str(corpus_dir).rstrip('/')}/{name}.parquet")


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document piece after packing into 2048-token sequences."""
    vocabulary = vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces_df = pack_sequences(
        read_table(spark, corpus_dir), vocabulary, END_OF_DOCUMENT
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def repeated_passage_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's word counts and checksum after removing repeated 35-word passages."""
    normalized_text = trim(
        regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(
        read_table(spark, corpus_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, corpus_dir))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def shard_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's shard and slot across eight shards balanced by byte size."""
    return assign_shards(
        read_table(spark, corpus_dir).select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        # Size-balanced sharding makes no guarantee about row placement when a shard is added.
        lit(None).cast("int").alias("grown_shard"),
    )


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's explicit license mentions (base), fuzzy matches and best score."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, corpus_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("bigint").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def token_report(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 1024-token context."""
    vocabulary = vocabulary_path(COUNTING_VOCABULARY, tokenizer_dir)
    return count_tokens(read_table(spark, corpus_dir), vocabulary).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Train a classifier on the labels and report each document's quality metrics and grade."""
    docs = read_table(spark, corpus_dir)
    model = train_quality_model(docs, read_table(spark, corpus_dir, "labels"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(docs, model).select(
        "doc_id", *metric_cols, "base_failed", "kept", "p_good", "grade"
    )


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched benchmark items and minimum distance."""
    benchmark_df = read_table(spark, corpus_dir, "benchmark")
    return find_benchmark_items(read_table(spark, corpus_dir), benchmark_df).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("bigint").alias("n_items"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        array_min("leaks.distance").alias("min_distance"),
    )


def url_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report whether each page is allowed or blocked, by a direct rule match or via an alias."""
    rules_df = create_small_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(read_table(spark, corpus_dir, "pages"), rules_df).drop("url")


def common_block_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's lines deleted as duplicates of earlier documents and its final text."""
    return delete_common_blocks(
        read_table(spark, corpus_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        size("deleted_lines").cast("bigint").alias("n_deleted"),
        "deleted_lines",
        "text",
    )
