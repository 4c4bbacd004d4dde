"""Small synthetic corpora, including edge cases that every operator must handle."""

import random
import re
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadtoll.storage import create_small_df

# Names that the operators use for intermediate and output columns.
CLASHING_NAMES = (
    "row doc digest salt key range size shard slot pool start length found cut spans words blocks "
    "lines line deleted leaks fingerprint leader kept n_words n_tokens host address a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds have no passage in common."""
    rng = random.Random(seed)
    syllables = (
        "ka",
        "lo",
        "mi",
        "ne",
        "ru",
        "sté",
        "tion",
        "bra",
        "vu",
        "do",
        "pel",
        "Or",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: nulls, blank and very long texts, unusual characters, duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "One"),
        (9005, "Two\u00a0WORDS \u212a\u0130\U0001f600\x00\x1c\u2028é"),
        (9006, "\n".join(generate_text(9100 + line, 100) for line in range(300))),
        (9007, "x" * 40_000),
        (9008, generate_text(9008, 60)),
        (9008, generate_text(9008, 60)),
        (9009, generate_text(9009, 50)),
        (9009, generate_text(9010, 50)),
        (None, generate_text(9011, 50)),
        (None, None),
        (-9012, generate_text(9012, 50)),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns to expose column name collisions."""
    df = create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions, "text"
    )
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_NAMES))


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a null-safe sort order."""
    return sorted(map(tuple, rows), key=repr)


@contextmanager
def shuffle_partitions(spark: SparkSession, count: int):
    """Temporarily override the number of shuffle partitions within a ``with`` block."""
    original_count = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", count)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_count)
