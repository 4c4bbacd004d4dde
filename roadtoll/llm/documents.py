"""The input contract for document tables, and helpers for adding operator results to them.

A document table has an integer ``doc_id`` column and a ``text`` column. For all operators:

* Null text is treated as empty, and text is never truncated.
* A row with a null ``doc_id`` is a valid document; null ids sort last.
* Rows with the same id but different text are distinct documents. Rows with the same id and text
  are all kept and get the same results.
* Other columns never affect the results, regardless of their names. When an operator adds columns
  to its input, they overwrite input columns of the same name.
* Empty input produces an empty result with the usual schema.

The input may be scanned more than once, so it must be deterministic, like a stored table.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from roadtoll.operators.sizing import never_broadcast

# Composite key that identifies documents in intermediate tables and defines their order.
DOC_KEY = ["doc", "digest"]
DOC_KEY_SCHEMA = "doc bigint, digest bigint"

_MAX_ID = (1 << 63) - 1


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return when(length(text) == octet_length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column, separator_pattern: str) -> Column:
    """Split ``text`` into non-empty words. Splitting is much cheaper than regex extraction."""
    return array_remove(split(text, separator_pattern), "")


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Compute ``DOC_KEY`` and nest all input columns in the ``row`` struct to avoid name clashes."""
    doc_id = col("doc_id").cast("bigint")
    return docs.select(
        coalesce(doc_id, lit(_MAX_ID)).alias("doc"),
        xxhash64(doc_id, text_or_empty()).alias("digest"),
        struct("*").alias("row"),
    )


def select_key_and_bytes(docs: DataFrame) -> DataFrame:
    """Select each document's ``DOC_KEY`` and its ``text`` as UTF-8 bytes."""
    return with_doc_key(docs).select(
        *DOC_KEY, text_or_empty("row.text").cast("binary").alias("text")
    )


def join_stored(
    df: DataFrame, materialized_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a materialized table that has at most one row per ``DOC_KEY``.

    Duplicate rows share a key and can skew the join. Adaptive execution splits skewed partitions,
    but only when both sides are plain shuffles, so an aggregate must be materialized first.
    """
    return df.join(never_broadcast(materialized_df), DOC_KEY, how)


def unpack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct into columns, then overwrite or append ``extra_cols``."""
    fields = df.select("row.*").columns
    columns = {name.lower(): col("row")[name].alias(name) for name in fields}
    columns |= {name: column.alias(name) for name, column in extra_cols.items()}
    return df.select(*columns.values())


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` to ``docs`` as a top-level column."""
    nested_df = docs.select(struct("*").alias("row"), struct_col.alias("found"))
    return unpack_row(
        nested_df,
        **{name: col("found")[name] for name in nested_df.select("found.*").columns}
    )
