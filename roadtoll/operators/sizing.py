"""Helpers that limit the cost of joins and hot key detection on large tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

# Maximum Bloom filter size in 64-bit words, enough for about twenty million keys.
FILTER_WORDS = 1 << 21
# Sampling this many bytes (about a thousand files) is enough to detect a table's hot keys.
PROBE_BYTES = 256 << 30


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge hint to one side of a join whose sides both grow with the input.

    Spark estimates table size from file size, and these files compress so well that it would
    broadcast hundreds of megabytes. Shuffling both sides is no slower, even for small inputs.
    """
    return df.hint("merge")


def bloom_prefilter(
    stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return all stored rows whose ``key`` occurs in ``incoming_df``, plus a few false positives.

    The incoming keys are hashed into a Bloom filter of bounded size, which is broadcast. The stored
    table is only scanned, so the downstream join shuffles about as much data as the incoming batch.
    """
    key_hash = f"xxhash64({key})"
    word_index = f"pmod({key_hash}, {FILTER_WORDS})"
    bit_mask = (
        f"(shiftleft(1L, int({key_hash} >> 32)) | shiftleft(1L, int({key_hash} >> 40)))"
    )
    keys_df = incoming_df.select(col(key).cast(stored_df.schema[key].dataType))
    bloom_df = keys_df.groupBy(expr(f"{word_index} AS filter_word")).agg(
        expr(f"bit_or({bit_mask}) AS filter_bits")
    )
    might_contain = expr(
        f"{word_index} = filter_word AND filter_bits & {bit_mask} = {bit_mask}"
    )
    return stored_df.join(broadcast(bloom_df), might_contain, "semi")


def sample_files(df: DataFrame, about_bytes: int = PROBE_BYTES) -> DataFrame:
    """Sample roughly ``about_bytes`` of a table's files, or return all rows of a smaller table.

    Row-level sampling still reads every file, whereas this never opens the unselected files.
    """
    fraction = about_bytes / max(_estimate_size_bytes(df), 1)
    if fraction >= 1:
        return df
    sampled_df = df.where(
        f"abs(xxhash64(_metadata.file_path) / pow(2, 63)) < {fraction}"
    )
    return df if sampled_df.isEmpty() else sampled_df


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as in ``explain("cost")`` (file size for a scan)."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
