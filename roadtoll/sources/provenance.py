"""Track the provenance of an output directory so a restart cannot mix stale and new results.

A restarted job reuses existing outputs, which is only valid for the same input and settings. These
are recorded under ``_made_from`` before any output is written and must match on later runs.
"""

import json
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, xxhash64

from roadtoll.concurrency import map_concurrently
from roadtoll.feeds import FEEDS, Feed
from roadtoll.sources.lines import Source
from roadtoll.sources.tables import feed_path
from roadtoll.storage import new_folder, publish_text


class OutputFolderConflictError(ValueError):
    """Raised when the output directory contains results from different input or settings."""


def resolve_output_dir(
    spark: SparkSession,
    job_name: str,
    source: Source,
    output_dir: str | None,
    feeds: Sequence[Feed] = FEEDS,
) -> str:
    """Return ``output_dir`` after recording or verifying its provenance, or a new path if unset."""
    if not output_dir:
        return new_folder(spark, job_name)

    def record_or_verify_fingerprint(feed: Feed) -> None:
        files_df = spark.read.format("binaryFile").load(feed_path(spark, source, feed))
        fingerprint_df = files_df.agg(
            count("*").alias("files"),
            F.sum("length").alias("bytes"),
            bit_xor(xxhash64("path", "length", "modificationTime")).alias(
                "listing_hash"
            ),
        )
        record_or_verify_provenance(
            spark, output_dir, feed.line_table, **fingerprint_df.first().asDict()
        )

    # Typed tables in the output directory already had their provenance recorded at ingestion.
    if source != output_dir:
        map_concurrently(spark, record_or_verify_fingerprint, feeds)
    return output_dir


def record_or_verify_provenance(
    spark: SparkSession, output_dir: str, name: str, **metadata: object
) -> None:
    """Record metadata for an input or output, or verify that it matches the existing record."""
    current_json = json.dumps(metadata, sort_keys=True, default=str)
    recorded_json = publish_text(
        spark, f"{output_dir}/_made_from/{name}.json", current_json
    )
    if recorded_json != current_json:
        raise OutputFolderConflictError(
            f"{output_dir} was begun with {name} = {recorded_json}, not {current_json}. Use a new output folder."
        )
