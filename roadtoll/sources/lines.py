"""Read a feed's raw lines from a Parquet line table or headerless text files.

A *source* is either a directory or a mapping from feed name to path. In a directory, the persons
feed is ``person_lines.parquet`` or ``person_lines.csv``, and so on. A path may be a file, directory
or glob pattern; it is read as a line table if it ends in ``.parquet`` and as text otherwise.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from roadtoll.feeds import Feed
from roadtoll.storage import exists

Source = str | Mapping[str, str]

LINE_SCHEMA = (
    "delivery_id bigint, office string, received_at timestamp_ntz, raw_line string"
)
CODE_LABEL_SCHEMA = "field_name string, code_value int, code_text string"

# Text files have no delivery metadata. Files in the same directory are treated as one delivery.
_TEXT_METADATA_EXPRS = (
    "xxhash64(substring(_metadata.file_path, 1,"
    " length(_metadata.file_path) - length(_metadata.file_name))) AS delivery_id",
    "CAST(NULL AS string) AS office",
    "CAST(_metadata.file_modification_time AS timestamp_ntz) AS received_at",
    "value AS raw_line",
)


def find_lines_path(spark: SparkSession, source: Source, feed: Feed) -> str | None:
    """Return the path to the feed's raw lines, or None if the source has none."""
    if isinstance(source, Mapping):
        return source.get(feed.name)
    candidates = (
        f"{source}/{feed.line_table}.{suffix}" for suffix in ("parquet", "csv")
    )
    return next((path for path in candidates if exists(spark, path)), None)


def read_lines(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Read all raw lines of a feed into a DataFrame matching ``LINE_SCHEMA``."""
    path = require_lines_path(spark, source, feed)
    if _is_line_table(path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return spark.read.text(path).selectExpr(*_TEXT_METADATA_EXPRS)


def stream_lines(
    spark: SparkSession, source: Source, feed: Feed, batch_bytes: int
) -> DataFrame:
    """Read a feed as a file stream with approximately ``batch_bytes`` per micro-batch."""
    path = require_lines_path(spark, source, feed)
    # The default maxFileAge would skip new files dated more than a week before the latest file.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    parent_dir, separator, basename = path.rpartition("/")
    glob_pattern = f"{parent_dir}{separator}{{{basename}}}"
    if _is_line_table(path):
        return reader.schema(LINE_SCHEMA).parquet(glob_pattern)
    return reader.text(glob_pattern).selectExpr(*_TEXT_METADATA_EXPRS)


def read_code_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Read the published code lookup table, which has one row per field and code."""
    path = (
        source["code_labels"]
        if isinstance(source, Mapping)
        else f"{source}/code_labels.parquet"
    )
    return spark.read.schema(CODE_LABEL_SCHEMA).parquet(path)


def require_lines_path(spark: SparkSession, source: Source, feed: Feed) -> str:
    """Return the path to the feed's raw lines, raising ``FileNotFoundError`` if there is none."""
    path = find_lines_path(spark, source, feed)
    if path is None:
        raise FileNotFoundError(f"No raw lines of the {feed.name} feed in {source}.")
    return str(path).rstrip("/")


def _is_line_table(path: str) -> bool:
    return path.endswith(".parquet")
