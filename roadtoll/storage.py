"""Directory utilities and atomic writes for the cluster's shared file system.

Outputs are written to a hidden staging path and renamed on success, so any existing output is
complete. This requires atomic renames, as Spark's streaming checkpoints do. Nothing is ever
overwritten, and only directories created by this application are deleted.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtoll.settings import unless_set

log = logging.getLogger(__name__)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maps each DataFrame returned by ``materialize`` to its backing directory.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="roadtoll-")).as_uri()
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, for a job that is given no output folder."""
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/roadtoll/{name}-{uuid.uuid4().hex}"
    )


def write_once(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Call ``write_fn`` with a staging path and rename it to ``path``, unless ``path`` exists."""
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        log.info("Keeping %s, which an earlier run completed", path)
        return
    staging_path = f"{target.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    _, staging = _get_fs_and_path(spark, staging_path)
    try:
        write_fn(staging_path)
        if not fs.exists(target) and not fs.rename(staging, target):
            raise OSError(f"Could not rename {staging_path} to {path}.")
    finally:
        fs.delete(staging, True)


def publish(rows: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to ``path`` unless it exists, and return the stored table."""
    spark = rows.sparkSession
    write_once(
        spark,
        path,
        lambda staging_path: rows.write.parquet(staging_path, partitionBy=partition_by),
    )
    return spark.read.schema(rows.schema).parquet(path)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, new_folder(spark, name))
    hadoop_path = fs.makeQualified(hadoop_path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> str:
    """Write a small text file to ``path`` unless it exists, and return the file's contents."""
    write_once(
        spark,
        path,
        lambda staging_path: write_bytes(spark, staging_path, text.encode()),
    )
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def stash(rows: DataFrame, name: str, read_as: StructType | None = None) -> DataFrame:
    """Write ``rows`` to a shared temporary table, kept until ``release`` or application exit.

    Unlike caching, this truncates the lineage, survives executor loss, allows column pruning
    downstream and fixes the row order, so seeded random sampling is deterministic on task retries.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, name)
    rows.write.parquet(path, mode="append")
    materialized_df = spark.read.schema(read_as or rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def materialize_and_clean_shuffle(rows: DataFrame, name: str) -> DataFrame:
    """Call ``materialize`` and immediately delete the shuffle files it produced.

    Spark otherwise keeps them until the next garbage collection, so disk usage would accumulate
    across large steps.
    """
    with unless_set(rows.sparkSession, {_SHUFFLE_CLEANUP_KEY: "true"}):
        return stash(rows, name)


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``; ignore other DataFrames.

    Released DataFrames must not be read again.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            fs, hadoop_path = _get_fs_and_path(df.sparkSession, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. of model scores) that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
