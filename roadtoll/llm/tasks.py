"""Helpers for running Python code on executors over Arrow batches with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from importlib import resources
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtoll.storage import scratch_folder, write_bytes

# Approximate number of bytes of an Arrow batch converted to Python objects at a time.
SLICE_BYTES = 2 << 20
OUTPUT_ROWS = 1024

_contexts_with_package = WeakSet()
_shipping_lock = Lock()


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Stream each partition through ``func``, which yields rows matching ``schema_ddl``."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in _iter_rows(batch.columns))
        for output_rows in batch_by_weight(results, OUTPUT_ROWS):
            yield _to_record_batch(output_rows, arrow_schema)

    return df.mapInArrow(process_partition, schema_ddl)


def make_struct_udf(
    spark: SparkSession, func: Callable[..., tuple], schema_ddl: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` per row and returns a struct of ``schema_ddl``."""
    _ship_package(spark)
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return _to_record_batch(
            [func(*row) for row in _iter_rows(columns)], arrow_schema
        ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer won't re-evaluate it to filter on its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()


def batch_by_weight(
    items: Iterable, limit: int, weight_func: Callable = lambda item: 1
) -> Iterator[list]:
    """Yield consecutive batches, flushing each once its weight reaches or exceeds ``limit``."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_func(item)
        if batch_weight >= limit:
            yield batch
            batch, batch_weight = [], 0
    if batch:
        yield batch


def _iter_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    n_rows = len(columns[0])
    n_bytes = sum(column.nbytes for column in columns)
    slice_rows = n_rows * SLICE_BYTES // max(n_bytes, 1) + 1
    for start in range(0, n_rows, slice_rows):
        yield from zip(
            *(column.slice(start, slice_rows).to_pylist() for column in columns)
        )


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)
    ]
    return pa.record_batch(columns, schema)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed."""
    with _shipping_lock:
        if spark.sparkContext not in _contexts_with_package:
            path = f"{scratch_folder(spark, 'code')}/roadtoll-tasks.zip"
            write_bytes(spark, path, _zip_package())
            spark.sparkContext.addPyFile(path)
            _contexts_with_package.add(spark.sparkContext)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        pending = [("roadtoll", resources.files("roadtoll"))]
        for name, entry in pending:
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
