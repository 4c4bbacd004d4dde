"""Build and materialize MLlib vectors using column expressions.

Vector fields are written in MLlib's Parquet schema and read back as the ``features`` column.
This keeps the encoding in generated code, which is several times faster than MLlib's transformers.
"""

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from roadtoll.storage import stash


def store_sparse(
    df: DataFrame,
    keep_columns: Sequence[str],
    size: int,
    indices_sql: str,
    values_sql: str,
) -> DataFrame:
    """Materialize ``keep_columns`` and a sparse vector. Indices must be in ascending order."""
    fields_sql = (
        f"0Y AS type, {size} AS size, {indices_sql} AS indices, {values_sql} AS values"
    )
    return _store_vectors(df, keep_columns, fields_sql)


def store_dense(
    df: DataFrame, keep_columns: Sequence[str], feature_columns: Sequence[str]
) -> DataFrame:
    """Materialize ``keep_columns`` and a dense vector assembled from ``feature_columns``."""
    values_sql = (
        f"array({', '.join(f'double({column})' for column in feature_columns)})"
    )
    fields_sql = f"1Y AS type, int(NULL) AS size, NULL::array<int> AS indices, {values_sql} AS values"
    return _store_vectors(df, keep_columns, fields_sql)


def _store_vectors(
    df: DataFrame, keep_columns: Sequence[str], fields_sql: str
) -> DataFrame:
    struct_df = df.selectExpr(*keep_columns, f"struct({fields_sql}) AS features")
    read_schema = StructType(struct_df.schema.fields[:-1]).add("features", VectorUDT())
    return stash(struct_df, "vectors", read_as=read_schema)
