"""Incrementally loaded Parquet tables.

Each load is an immutable directory, ``load=<number>-<name>``, that is written atomically. Writes
are idempotent by load name, so replaying a load or micro-batch after an interruption has no effect.
Reading with ``before`` returns the table state preceding that load, whether or not it has been
written yet, which lets a job that updates multiple tables replay deterministically. Each table
supports only one writer at a time.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadtoll.operators.sizing import bloom_prefilter
from roadtoll.operators.skew import salted_join
from roadtoll.storage import list_folder, write_once

_PARTITION_PREFIX = "load="
_LOAD_NUMBER_EXPR = "int(substring_index(load, '-', 1))"
_COMPACTION_PREFIX = "compacted-after-"


class AppendTable:
    """An append-only table containing the rows of all loads, readable by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def loads(self) -> list[str]:
        """Return the names of the committed loads, oldest first."""
        return [_parse_load_name(folder) for folder in self._folders()]

    def write(self, load_name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as ``load_name`` unless that load exists, and return the committed load."""
        folder = (
            f"{_PARTITION_PREFIX}{len(self._folders(before=load_name)):08d}-{load_name}"
        )
        write_once(self.spark, f"{self.path}/{folder}", partial(self._write_files, df))
        return self._scan([folder]).drop("load")

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table state, or the state before the named load."""
        return self._combine(self._folders(before)).drop("load")

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.parquet(path)

    def _combine(self, folders: list[str]) -> DataFrame:
        return self._scan(folders)

    def _folders(self, before: str | None = None) -> list[str]:
        folders = [
            f
            for f in list_folder(self.spark, self.path)
            if f.startswith(_PARTITION_PREFIX)
        ]
        load_names = [_parse_load_name(folder) for folder in folders]
        return folders[: load_names.index(before)] if before in load_names else folders

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if not folders:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(
            *(f"{self.path}/{f}" for f in folders)
        )


class SnapshotTable(AppendTable):
    """A small table where each load is a full snapshot."""

    def _combine(self, folders: list[str]) -> DataFrame:
        return self._scan(folders[-1:])


class CompactedTable(AppendTable):
    """A frequently read table that is compacted to limit the number of directories scanned.

    After ``compact_after`` loads, the full table is rewritten as an additional load, and subsequent
    reads start there. Earlier loads are needed only for historical reads: their files may be
    archived, but their directories must remain as the record of applied loads.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, compact_after: int = 16
    ):
        super().__init__(spark, path, schema)
        self.compact_after = compact_after

    def write(self, load_name: str, df: DataFrame) -> DataFrame:
        """Write a load idempotently, compact the table if needed, and return the committed load."""
        committed_df = super().write(load_name, df)
        active_folders = _folders_since_last_compaction(self._folders())
        if len(active_folders) > self.compact_after:
            super().write(
                f"{_COMPACTION_PREFIX}{_parse_load_name(active_folders[-1])}",
                self.read(),
            )
        return committed_df

    def last_load(self) -> str | None:
        """Return the name of the latest non-compaction load, or None if there are no loads."""
        return next(
            (name.removeprefix(_COMPACTION_PREFIX) for name in reversed(self.loads())),
            None,
        )

    def _combine(self, folders: list[str]) -> DataFrame:
        return self._scan(_folders_since_last_compaction(folders))


class HistoryTable(CompactedTable):
    """A table partitioned by ``period`` to enable partition pruning."""

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.hint("rebalance", "period").write.parquet(path, partitionBy="period")


class KeyedTable(CompactedTable):
    """A large table with upsert semantics: each load replaces all rows for the keys it contains.

    Set ``unique`` if each key is guaranteed to have one row, so reads can skip hot key detection.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        compact_after: int = 16,
        unique: bool = False,
    ):
        super().__init__(spark, path, schema, compact_after)
        self.key = key
        self.unique = unique

    def read_for(self, keys_df: DataFrame, before: str | None = None) -> DataFrame:
        """Read the rows for the keys in ``keys_df`` without shuffling the rest of the table.

        Uses a Bloom filter, so the result may also include rows for other keys.
        """
        return self._combine(self._folders(before), keys_df).drop("load")

    def _combine(
        self, folders: list[str], keys_df: DataFrame | None = None
    ) -> DataFrame:
        def scan_loads(load_folders: list[str]) -> DataFrame:
            df = self._scan(load_folders)
            return df if keys_df is None else bloom_prefilter(df, keys_df, self.key)

        folders = _folders_since_last_compaction(folders)
        if len(folders) <= 1:
            return scan_loads(folders)
        last_load = expr(f"max({_LOAD_NUMBER_EXPR}) AS last_load")
        updated_keys_df = scan_loads(folders[1:]).groupBy(self.key).agg(last_load)
        older_df = scan_loads(folders[:-1])
        latest_df = scan_loads(folders[-1:])
        return (
            salted_join(
                older_df,
                updated_keys_df,
                [self.key],
                "left",
                {} if self.unique else None,
            )
            .where(f"last_load IS NULL OR last_load = {_LOAD_NUMBER_EXPR}")
            .selectExpr(*latest_df.columns)
            .union(latest_df)
        )


def _parse_load_name(folder: str) -> str:
    return folder.partition("-")[2]


def _is_compaction(folder: str) -> bool:
    return _parse_load_name(folder).startswith(_COMPACTION_PREFIX)


def _folders_since_last_compaction(folders: list[str]) -> list[str]:
    return folders[
        max((i for i, f in enumerate(folders) if _is_compaction(f)), default=0) :
    ]
