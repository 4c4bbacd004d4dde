"""Fault injection helper that simulates a crash partway through a job."""

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

_MESSAGE = "stopped by the test"


@contextmanager
def stop_at_write(folder: str, number: int = 1) -> Iterator[None]:
    """Inject and expect a failure after the nth Parquet write under ``folder`` completes."""
    original_write = DataFrameWriter.parquet
    write_counter = itertools.count(1)

    def write_then_fail(writer: DataFrameWriter, path: str, **options) -> None:
        original_write(writer, path, **options)
        if path.startswith(str(folder)) and next(write_counter) == number:
            raise RuntimeError(_MESSAGE)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match=_MESSAGE
    ):
        monkeypatch.setattr(DataFrameWriter, "parquet", write_then_fail)
        yield
