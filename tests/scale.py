"""Test helper that forces small inputs through the code paths used for large datasets."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from roadtoll.operators import skew
from roadtoll.settings import unless_set


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Temporarily disable auto-broadcast joins and salt keys with only a few rows as hot keys."""
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with pytest.MonkeyPatch.context() as monkeypatch, unless_set(
        spark, no_broadcast_conf
    ):
        monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
        monkeypatch.setattr(skew, "MIN_SAMPLED_ROWS", 8)
        yield
