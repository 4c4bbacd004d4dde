"""Shared fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import SparkSession

from roadtoll.feeds import CHARACTERISTICS, FEEDS, PERSONS, PLACES
from tests.awkward import generate_edge_case_lines
from tests.inputs import text, write_source
from tests.scale import treated_as_large


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_source(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small():
    """Sample data with about 800 accidents."""
    return sample_source("sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Sample data with about 8,000 accidents, enough to train a model."""
    return sample_source("sf0.01")


@pytest.fixture(scope="session")
def large():
    """Sample data with about 80,000 accidents, including a hot key that triggers salting."""
    return sample_source("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """A few hundred lines covering every kind of data quality issue."""
    return write_source(tmp_path_factory.mktemp("awkward"), generate_edge_case_lines())


@pytest.fixture(scope="session")
def stray_code(tmp_path_factory):
    """200 persons whose gender determines their injury; two have very large outlier codes."""
    # The corrupt codes are synthetic.
    outlier_codes = {0: 999_999_999, 1: 99_999_999}
    person_lines = [
        text(
            PERSONS,
            gender=1 + n % 2,
            inj_raw=1 + n % 2 * 2,
            alone_pedestrian=outlier_codes.get(n, 0),
        )
        for n in range(200)
    ]
    return write_source(tmp_path_factory.mktemp("stray_code"), {PERSONS: person_lines})


@pytest.fixture(scope="session")
def many_rows(tmp_path_factory):
    """400,000 model rows using three of about 3,950 feature slots, two of which predict injury."""
    # The invalid birth year is synthetic.
    person_lines = [text(PERSONS), text(PERSONS, gender=2, year_born=3900, inj_raw=3)]
    matching_lines = {feed: [text(feed)] * 20 for feed in (CHARACTERISTICS, PLACES)}
    return write_source(
        tmp_path_factory.mktemp("many_rows"),
        {PERSONS: person_lines * 500, **matching_lines},
    )


@pytest.fixture
def fitted_slots(monkeypatch):
    """Record the feature vector size passed to MLlib for each forest fitted during the test."""
    original_fit = RandomForestClassifier.fit
    feature_counts = []

    def recording_fit(estimator, train_df):
        model = original_fit(estimator, train_df)
        feature_counts.append(model.numFeatures)
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", recording_fit)
    return feature_counts


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A source with four empty line tables."""
    return write_source(tmp_path_factory.mktemp("empty"), dict.fromkeys(FEEDS, ()))


@pytest.fixture
def as_if_large(spark):
    with treated_as_large(spark):
        yield
