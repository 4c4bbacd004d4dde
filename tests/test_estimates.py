"""Check that approximate counts stay within their documented error bounds."""

import pytest

from roadtoll.feeds import PERSONS
from roadtoll.plans import estimates
from tests.compare import query_reference_pandas, collect_sorted_rows
from tests.inputs import add_file, text, write_source


@pytest.fixture
def many_keys(tmp_path):
    """Write more distinct keys than a sketch tracks, some on each side of the reporting threshold."""
    keys = [*range(10, 60_000), *[1] * 30_000, *[2] * 185, *[3] * 85]
    source = write_source(tmp_path, {})
    for part in range(3):
        add_file(
            source,
            PERSONS,
            [text(PERSONS, num_acc=k, vehicle_id=k) for k in keys[part::3]],
        )
    return source


@pytest.mark.parametrize("lines", ["medium", "awkward", "empty"])
def test_approx_accident_frequencies_within_error_bounds(spark, request, lines):
    source = request.getfixturevalue(lines)
    groups = (
        query_reference_pandas("detail_codes", source)
        .groupby(["factor", "code"])
        .num_acc
    )
    expected = [
        (
            *group_key,
            len(accidents),
            pytest.approx(accidents.nunique(), rel=0.05, abs=2),
        )
        for group_key, accidents in groups
    ]
    assert (
        collect_sorted_rows(estimates.approx_accident_frequencies(spark, source))
        == expected
    )


@pytest.mark.parametrize("lines", ["medium", "awkward", "many_keys", "empty"])
def test_approx_heavy_keys_within_error_bounds(spark, request, lines):
    source = request.getfixturevalue(lines)
    persons_pdf = query_reference_pandas("ingest_persons", source)
    exact_counts = (
        persons_pdf[["num_acc", "vehicle_id"]].astype(str).melt().value_counts()
    )
    heavy_keys = collect_sorted_rows(estimates.approx_heavy_keys(spark, source))
    approx_counts = {(key_type, value): n for key_type, value, n in heavy_keys}
    error_bound = len(persons_pdf) / 1000
    assert len(approx_counts) == len(heavy_keys)
    assert set(exact_counts[exact_counts >= 2 * error_bound].index) <= set(
        approx_counts
    )
    assert all(
        exact_counts[key] >= error_bound >= abs(n - exact_counts[key])
        for key, n in approx_counts.items()
    )
