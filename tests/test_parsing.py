"""Check parsing and validation of individual lines. The malformed lines here are synthetic."""

import random
import re
from collections import Counter

import pytest

from roadtoll.feeds import CHARACTERISTICS, FEEDS, PERSONS, PLACES, VEHICLES
from roadtoll.operators.parsing import (
    find_invalid_lines,
    parse_valid_lines,
    sorted_out,
    parse_lines_strict,
)
from roadtoll.plans.ingest import ingest_places_quoted
from roadtoll.storage import create_small_df
from tests.compare import assert_same_rows, query_reference, collect_sorted_rows
from tests.inputs import text, write_source

PARSE_CASES = {
    (PERSONS, "inj_raw"): {'"2"': 2, "4": 4, "-1": 0, "-12": 2},
    (PERSONS, "injury"): {
        "1": 1,
        "2": 4,
        "3": 3,
        "4": 2,
        "-1": 0,
        "24": 42,
        "2000000000": None,
    },
    (PERSONS, "severity"): {"2": 4, "4": 2, "-1": -1, "-12": -14, "1-1": None},
    (PERSONS, "pedestrian_action"): {"A": 10, "B": 0, "-A": 0, "9": 9, "a": None},
    (PERSONS, "vehicle_id"): {
        "X-15": "X05",
        '"3 1"': "3 1",
        "": "",
        "-1": "0",
        " é ": " é ",
    },
    (PERSONS, "num_acc"): {'"201900000001"': 201900000001, "-12": -12, "9" * 19: None},
    (CHARACTERISTICS, "hr"): {
        "08:30": 8,
        "0.5": 0,
        "23.75": 23,
        "830": 83,
        "-12": 0,
        "8:30": None,
    },
    (PLACES, "no_of_lane"): {"(3)": 3, "(-1)": 0, "(2": 2, "-(1": 0, "()": None},
    (PLACES, "traffic_regime"): {"3": 3, "(3)": None},
    (VEHICLES, "motor"): {
        "-5": -5,
        "-10": 0,
        "+2": 2,
        "007": 7,
        "2147483647": 2**31 - 1,
    },
    (VEHICLES, "shock"): dict.fromkeys(
        ["", "NA", "2.0", "1e2", " 5", "5 ", "5\n", "+", "-", "٣", "2147483648"]
    ),
}


def create_lines_df(spark, raw_lines):
    return create_small_df(
        spark, list(enumerate(raw_lines)), "delivery_id bigint, raw_line string"
    )


def generate_fuzzed_lines(feed, count=4000):
    rng = random.Random(feed.name)
    tokens = [*'0124-+.,:"() AB\t\né', "-1", "999999999", "214748364", ""]
    for _ in range(count):
        line = text(feed)
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(line) + 1)
            line = (
                line[:offset] + rng.choice(tokens) + line[offset + rng.randint(0, 1) :]
            )
        yield line


def reference_parse_line(feed, line):
    """Parse a line in plain Python and return its values, or None if it is invalid."""
    raw_values = line.replace('"', "").split(",")
    if len(raw_values) < feed.min_fields:
        return None
    values = tuple(
        reference_parse_value(feed, field, raw_values[field.position])
        for field in feed.fields
    )
    return None if None in values else values


def reference_parse_value(feed, field, value):
    if field.name == "hr":
        value = value[:2].replace(".", "")
    if field.name == "pedestrian_action":
        value = value.translate(str.maketrans({"A": "10", "B": "0"}))
    if feed == PLACES and field.position >= 6:
        value = re.sub("[()]", "", value)
    if field.position > 0 and field.name != "severity":
        value = value.replace("-1", "0")
    if field.name in ("injury", "severity"):
        value = value.translate(str.maketrans("24", "42"))
    if field.name == "vehicle_id":
        return value
    limit = 2**63 if field.position == 0 else 2**31
    return (
        int(value)
        if re.fullmatch("[+-]?[0-9]+", value) and -limit <= int(value) < limit
        else None
    )


@pytest.mark.parametrize(
    "feed, column", PARSE_CASES, ids=lambda value: getattr(value, "name", value)
)
def test_parses_field_values(spark, feed, column):
    expected = PARSE_CASES[feed, column]
    lines_df = create_lines_df(
        spark, [text(feed, **{column: raw_value}) for raw_value in expected]
    )
    actual = dict(
        collect_sorted_rows(
            parse_valid_lines(lines_df, feed, ["delivery_id"]), "delivery_id", column
        )
    )
    assert {
        raw_value: actual.get(index) for index, raw_value in enumerate(expected)
    } == expected


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_fuzzed_lines_match_reference_parser(spark, feed):
    raw_lines = list(generate_fuzzed_lines(feed))
    expected = [reference_parse_line(feed, line) for line in raw_lines]
    lines_df = create_lines_df(spark, raw_lines)
    assert Counter(collect_sorted_rows(parse_valid_lines(lines_df, feed))) == Counter(
        filter(None, expected)
    )
    expected_invalid = [
        (line,) for line, values in zip(raw_lines, expected) if values is None
    ]
    assert collect_sorted_rows(
        find_invalid_lines(lines_df, feed), "raw_line"
    ) == sorted(expected_invalid)
    assert 500 < len(expected_invalid) < len(raw_lines) - 500
    with sorted_out(lines_df, feed) as (valid_df, invalid_df):
        assert collect_sorted_rows(valid_df) == collect_sorted_rows(
            parse_valid_lines(lines_df, feed)
        )
        assert collect_sorted_rows(invalid_df) == collect_sorted_rows(
            find_invalid_lines(lines_df, feed)
        )


@pytest.mark.parametrize("column, limit", [("motor", 2**31), ("num_acc_d", 2**63)])
def test_integer_boundary_values_match_reference_parser(spark, column, limit):
    boundary_values = {
        limit + step * 10**power
        for step in (-1, 0, 1)
        for power in range(len(str(limit)))
    }
    raw_values = [
        f"{prefix}{number}"
        for prefix in ("", "+", "-", "000", "-00")
        for number in boundary_values
    ]
    raw_lines = [
        text(VEHICLES, **{column: number})
        for number in [*raw_values, "0" * 50_000 + "x"]
    ]
    expected = filter(
        None, (reference_parse_line(VEHICLES, line) for line in raw_lines)
    )
    assert collect_sorted_rows(
        parse_valid_lines(create_lines_df(spark, raw_lines), VEHICLES)
    ) == sorted(expected)


def test_splits_valid_and_invalid_lines_in_single_scan(spark, tmp_path):
    path = tmp_path / "vehicles.csv"
    path.write_text(f"{text(VEHICLES)}\nx,y\n")
    with sorted_out(spark.read.text(str(path)).toDF("raw_line"), VEHICLES) as (
        valid_df,
        invalid_df,
    ):
        assert valid_df.count() == 1
        path.unlink()
        assert collect_sorted_rows(invalid_df) == [("x,y", "too_short", None)]


def test_invalid_lines_report_first_matching_reason(spark):
    raw_lines = [
        None,
        "",
        " ",
        "x,y",
        "," * 9,
        text(VEHICLES, shock="x", motor="y"),
        text(VEHICLES),
    ]
    invalid_df = find_invalid_lines(
        create_lines_df(spark, raw_lines), VEHICLES, ["delivery_id"]
    )
    assert collect_sorted_rows(invalid_df, "delivery_id", "reason", "bad_position") == [
        (0, "empty", None),
        (1, "empty", None),
        (2, "too_short", None),
        (3, "too_short", None),
        (4, "bad_number", 0),
        (5, "bad_number", 7),
    ]


def test_strict_parsing_fails_on_invalid_unselected_column(spark):
    lines_df = create_lines_df(spark, [text(VEHICLES), text(VEHICLES, motor="NA")])
    with pytest.raises(
        Exception, match=r"vehicle_lines, delivery 1 \(bad_number at position 9\)"
    ):
        parse_lines_strict(lines_df, VEHICLES).select("vehicle_id").collect()


def test_long_fields_are_not_truncated(spark, tmp_path):
    road = 'é, ""x' * 20_000
    line = text(PLACES).replace("R1", f'"{road}"')
    places_df = ingest_places_quoted(spark, write_source(tmp_path, {PLACES: [line]}))
    assert collect_sorted_rows(places_df, "road", "near_school") == [
        (road.replace('"', ""), 2)
    ]


def test_quoted_parsing_of_fuzzed_lines_matches_reference(spark, tmp_path):
    quoted_lines = [
        line.replace("R1,1,", '"R,1",1,2') for line in generate_fuzzed_lines(PLACES)
    ]
    source = write_source(
        tmp_path, {PLACES: [*quoted_lines, *generate_fuzzed_lines(PLACES)]}
    )
    assert_same_rows(
        ingest_places_quoted(spark, source),
        query_reference("ingest_places_quoted", source),
    )
