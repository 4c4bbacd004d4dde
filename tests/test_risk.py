"""Check risk model ranking on held-out years and black spot detection at any road position."""

import random

import pytest

from roadtoll.feeds import CHARACTERISTICS, PERSONS, PLACES
from roadtoll.plans.risk import road_black_spots, serious_accident_risk
from tests.compare import (
    assert_same_rows,
    query_reference,
    query_reference_pandas,
    collect_sorted_rows,
)
from tests.inputs import text, write_source


def test_all_held_out_accidents_are_scored_and_meet_auc_threshold(spark, medium):
    scored_pdf = (
        serious_accident_risk(spark, medium)
        .toPandas()
        .set_index("num_acc")
        .sort_index()
    )
    details_pdf = query_reference_pandas("person_details_current", medium).dropna(
        subset=["year", "road_category"]
    )
    held_out_pdf = details_pdf[
        (details_pdf.year >= 2021) & details_pdf.max_severity.between(1, 4)
    ]
    assert scored_pdf.serious.equals(
        held_out_pdf.groupby("num_acc").max_severity.max() >= 3
    )
    assert scored_pdf.p_serious.mean() == pytest.approx(
        scored_pdf.serious.mean(), abs=0.05
    )
    n_positive = scored_pdf.serious.sum()
    n_negative = (~scored_pdf.serious).sum()
    mann_whitney_u = (
        scored_pdf.p_serious.rank()[scored_pdf.serious].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert mann_whitney_u / (n_positive * n_negative) >= 0.61


def write_accident_source(folder, cases):
    """Write a source with one accident per (year, light, raw injury code) tuple."""
    lines = {feed: [] for feed in (CHARACTERISTICS, PLACES, PERSONS)}
    for n, (year, light, raw_injury) in enumerate(cases):
        lines[CHARACTERISTICS].append(
            text(CHARACTERISTICS, num_acc=n, year=year, light=light)
        )
        lines[PLACES].append(text(PLACES, num_acc=n))
        lines[PERSONS].append(text(PERSONS, num_acc=n, inj_raw=raw_injury))
    return write_source(folder, lines)


def test_unseen_codes_are_scored_and_held_out_labels_do_not_leak(spark, tmp_path):
    train_cases = [(2020, 1, 1), (-1, 2, 3)]
    held_out_cases = [(2021, 1, 3), (2021, -5, 3), (2022, 77, 3), (2021, 2, 1)]
    scores = collect_sorted_rows(
        serious_accident_risk(
            spark, write_accident_source(tmp_path, train_cases + held_out_cases)
        )
    )
    p_low, p_negative_code, p_unseen_code, p_high = (
        p_serious for *_, p_serious in scores
    )
    assert (
        p_low < p_negative_code == p_unseen_code < p_high
        and p_unseen_code == pytest.approx(0.5)
    )


def test_single_class_training_set_returns_no_scores(spark, tmp_path):
    assert serious_accident_risk(
        spark, write_accident_source(tmp_path, [(2020, 1, 1), (2021, 1, 3)])
    ).isEmpty()


def write_road_source(folder, cases):
    """Write a source with one accident per (position in metres, raw injury code) tuple."""
    places = [
        text(
            PLACES,
            num_acc=n,
            no_of_upstream=position_m // 1000,
            distance_from_upstream=position_m % 1000,
        )
        for n, (position_m, _) in enumerate(cases)
    ]
    persons = [
        text(PERSONS, num_acc=n, inj_raw=raw_injury)
        for n, (_, raw_injury) in enumerate(cases)
    ]
    return write_source(folder, {PLACES: places * 2, PERSONS: persons})


def test_suppressed_stretch_still_suppresses_lower_ranked_overlaps(spark, tmp_path):
    serious_positions = [
        48_500,
        48_600,
        49_400,
        49_900,
        50_100,
        50_300,
        *[50_800] * 3,
        *[70_000] * 3,
    ]
    source = write_road_source(
        tmp_path,
        [
            *((position_m, 3) for position_m in serious_positions),
            (70_999, 1),
            (71_000, 1),
        ],
    )
    assert collect_sorted_rows(road_black_spots(spark, source)) == [
        ("R1", 49_900, 6, 6),
        ("R1", 70_000, 4, 3),
    ]


def test_black_spots_near_section_boundaries_match_reference(spark, tmp_path):
    rng = random.Random(1)
    cases = [
        (
            50_000 * rng.randint(1, 40) + rng.randint(-10, 10) * 333,
            rng.choice([1, 2, 3]),
        )
        for _ in range(1200)
    ]
    source = write_road_source(tmp_path, cases)
    assert_same_rows(
        road_black_spots(spark, source), query_reference("road_black_spots", source)
    )
