"""Tests for the data quality audits, using hand-picked synthetic records."""

from datetime import datetime

from roadtoll.feeds import CHARACTERISTICS, PERSONS, VEHICLES
from roadtoll.plans.audits import implausible_value_audit, merged_vehicle_ids
from tests.compare import collect_sorted_rows
from tests.inputs import Line, text, write_source


def test_flags_dates_whose_known_parts_are_invalid_or_after_receipt(spark, tmp_path):
    invalid_dates = "2020/13/-1 2020/-1/45 9999/6/-1 2020/12/31 2020/6/21 2020/7/-1 -1/2/30 2019/2/29"
    valid_dates = "2020/6/20 2020/6/-1 2020/-1/31 -1/2/29 -1/12/31 -1/-1/-1 2019/12/31"

    def create_line_with_unique_office(date):
        fields = dict(zip(("year", "month", "day"), date.split("/")))
        return Line(text(CHARACTERISTICS, **fields), datetime(2020, 6, 20), office=date)

    lines = map(
        create_line_with_unique_office, f"{invalid_dates} {valid_dates}".split()
    )
    audit_df = implausible_value_audit(
        spark, write_source(tmp_path, {CHARACTERISTICS: lines})
    )
    assert collect_sorted_rows(audit_df) == [
        (d, "impossible_date", 1, 100.0) for d in sorted(invalid_dates.split())
    ]


def test_vehicle_id_variant_only_in_persons_feed_counts_as_merged(spark, tmp_path):
    persons = [
        text(PERSONS, num_acc=1, vehicle_id=raw_id)
        for raw_id in ("K7-15", "K7-15", "K800")
    ]
    vehicles = [
        text(VEHICLES, num_acc_d=2, vehicle_id=raw_id) for raw_id in ("K705", "K800")
    ]
    source = write_source(tmp_path, {PERSONS: persons, VEHICLES: vehicles})
    assert collect_sorted_rows(merged_vehicle_ids(spark, source)) == [
        ("K705", "K7-15", 0, 2, 1),
        ("K705", "K705", 1, 0, 1),
    ]
