"""Synthetic accident data that reproduces the data quality issues found in real feeds."""

import random
from datetime import datetime, timedelta

from roadtoll.feeds import CHARACTERISTICS, FEEDS, PERSONS, PLACES, VEHICLES, Feed
from tests.inputs import Line, text

SKEWED_ACCIDENT_ID = 201900000000
FREQUENTLY_UPDATED_ACCIDENT_ID = SKEWED_ACCIDENT_ID + 2

_EDGE_CASE_CODES = ("-1", "-1", "-1", "-5", "-12", "+2", "007", "24", "0")
_INVALID_CODES = ("", "NA", "2.0", " 3", "3 ", "99999999999", "٣")
_SHARED_IDS = ("", "-1", "0", "K-15", "K05", "k05", "300 001")
_TIMES = ("08:30", "23:05", "8.5", "17.75", "830", "-1")
_DELAY_DAYS = (0, 1, 5, 30, 31, 200)


def generate_edge_case_lines(
    num_accidents: int = 70, seed: int = 7
) -> dict[Feed, list[Line]]:
    """Generate lines for all four feeds, with a third of the persons in one skewed accident."""
    rng = random.Random(seed)
    lines_by_feed = {feed: [] for feed in FEEDS}
    for accident_id in range(SKEWED_ACCIDENT_ID, SKEWED_ACCIDENT_ID + num_accidents):
        occurred_at = datetime(2020, 1, 1) + timedelta(days=rng.randrange(700))
        for feed, fields in _generate_accident_records(rng, accident_id, occurred_at):
            received_at = occurred_at + timedelta(days=rng.choice(_DELAY_DAYS))
            office = rng.choice(["North", "north", "South", None])
            line = Line(
                _make_corrupted_line(rng, feed, fields),
                received_at,
                rng.randrange(150),
                office,
            )
            lines_by_feed[feed] += [line] * rng.choices([0, 1, 2], [1, 18, 2])[0]
    for feed, rows in lines_by_feed.items():
        valid_line = text(feed)
        rows += map(
            Line, [None, None, "", ",", valid_line[:9], valid_line.replace(",", ";")]
        )
        rng.shuffle(rows)
    return lines_by_feed


def _generate_accident_records(
    rng: random.Random, accident_id: int, occurred_at: datetime
):
    """Yield a (feed, fields) pair for each record of one accident."""
    for _ in range(
        12
        if accident_id == FREQUENTLY_UPDATED_ACCIDENT_ID
        else rng.choice([1, 1, 1, 2])
    ):
        day = rng.choice([occurred_at.day, occurred_at.day, 31])
        date_fields = {"year": occurred_at.year, "month": occurred_at.month, "day": day}
        yield CHARACTERISTICS, {
            "num_acc": accident_id,
            "hr": rng.choice(_TIMES),
            **date_fields,
        }
    for _ in range(rng.choice([1, 1, 1, 2])):
        yield PLACES, {
            "num_acc": accident_id,
            "no_of_lane": rng.choice(["2", "(1)", "(-1)", "(2"]),
        }
    for vehicle_index in range(
        45 if accident_id == SKEWED_ACCIDENT_ID else rng.randint(1, 2)
    ):
        candidate_ids = [
            f"V{accident_id} {vehicle_index}",
            f"V{accident_id - 1} 0",
            rng.choice(_SHARED_IDS),
            "-1",
        ]
        vehicle_id = rng.choices(candidate_ids, [14, 3, 2, 1])[0]
        yield VEHICLES, {"num_acc_d": accident_id, "vehicle_id": vehicle_id}
        for _ in range(rng.randint(1, 3)):
            birth_year = rng.choice([1950, 1985, 1999, 2004, 2030, 195, -1])
            injury_code = rng.choice([1, 1, 1, 2, 3, 4, 4, -1])
            person = {"year_born": birth_year, "inj_raw": injury_code}
            person["pedestrian_action"] = rng.choice(["-1", "3", "A", "B"])
            if rng.random() < 0.3:
                person |= {
                    f"safety_equipment_{n}": rng.choice([0, -1]) for n in (1, 2, 3)
                }
            yield PERSONS, {"num_acc": accident_id, "vehicle_id": vehicle_id, **person}


def _make_corrupted_line(rng: random.Random, feed: Feed, fields: dict) -> str:
    codes = {name: rng.choice([1, 1, 1, 2, 3]) for name in feed.attributes} | fields
    for replacement_codes, probability in (
        (_EDGE_CASE_CODES, 0.3),
        (_INVALID_CODES, 0.05),
    ):
        if rng.random() < probability:
            codes[rng.choice(feed.attributes)] = rng.choice(replacement_codes)
    parts = text(feed, **codes).split(",")
    if feed == PLACES and rng.random() < 0.15:
        parts[2:5], parts[12:14] = ["Mill Lane, East", "1", rng.choice(["", "2"])], [
            "3",
            "7",
        ]
    return (
        ",".join(f'"{part}"' for part in parts)
        if rng.random() < 0.6
        else ",".join(parts)
    )
