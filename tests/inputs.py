"""Builders for raw lines and source directories. All test accidents and people are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from roadtoll.feeds import CHARACTERISTICS, FEEDS, PERSONS, PLACES, VEHICLES, Feed

DEFAULT_LINES = {
    PERSONS: "1,V,A01,1,1,1,1,1980,0,1,0,-1,-1,-1,-1",
    CHARACTERISTICS: "1,15,6,2020,08:30,1,101,101001,2,1,1,3,High Street,1.5,2.5",
    PLACES: "1,3,R1,1,,2,2,0,1,14,722,1,,8.5,1,0,1,2",
    VEHICLES: "1,V,A01,1,7,0,2,1,1,1,",
}

CODE_LABELS = [
    {"field_name": "light", "code_value": 1, "code_text": "daylight"},
    {"field_name": "light", "code_value": 2, "code_text": "dusk"},
    {"field_name": "gender", "code_value": 1, "code_text": "male"},
    {"field_name": "injury", "code_value": 4, "code_text": "killed"},
    {"field_name": "no_such_field", "code_value": 1, "code_text": "unused"},
]

_LINE_SCHEMA = pa.schema(
    {
        "raw_line": pa.string(),
        "received_at": pa.timestamp("us"),
        "delivery_id": pa.int64(),
        "office": pa.string(),
    }
)


class Line(NamedTuple):
    """A row of a line table."""

    raw_line: str | None
    received_at: datetime = datetime(2020, 6, 20)
    delivery_id: int = 1
    office: str | None = "North"


def text(feed: Feed, **fields: object) -> str:
    """Return the feed's default valid line with the given fields overridden."""
    parts = DEFAULT_LINES[feed].split(",")
    positions = {field.name: field.position for field in feed.fields}
    for name, value in fields.items():
        parts[positions[name]] = str(value)
    return ",".join(parts)


def add_file(source_dir: Path, feed: Feed, lines: Iterable[Line | str | None]) -> None:
    """Add one Parquet file to a feed's line table."""
    table_dir = Path(source_dir, f"{feed.line_table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    rows = [
        (line if isinstance(line, Line) else Line(line))._asdict() for line in lines
    ]
    file_name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, _LINE_SCHEMA), table_dir / file_name)


def write_source(
    source_dir: Path, lines_by_feed: Mapping[Feed, Iterable[Line | str | None]]
) -> str:
    """Write a source directory and return its path. Omitted feeds get one default line."""
    for feed in FEEDS:
        add_file(source_dir, feed, lines_by_feed.get(feed, [DEFAULT_LINES[feed]]))
    labels = pa.Table.from_pylist(CODE_LABELS)
    labels = labels.set_column(1, "code_value", labels["code_value"].cast(pa.int32()))
    pq.write_table(labels, source_dir / "code_labels.parquet")
    return str(source_dir)
