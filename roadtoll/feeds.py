"""Field positions, types and cleaning rules for the four raw feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from roadtoll.functions.cleaning import (
    action_letters_as_digits,
    hour_of_time,
    on_ordinal_scale,
    unknown_as_zero,
    without_parentheses,
)

_SHORT_NUMBER = "-?[0-9]{1,9}"


@dataclass(frozen=True)
class FieldFormat:
    """The raw format and cleaning rules for a type of field.

    Quotes are always removed first, then the ``cleaning`` steps are applied in order. ``usual`` is
    a regex for values that are guaranteed to parse; it need not match every valid value.
    ``line_wide`` means the steps give the same value whether applied to the field or the whole line.
    """

    cleaning: tuple[Callable[[str], str], ...]
    usual: str = _SHORT_NUMBER
    sql_type: str = "int"
    line_wide: bool = True


ACCIDENT_NUMBER = FieldFormat((), "[0-9]{1,18}", "bigint")
TEXT = FieldFormat((), "[^,]*", "string")
VEHICLE_ID = FieldFormat((unknown_as_zero,), TEXT.usual, "string")
CODE = FieldFormat((unknown_as_zero,))
BRACKETED_CODE = FieldFormat(
    (without_parentheses, unknown_as_zero), rf"\(?{_SHORT_NUMBER}\)?"
)
ACTION = FieldFormat((action_letters_as_digits, unknown_as_zero), "-?[0-9AB]")
INJURY = FieldFormat((unknown_as_zero, on_ordinal_scale))
SEVERITY = FieldFormat((on_ordinal_scale,))
TIME_OF_DAY = FieldFormat(
    (hour_of_time, unknown_as_zero), "[0-9][0-9.][0-9.:]*", line_wide=False
)


@dataclass(frozen=True)
class Field:
    """A typed column parsed from a zero-based field position in a line."""

    name: str
    position: int
    notation: FieldFormat = CODE

    @property
    def sql_type(self) -> str:
        """The column's SQL type."""
        return self.notation.sql_type


@dataclass(frozen=True)
class Feed:
    """An input feed, with raw lines in ``line_table`` and a typed table called ``name``."""

    name: str
    line_table: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """Names of all typed columns, in schema order."""
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """Names of the int columns, i.e. all columns except the identifiers."""
        return [field.name for field in self.fields if field.sql_type == "int"]

    @property
    def schema(self) -> str:
        """The typed table's schema as a DDL string."""
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)

    @property
    def min_fields(self) -> int:
        """Minimum number of fields per line. Extra fields are ignored."""
        return 1 + max(field.position for field in self.fields)


PERSONS = Feed(
    "persons",
    "person_lines",
    (
        Field("num_acc", 0, ACCIDENT_NUMBER),
        Field("vehicle_id", 1, VEHICLE_ID),
        Field("victim", 4),
        Field("injury", 5, INJURY),
        Field("gender", 6),
        Field("year_born", 7),
        Field("safety_equipment_1", 9),
        Field("safety_equipment_2", 10),
        Field("safety_equipment_3", 11),
        Field("pedestrian_location", 12),
        Field("pedestrian_action", 13, ACTION),
        Field("alone_pedestrian", 14),
        Field("severity", 5, SEVERITY),
        Field("inj_raw", 5),
    ),
)

CHARACTERISTICS = Feed(
    "characteristics",
    "characteristic_lines",
    (
        Field("num_acc", 0, ACCIDENT_NUMBER),
        Field("day", 1),
        Field("month", 2),
        Field("year", 3),
        Field("light", 5),
        Field("agglomeration", 8),
        Field("intersection", 9),
        Field("atmospheric_condition", 10),
        Field("collision_type", 11),
        Field("hr", 4, TIME_OF_DAY),
    ),
)

PLACES = Feed(
    "places",
    "place_lines",
    (
        Field("num_acc", 0, ACCIDENT_NUMBER),
        Field("road_category", 1),
        Field("traffic_regime", 5),
        Field("no_of_lane", 6, BRACKETED_CODE),
        Field("cycle_lane", 7, BRACKETED_CODE),
        Field("longitudinal_profile", 8, BRACKETED_CODE),
        Field("no_of_upstream", 9, BRACKETED_CODE),
        Field("distance_from_upstream", 10, BRACKETED_CODE),
        Field("plan_layout", 11, BRACKETED_CODE),
        Field("surface_condition", 14, BRACKETED_CODE),
        Field("infrastructure", 15, BRACKETED_CODE),
        Field("situation_accident", 16, BRACKETED_CODE),
        Field("near_school", 17, BRACKETED_CODE),
    ),
)

VEHICLES = Feed(
    "vehicles",
    "vehicle_lines",
    (
        Field("num_acc_d", 0, ACCIDENT_NUMBER),
        Field("vehicle_id", 1, VEHICLE_ID),
        Field("vehicle_type", 4),
        Field("fixed_obstacle", 5),
        Field("movable_obstacle", 6),
        Field("shock", 7),
        Field("maneuver", 8),
        Field("motor", 9),
    ),
)

FEEDS = (PERSONS, CHARACTERISTICS, PLACES, VEHICLES)
