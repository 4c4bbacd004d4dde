"""Column groups of the wide table and the code values that jobs rely on."""

from roadtoll.feeds import CHARACTERISTICS, FEEDS, PERSONS, PLACES, VEHICLES

# Ordinal injury scale. 0 (-1 in ``severity``) means that the outcome wasn't recorded.
INJURY_NAMES = {1: "unharmed", 2: "slight", 3: "hospitalized", 4: "killed"}
INJURIES = tuple(INJURY_NAMES)
UNKNOWN_INJURY = 0
HOSPITALIZED = 3
KILLED = 4

# Role codes in the ``victim`` column.
DRIVER = 1
PEDESTRIAN = 3

# Inclusive range of years that calendar reports treat as valid.
CALENDAR_YEARS = (1900, 2099)

SAFETY_COLUMNS = tuple(c for c in PERSONS.columns if c not in ("severity", "inj_raw"))
ID_COLUMNS = ("vehicle_id", "num_acc", "num_acc_d")

DETAIL_COLUMNS = (
    "vehicle_id",
    "num_acc",
    *CHARACTERISTICS.attributes,
    "max_severity",
    "ct",
    *PLACES.attributes,
    *(c for c in SAFETY_COLUMNS if c not in ID_COLUMNS),
    "num_acc_d",
    *VEHICLES.attributes,
)

_SQL_TYPES = {field.name: field.sql_type for feed in FEEDS for field in feed.fields}
DETAIL_SCHEMA = ", ".join(f"{c} {_SQL_TYPES.get(c, 'int')}" for c in DETAIL_COLUMNS)

MODEL_COLUMNS = tuple(c for c in DETAIL_COLUMNS if c not in ID_COLUMNS)

# The label, plus the non-categorical date, count and distance columns.
_NON_CODED_COLUMNS = (
    "injury",
    "day",
    "year",
    "ct",
    "no_of_upstream",
    "distance_from_upstream",
)
CODED_COLUMNS = tuple(c for c in MODEL_COLUMNS if c not in _NON_CODED_COLUMNS)

# Injury model inputs, in feature vector order. All are categorical except ``ct``.
FEATURES = (
    "month",
    "light",
    "agglomeration",
    "intersection",
    "atmospheric_condition",
    "collision_type",
    "hr",
    "road_category",
    "traffic_regime",
    "longitudinal_profile",
    "pedestrian_location",
    "pedestrian_action",
    "alone_pedestrian",
    "plan_layout",
    "surface_condition",
    "infrastructure",
    "ct",
    "max_severity",
    "situation_accident",
    "gender",
    "year_born",
    "safety_equipment_1",
    "safety_equipment_2",
    "victim",
    "safety_equipment_3",
    "vehicle_type",
    "fixed_obstacle",
    "movable_obstacle",
    "shock",
    "maneuver",
    "motor",
)
