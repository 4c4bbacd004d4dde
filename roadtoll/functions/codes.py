"""Column expressions that interpret the cleaned codes in person records."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, when

from roadtoll.columns import DRIVER, INJURIES, KILLED

EQUIPMENT_COLUMNS = ("safety_equipment_1", "safety_equipment_2", "safety_equipment_3")
_MAX_AGE = 119


def any_equipment() -> Column:
    """True if at least one of the three equipment fields has a positive code."""
    return greatest(*EQUIPMENT_COLUMNS) > 0


def no_equipment() -> Column:
    """True if all three equipment fields are 0. A negative code is neither none nor equipment."""
    return (greatest(*EQUIPMENT_COLUMNS) == 0) & (least(*EQUIPMENT_COLUMNS) == 0)


def first_equipment() -> Column:
    """True if the first equipment field has a positive code, regardless of the others."""
    return col("safety_equipment_1") > 0


def no_first_equipment() -> Column:
    """True if the first equipment field is 0 (none or unknown), regardless of the others."""
    return col("safety_equipment_1") == 0


def equipment_group(is_equipped: Column, is_unequipped: Column) -> Column:
    """Label a person as 'with' or 'without' equipment, or null if neither condition holds."""
    return when(is_equipped, "with").when(is_unequipped, "without")


def is_driver() -> Column:
    """True if the person was a driver."""
    return col("victim") == DRIVER


def is_killed() -> Column:
    """True if the person was killed."""
    return col("injury") == KILLED


def has_injury_class() -> Column:
    """True if ``injury`` is one of the four classes, rather than an unknown or invalid code."""
    return col("injury").between(min(INJURIES), max(INJURIES))


def age() -> Column:
    """Return accident year minus birth year, unadjusted, as a bigint to avoid overflow."""
    return col("year").cast("bigint") - col("year_born")


def has_plausible_age() -> Column:
    """True if the birth year is known and the age is between 0 and ``_MAX_AGE``."""
    return (col("year_born") != 0) & age().between(0, _MAX_AGE)
