"""Select *model rows*: rows of the wide table with a known injury class and no negative codes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from roadtoll.columns import CODED_COLUMNS, FEATURES
from roadtoll.feeds import FEEDS, PERSONS, Feed
from roadtoll.functions.codes import has_injury_class
from roadtoll.operators.counting import sum_counts_by
from roadtoll.operators.tables import Tables
from roadtoll.operators.tally import count_details
from roadtoll.operators.wide import details
from roadtoll.sources.lines import Source
from roadtoll.sources.tables import read_tables
from roadtoll.storage import release, stash

# Passed through with the features so that each prediction can be traced back to a person.
TRACE_COLUMNS = ("num_acc", "vehicle_id", "injury")

_NO_NEGATIVE_OUTCOME = "max_severity >= 0"


def is_encodable() -> Column:
    """Check that no code is negative, using per-feed predicates to allow pushdown below joins."""
    return expr(" AND ".join([*map(_no_negative_code, FEEDS), _NO_NEGATIVE_OUTCOME]))


def select_model_rows(wide: DataFrame) -> DataFrame:
    """Filter a wide table to its model rows, keeping all columns."""
    return wide.where(has_injury_class() & is_encodable())


def read_model_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Read the model rows from a source, with all columns of the wide table."""
    return select_model_rows(details(read_tables(spark, source)))


def store_model_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Materialize the IDs, injury and features of a source's model rows for reuse.

    Raw feeds are parsed and materialized before the joins. Adaptive query execution replans joins
    after each stage and would otherwise copy hundreds of parsing expressions per feed each time.
    """
    tables = read_tables(spark, source)
    parsed_tables = tables.stored(*tables.lines)
    model_rows = select_model_rows(details(parsed_tables)).selectExpr(
        *TRACE_COLUMNS, *FEATURES
    )
    materialized = stash(model_rows, "model_rows")
    release(*parsed_tables.typed.values())
    return materialized


def count_model_rows(tables: Tables, columns: Sequence[str]) -> DataFrame:
    """Count model rows (``n``) grouped by ``columns``, without building the wide table."""
    encodable_tables = tables.where(
        {feed: _no_negative_code(feed) for feed in FEEDS if feed != PERSONS}
    )
    counts = count_details(
        encodable_tables,
        list(dict.fromkeys([*columns, "max_severity"])),
        has_injury_class() & expr(_no_negative_code(PERSONS)),
    )
    return sum_counts_by(counts.where(_NO_NEGATIVE_OUTCOME), columns)


def _no_negative_code(feed: Feed) -> str:
    return f"least({', '.join(c for c in feed.attributes if c in CODED_COLUMNS)}) >= 0"
