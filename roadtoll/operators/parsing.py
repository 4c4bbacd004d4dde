"""Parse raw lines into typed rows and report why invalid lines are rejected.

A line is *valid* if all its fields can be parsed, regardless of which ones a job uses, so all jobs
accept the same lines. Validation is separate from parsing: a single regular expression accepts
lines in the standard format, which leaves the optimizer free to prune unused fields.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtoll.feeds import TEXT, Feed, Field, FieldFormat
from roadtoll.functions.binding import with_pushdown_barrier, let
from roadtoll.functions.cleaning import (
    split_at_every_comma,
    parse_integer,
    integer_pattern,
    remove_quotes,
)
from roadtoll.storage import cached

_FIELDS = split_at_every_comma("raw_line")


def is_valid_line(feed: Feed, line_expr: str = "raw_line") -> str:
    """Return a SQL predicate that checks whether a line is valid. It never evaluates to null.

    Non-standard lines are checked once per field format instead of once per field, which keeps the
    predicate small enough to be compiled together with the scan.
    """
    formats = dict.fromkeys(field.notation for field in _numeric_fields(feed))
    fallback_check = " AND ".join(
        _is_parseable(feed, fmt, line_expr) for fmt in formats
    )
    fast_patterns = {
        field.position: f'"?{field.notation.usual}"?' for field in _numeric_fields(feed)
    }
    return f"coalesce({line_expr} RLIKE r'{_line_pattern(feed, fast_patterns)}' OR ({fallback_check}), false)"


def parse_line(feed: Feed, line_expr: str) -> str:
    """Return a SQL expression that parses a valid line into a struct of typed values."""
    values = ", ".join(map(_aliased_value, feed.fields))
    return let("fields", split_at_every_comma(line_expr), f"struct({values})")


def parse_valid_lines(
    lines: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse valid lines into typed rows with the ``keep`` columns, dropping invalid lines."""
    return _parse_fields(lines.where(is_valid_line(feed)), feed, keep)


def find_invalid_lines(
    lines: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the raw lines that ``parse_valid_lines`` drops, with ``keep`` columns and a reason.

    ``reason`` is 'empty', 'too_short' or 'bad_number'. For 'bad_number', ``bad_position`` is the
    position of the first invalid field.
    """
    return _with_rejection_reason(lines.where(f"NOT {is_valid_line(feed)}"), feed, keep)


@contextmanager
def sorted_out(
    lines: DataFrame, feed: Feed, keep: Sequence[str] = ()
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the results of ``parse_valid_lines`` and ``find_invalid_lines`` from a single scan."""
    flagged_df = lines.selectExpr(
        *keep, "raw_line", f"{with_pushdown_barrier(is_valid_line(feed))} AS good"
    )
    parsed_df = _parse_fields(flagged_df, feed, flagged_df.columns)
    parsed_df = parsed_df.withColumn("raw_line", F.expr("if(good, NULL, raw_line)"))
    with cached(parsed_df):
        yield (
            parsed_df.where("good").selectExpr(*feed.columns, *keep),
            _with_rejection_reason(parsed_df.where("NOT good"), feed, keep),
        )


def filter_by_accidents(lines: DataFrame, accident_ids: Sequence[int]) -> DataFrame:
    """Filter lines by the accident ID in their first field, without validating them."""
    first_field = remove_quotes("substring_index(raw_line, ',', 1)")
    return lines.where(
        F.expr(f"try_cast({first_field} AS bigint)").isin(list(accident_ids))
    )


def parse_lines_strict(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse all lines. Evaluating the result fails on the first invalid line and reports it."""
    message = (
        f"format_string('Bad line in {feed.line_table}, delivery %d (%s at position %d): %s',"
        f" delivery_id, {_rejection_reason(feed)}, {_first_invalid_position(feed)}, raw_line)"
    )
    return _parse_fields(
        lines.where(f"assert_true({is_valid_line(feed)}, {message}) IS NULL"), feed
    )


def _numeric_fields(feed: Feed) -> list[Field]:
    return [field for field in feed.fields if field.sql_type != "string"]


def _is_parseable(feed: Feed, fmt: FieldFormat, line_expr: str) -> str:
    """Return a SQL predicate that checks whether all numeric fields in one format can be parsed."""
    number_pattern = integer_pattern(fmt.sql_type)
    patterns = {
        field.position: number_pattern for field in feed.fields if field.notation == fmt
    }
    if fmt.line_wide:
        return f"{_apply_cleaning_steps(line_expr, fmt)} RLIKE r'{_line_pattern(feed, patterns)}'"
    field_exprs = (
        f"get({split_at_every_comma(line_expr)}, {position})" for position in patterns
    )
    return " AND ".join(
        f"{_apply_cleaning_steps(expr, fmt)} RLIKE r'^{number_pattern}'"
        for expr in field_exprs
    )


def _first_invalid_position(feed: Feed) -> str:
    """Return a SQL expression for the position of an invalid line's first unparseable field."""
    sorted_fields = sorted(feed.fields, key=lambda field: field.position)
    when_clauses = " ".join(
        f"WHEN {_try_parse_field(f)} IS NULL THEN {f.position}" for f in sorted_fields
    )
    return let("fields", _FIELDS, f"CASE {when_clauses} END")


def _with_rejection_reason(
    invalid_df: DataFrame, feed: Feed, keep: Sequence[str]
) -> DataFrame:
    position_expr = f"if({_rejection_reason(feed)} = 'bad_number', {_first_invalid_position(feed)}, NULL) AS bad_position"
    return invalid_df.selectExpr(
        *keep, "raw_line", f"{_rejection_reason(feed)} AS reason", position_expr
    )


def _parse_fields(lines: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    split_df = lines.selectExpr(f"{with_pushdown_barrier(_FIELDS)} AS fields", *keep)
    return split_df.selectExpr(*map(_aliased_value, feed.fields), *keep)


def _aliased_value(field: Field) -> str:
    """Return SQL for a valid line's field. The unused default lets joins skip null checks."""
    cast_expr = f"try_cast({_clean_field(field)} AS {field.sql_type})"
    return f"coalesce({cast_expr}, CAST(0 AS {field.sql_type})) AS {field.name}"


def _try_parse_field(field: Field) -> str:
    """Return SQL that parses a field of any line, giving null if it is missing or unparseable."""
    cleaned_expr = _clean_field(field)
    return (
        cleaned_expr
        if field.sql_type == "string"
        else parse_integer(cleaned_expr, field.sql_type)
    )


def _clean_field(field: Field) -> str:
    return _apply_cleaning_steps(f"get(fields, {field.position})", field.notation)


def _apply_cleaning_steps(expr: str, fmt: FieldFormat) -> str:
    return reduce(lambda acc, step: step(acc), fmt.cleaning, remove_quotes(expr))


def _rejection_reason(feed: Feed) -> str:
    return f"""
        CASE WHEN raw_line IS NULL OR raw_line = '' THEN 'empty'
             WHEN size({_FIELDS}) < {feed.min_fields} THEN 'too_short'
             ELSE 'bad_number' END"""


def _line_pattern(feed: Feed, patterns_by_position: Mapping[int, str]) -> str:
    """Build a regex for lines with enough fields and the given patterns at their positions."""
    patterns = (
        patterns_by_position.get(position, TEXT.usual)
        for position in range(feed.min_fields)
    )
    return rf"^{','.join(patterns)}(?:,|\z)"
