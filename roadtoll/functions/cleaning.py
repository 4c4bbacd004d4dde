"""SQL fragments that parse raw lines into typed values.

Each function takes a SQL expression and returns one. They use strings rather than ``Column``
objects because a feed needs several hundred operations, and a single ``selectExpr`` sends them to
the JVM in one call instead of one call per operation.
"""

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Matches a separator and the following field. An unclosed quote extends to the end of the line.
_SEPARATOR_AND_FIELD = r',((?:[^",]++|"[^"]*+"?)*+)'


def split_at_every_comma(line: str) -> str:
    """Split a line on every comma, ignoring quoting."""
    return f"split({line}, ',')"


def split_outside_quotes(line: str) -> str:
    """Split a line on unquoted commas. A comma after an odd number of quotes stays in its field."""
    return f"regexp_extract_all(concat(',', {line}), r'{_SEPARATOR_AND_FIELD}', 1)"


def remove_quotes(text: str) -> str:
    """Remove all double quotes, since reporting offices differ in which fields they quote."""
    return f"replace({text}, '\"', '')"


def without_parentheses(text: str) -> str:
    """Remove all parentheses, balanced or not."""
    return f"replace(replace({text}, '(', ''), ')', '')"


def unknown_as_zero(text: str) -> str:
    """Replace the sentinel -1 (unknown) with 0, even as a substring, so '-12' becomes '02'."""
    return f"replace({text}, '-1', '0')"


def on_ordinal_scale(text: str) -> str:
    """Swap raw codes 2 (killed) and 4 (slightly injured), so that higher means more severe."""
    return f"translate({text}, '24', '42')"


def action_letters_as_digits(text: str) -> str:
    """Map the two letter codes for pedestrian actions to numbers: B to 0 and A to 10."""
    return f"replace(replace({text}, 'B', '0'), 'A', '10')"


def hour_of_time(text: str) -> str:
    """Extract the hour from a clock time ('08:30') or decimal hours ('8.5')."""
    return f"replace(substring({text}, 1, 2), '.', '')"


def integer_pattern(sql_type: str) -> str:
    """Build a regex for a field that ``parse_integer`` accepts, up to a comma or end of input."""
    limit = str(1 << {"int": 31, "bigint": 63}[sql_type])
    # A number below the limit has fewer digits, or shares a prefix followed by a smaller digit.
    below_limit_patterns = [f"[0-9]{{1,{len(limit) - 1}}}"] + [
        f"{limit[:i]}[0-{int(digit) - 1}][0-9]{{{len(limit) - i - 1}}}"
        for i, digit in enumerate(limit)
        if digit != "0"
    ]
    return f"(?>(?:[+-]?0*(?:{'|'.join(below_limit_patterns)})|-0*{limit})(?![^,]))"


def parse_integer(text: str, sql_type: str) -> str:
    """Parse optionally signed ASCII digits as ``sql_type``; null if malformed or out of range.

    A plain cast would also accept surrounding whitespace.
    """
    return f"try_cast(get(regexp_extract_all({text}, r'{_INTEGER_PATTERN}', 0), 0) AS {sql_type})"
