"""Cleaning and parsing rules for raw string columns.

Each rule takes and returns a SQL expression string, because permanent views must be defined in SQL. Wrap the result
in `F.expr` to use it as a Column.
"""

from typing import Literal

# Characters to trim: space, tab, carriage return, line feed and non-breaking space.
_WHITESPACE = r" \t\r\n\u00a0"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d?-\d\d?"
_TIME_PATTERN = r"[ T]\d\d?:\d\d?:\d\d?(?:\.\d+)?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

INTEGER_PATTERN = r"[+-]?\d+"
_MANTISSA = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_EXPONENT = r"[eE][+-]?\d+"
NUMBER_PATTERN = f"{_MANTISSA}(?:{_EXPONENT})?"
_ZERO_PATTERN = rf"[+-]?(?:0+(?:\.0*)?|\.0+){_EXPONENT}"


def literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping `${...}` to prevent Spark variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007B")
    return f"'{escaped}'"


def matches(text: str, pattern: str) -> str:
    """Return a predicate that matches a regex against the entire string, not just a substring or a single line."""
    return rf"{text} RLIKE r'^{pattern}\z'"


def strip(text: str) -> str:
    """Trim leading and trailing whitespace. Blank strings become empty, not null."""
    return f"btrim({text}, '{_WHITESPACE}')"


def recase(text: str, case: Literal["upper", "lower"]) -> str:
    if case not in ("upper", "lower"):
        raise ValueError(f"case must be 'upper' or 'lower', not {case!r}")
    return f"{case}({text})"


def or_default(text: str, default: str) -> str:
    """Replace null with `default`. Empty strings are left unchanged."""
    return f"coalesce({text}, {literal(default)})"


def city_name(text: str) -> str:
    return recase(strip(text), "lower")


def state_code(text: str) -> str:
    return recase(strip(text), "upper")


def normalize_code(text: str, default: str) -> str:
    """Normalize a code to snake_case, using `default` for null or blank values.

    For example, 'Credit Card' and ' CREDIT-CARD' both become 'credit_card'.
    """
    normalized = f"regexp_replace({recase(strip(text), 'lower')}, '[ -]+', '_')"
    return or_default(f"nullif({normalized}, '')", default)


def safe_timestamp(text: str) -> str:
    """Parse an ISO date or datetime as a timestamp, assuming UTC if no zone is given. Any other input yields null.

    The regex checks are needed because a plain cast parses '2018' as January 1 and '10:30:00' as a time on the
    current date.
    """
    return (
        f"CASE WHEN {matches(text, f' *{_DATE_PATTERN}{_TIME_PATTERN} *')} THEN try_cast(concat(trim({text}), 'Z') AS TIMESTAMP) "
        f"WHEN {matches(text, f' *{_DATE_PATTERN} *')} THEN try_cast(concat(trim({text}), 'T00:00:00Z') AS TIMESTAMP) "
        f"WHEN {matches(text, f' *{_DATE_PATTERN}{_TIME_PATTERN}{_TIMEZONE_PATTERN} *')} THEN try_cast({text} AS TIMESTAMP) END"
    )


def safe_decimal(text: str, precision: int = 38, scale: int = 9) -> str:
    """Parse a decimal, rounding half away from zero. Malformed input, NaN and overflow yield null.

    Values in scientific notation are range-checked as doubles first, because a plain cast fails to parse '0e50' and
    '1e-10000'.
    """
    decimal_type = f"DECIMAL({precision}, {scale})"
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    cast_expr = f"try_cast({text} AS {decimal_type})"
    guarded_cast = f"CASE WHEN {magnitude} < 1e-{scale + 1} THEN CAST(0 AS {decimal_type}) WHEN {magnitude} < 1e{precision + 1} THEN {cast_expr} END"
    return (
        f"CASE WHEN {matches(text, f' *{_MANTISSA} *')} THEN {cast_expr} "
        f"WHEN {matches(text, f' *{_MANTISSA}{_EXPONENT} *')} THEN {guarded_cast} END"
    )


def parse_exact_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a decimal that fits the target type without rounding (checked to 38 digits). Any other input yields null.

    Values in scientific notation are range-checked before the decimal cast, because a plain cast fails to parse '0e50'
    and raises on '1e-999999999'.
    """
    decimal_type = f"DECIMAL({precision}, {scale})"
    cast_expr = f"try_cast({text} AS {decimal_type})"
    max_precision_cast = f"try_cast({text} AS DECIMAL(38, {38 - precision + scale}))"
    in_range = f"abs(try_cast({text} AS DOUBLE)) BETWEEN 1e-{scale + 1} AND 1e{precision - scale + 1}"
    return (
        f"CASE WHEN {matches(text, _MANTISSA)} OR ({matches(text, NUMBER_PATTERN)} AND {in_range}) "
        f"THEN if({cast_expr} = {max_precision_cast}, {cast_expr}, NULL) WHEN {matches(text, _ZERO_PATTERN)} THEN CAST(0 AS {decimal_type}) END"
    )
