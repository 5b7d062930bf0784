"""Strict SQL parsers for raw strings. They trim spaces and return null for invalid input.

Spark's casts accept more formats than the feeds allow (``+5``, ``1e3``, ``2021-02``), so a regex
validates the format and ``try_cast`` validates the range without raising an error.
"""

from salesmart.functions.expressions import literal

# Values that source systems use for true, matched case-insensitively.
TRUTHY_VALUES = ("Y", "1", "TRUE", "YES")


def is_blank(column: str) -> str:
    """Check whether the value is null or empty after trimming."""
    return f"(coalesce(trim({column}), '') = '')"


def text_or_default(column: str, default: str) -> str:
    """Return the trimmed text, or ``default`` if it is blank."""
    return f"if(trim({column}) <> '', trim({column}), {literal(default)})"


def is_truthy(column: str) -> str:
    """Check whether the value matches one of ``TRUTHY_VALUES``. Null evaluates to false."""
    return rf"coalesce(trim({column}) RLIKE r'(?i)^(?:{'|'.join(TRUTHY_VALUES)})\z', false)"


def to_integer(column: str) -> str:
    """Parse a 32-bit integer with an optional minus sign."""
    return _cast_if_matches(f"trim({column})", "-?[0-9]+", "int")


def to_amount(column: str) -> str:
    """Parse an amount with an optional minus sign and fractional part, rounded to cents."""
    return _cast_if_matches(
        f"trim({column})", r"-?[0-9]+(?:\.[0-9]+)?", "decimal(12,2)"
    )


def to_unsigned_integer(column: str) -> str:
    """Parse an integer with no sign."""
    return _cast_if_matches(f"trim({column})", "[0-9]+", "int")


def to_unsigned_amount(column: str) -> str:
    """Parse an amount with no sign, rounded to cents."""
    return _cast_if_matches(f"trim({column})", r"[0-9]+(?:\.[0-9]+)?", "decimal(12,2)")


def to_date(column: str) -> str:
    """Parse a valid date in strict yyyy-MM-dd format, for years 1 to 9999."""
    return _parse_date(f"trim({column})")


def to_day_of_timestamp(column: str) -> str:
    """Parse the date prefix of a timestamp, ignoring the time component."""
    return _parse_date(f"substring(trim({column}), 1, 10)")


def _parse_date(expr: str) -> str:
    return _cast_if_matches(expr, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def _cast_if_matches(expr: str, pattern: str, sql_type: str) -> str:
    return rf"if({expr} RLIKE r'^{pattern}\z', try_cast({expr} AS {sql_type}), NULL)"
