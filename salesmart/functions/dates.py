"""Date key expressions, calendar bounds and sentinel dates for open-ended ranges."""

from datetime import date

from salesmart.functions.expressions import literal

# An inclusive (start, end) date range.
Period = tuple[date, date]

CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 31)
CALENDAR_RANGE = (CALENDAR_START, CALENDAR_END)

# Validity ranges use these sentinels instead of nulls, so BETWEEN needs no special cases.
LOW_DATE = date(1900, 1, 1)
HIGH_DATE = date(9999, 12, 31)


def yyyymmdd(date_expr: str) -> str:
    """Convert any date to a yyyyMMdd integer."""
    return f"(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}))"


def date_key(date_expr: str, calendar: Period = CALENDAR_RANGE) -> str:
    """Convert a date to its date key, or -1 (Unknown) if it is null or outside the calendar."""
    in_calendar = (
        f"{date_expr} BETWEEN {literal(calendar[0])} AND {literal(calendar[1])}"
    )
    return f"if({in_calendar}, {yyyymmdd(date_expr)}, -1)"


def date_from_key(key: str) -> str:
    """Convert a date key to a date; reserved keys map to ``LOW_DATE``."""
    date_expr = f"make_date({key} DIV 10000, {key} DIV 100 % 100, {key} % 100)"
    return f"if({key} > 0, {date_expr}, {literal(LOW_DATE)})"


def month_from_key(key: str) -> str:
    """Convert a date key to a yyyyMM integer; reserved keys map to 190001."""
    return f"if({key} > 0, CAST({key} DIV 100 AS int), 190001)"


def key_between(key: str, start_date: date, end_date: date) -> str:
    """Return a predicate that matches date keys in an inclusive date range."""
    return f"{key} BETWEEN {start_date:%Y%m%d} AND {end_date:%Y%m%d}"


def calendar_days(start_date: str, end_date: str) -> str:
    """Build the array of dates in a range, clamped to the calendar, which also bounds its size."""
    clamped_start = f"greatest({start_date}, {literal(CALENDAR_START)})"
    clamped_end = f"least({end_date}, {literal(CALENDAR_END)})"
    return f"if({clamped_start} <= {clamped_end}, sequence({clamped_start}, {clamped_end}), array())"
