"""Strict conversions for dirty data. Invalid values become null instead of failing the job."""

import math
import operator
from collections.abc import Callable, Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

DECIMAL_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_ISO_TIME = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?"

# The SQL type for monetary totals, and the tolerance for comparing two amounts.
MONEY = "decimal(29,4)"
AMOUNT_TOLERANCE = 0.01


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.get(F.transform(F.array(value), func), 0)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. The result is false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def holds(condition: Column) -> Column:
    """Treat a null condition as false, so that ``~holds(...)`` keeps the rows where it is null."""
    return condition.eqNullSafe(True)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check whether ``text`` fully matches the regular expression."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def _cast_if_matches(text: ColumnOrName, pattern: str, sql_type: str) -> Column:
    return F.when(matches(text, pattern), _to_column(text).try_cast(sql_type))


def digits_as_key(text: ColumnOrName) -> Column:
    """Parse unsigned digits as a bigint, ignoring surrounding spaces and leading zeros."""
    return _cast_if_matches(text, " *+[0-9]++ *+", "bigint")


def digits_as_grade(text: ColumnOrName) -> Column:
    """Parse up to nine unsigned digits as an int. Placeholders such as '?' become null."""
    return _cast_if_matches(text, " *+[0-9]{1,9} *+", "int")


def cast_text(text: ColumnOrName, sql_type: str) -> Column:
    """Cast a text file field to a string, double or integer type. Empty fields become null."""
    if sql_type == "string":
        return F.nullif(text, F.lit(""))
    number = DECIMAL_NUMBER if sql_type == "double" else _INTEGER_PATTERN
    return _cast_if_matches(text, f" *+{number} *+", sql_type)


def iso_time(text: ColumnOrName) -> Column:
    """Parse ISO 8601 text such as 2023-04-05T06:07:08 as ``timestamp_ntz``. Fractional seconds are optional."""
    return _cast_if_matches(text, _ISO_TIME, "timestamp_ntz")


def is_finite(number: ColumnOrName) -> Column:
    """Check whether a double is neither NaN nor infinite. Return null for null input."""
    return F.abs(number) < math.inf


def finite_or_null(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), _to_column(number))


def normalize_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a code or label."""
    return F.upper(F.trim(text))


def squeezed(text: ColumnOrName) -> Column:
    """Lowercase text, collapse whitespace to single spaces and trim it. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[ \t\r\n]+", " ")
    )


def or_zero(number: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(number, F.lit(0))


def money_sum(amount: ColumnOrName) -> Column:
    """Sum an amount column as ``MONEY``, returning 0 if there are no non-null values."""
    return or_zero(F.sum(amount)).cast(MONEY)


def amounts_match(amount: ColumnOrName, expected: ColumnOrName) -> Column:
    """Check whether two amounts are within a cent of each other. Return false if either is null."""
    return holds(F.abs(_to_column(amount) - _to_column(expected)) <= AMOUNT_TOLERANCE)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def year_month(date_col: ColumnOrName) -> Column:
    """Convert a date or timestamp to a yyyyMM integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date or timestamp to a yyyyMMdd integer."""
    return year_month(date_col) * 100 + F.day(date_col)
