"""Text cleaning and number formatting for the reports.

These expressions are applied to dozens of columns at once. They are built as SQL strings, which
take one JVM call per column instead of one per operator.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, expr, lit, when

# Placeholder shown in reports for a missing category or seller.
MISSING_NAME = "None"

# Report text is stripped of this punctuation throughout, and of this whitespace at the start.
REMOVED_PUNCTUATION = "()',"
ASCII_WHITESPACE = " \t\n\v\f\r"

# Doubles this large have at most twelve fractional bits, which a decimal represents exactly.
_LARGE_DOUBLE = 2**40
_MAX_LONG = 2**63 - 1


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("'", "\\'") + "'"


def clean_text(column: str) -> Column:
    """Remove parentheses, apostrophes and commas, then leading whitespace. Nulls are preserved."""
    sql_expr = f"`{column}`"
    for char in REMOVED_PUNCTUATION:
        sql_expr = f"replace({sql_expr}, {_quote_sql_string(char)})"
    return expr(f"trim(LEADING {_quote_sql_string(ASCII_WHITESPACE)} FROM {sql_expr})")


def fill_missing_name(name: Column | str) -> Column:
    return coalesce(name, lit(MISSING_NAME))


def fill_name_columns(*columns: str) -> list[Column]:
    """Replace nulls with ``MISSING_NAME`` in each column, preserving the column names."""
    return [fill_missing_name(column).alias(column) for column in columns]


def clean_name(column: str) -> Column:
    return fill_missing_name(clean_text(column))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Concatenate the names whose condition is true, comma-separated and in the given order."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def _format_two_decimals_sql(value: str) -> str:
    # format_number uses a double's shortest representation, which loses the cents of large values.
    exact = (
        f"cast(bigint({value}) AS decimal(19,0)) + cast({value} % 1 AS decimal(13,12))"
    )
    is_large = f"abs({value}) >= {_LARGE_DOUBLE} AND abs({value}) < {_MAX_LONG}"
    return f"""CASE
        WHEN {value} = 0 THEN '0.00'
        WHEN {is_large} THEN format_number({exact}, 2)
        ELSE format_number({value}, 2)
    END"""


def format_thousands(column: str) -> Column:
    """Format a number like ``1,234,567.00``, rounding the double's exact value half to even."""
    return expr(_format_two_decimals_sql(f"double(`{column}`)"))


def format_percent(column: str) -> Column:
    """Format a ratio as a percentage like ``12.35%``, without thousands separators."""
    percent_sql = _format_two_decimals_sql(f"(double(`{column}`) * 100)")
    return expr(f"replace({percent_sql}, ',') || '%'")
