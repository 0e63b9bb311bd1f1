"""Splitting delimited records and parsing their fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    explode,
    lit,
    raise_error,
    rtrim,
    split,
    when,
)

_REGEX_METACHARACTERS = r".$|()[]{}^?*+\\"


def split_fields(record: Column, separator: str) -> Column:
    """Split on a single-character separator and drop trailing empty fields. Quoting is not supported."""
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    stripped = when(
        record.endswith(separator), rtrim(record, lit(separator))
    ).otherwise(record)
    return split(
        stripped, f"\\{separator}" if separator in _REGEX_METACHARACTERS else separator
    )


def parse_integer(field: Column, integer_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``int`` or ``bigint``. Return null on invalid input or overflow.

    A plain cast would also accept padding and control characters.
    """
    return when(field.rlike(r"\A[+-]?[0-9]+\z"), field.try_cast(integer_type))


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse ``value`` instead of recomputing it.

    The optimizer inlines a projected expression into every filter on it, but cannot do so through a generator.
    """
    return explode(array(value))


def require(condition: Column, error_prefix: str, detail: Column) -> Column:
    """Return a predicate that is true where ``condition`` holds and raises an error on any other row."""
    message = concat_ws(": ", lit(error_prefix), detail)
    return when(condition, True).otherwise(raise_error(message).cast("boolean"))
