"""Parse delimited records into typed columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, get

from shelfmill.functions.fields import (
    with_pushdown_barrier,
    parse_integer,
    split_fields,
)


def parse_delimited(
    df: DataFrame,
    record_col: str,
    separator: str,
    schema: Mapping[str, tuple[int, str]],
) -> DataFrame:
    """Add ``field_count`` and one column per ``schema`` entry. Missing or malformed fields become null.

    ``schema`` maps each column name to its zero-based position and its type: ``string``, ``int`` or ``bigint``.
    Trailing empty fields are ignored. Each record is split once, and unused columns are never parsed.
    """

    def parse_field(position: int, dtype: str) -> Column:
        raw_value = get("_fields", position)
        return raw_value if dtype == "string" else parse_integer(raw_value, dtype)

    split_df = df.withColumn(
        "_fields", with_pushdown_barrier(split_fields(col(record_col), separator))
    )
    fields = {name: parse_field(*spec) for name, spec in schema.items()}
    return split_df.withColumns({"field_count": array_size("_fields"), **fields}).drop(
        "_fields"
    )
