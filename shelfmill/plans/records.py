"""Parse and validate raw category lines and commodity records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, size, substring_index, when

from shelfmill.functions.fields import with_pushdown_barrier, require, split_fields
from shelfmill.functions.text import trim_controls
from shelfmill.operators.delimited import parse_delimited

# A category line has exactly these fields.
CATEGORY_SEPARATOR = "\t"
CATEGORY_LAYOUT = {
    "cat_id": (0, "bigint"),
    "parent_cat_id": (1, "bigint"),
    "shop_id": (2, "int"),
    "cat_name": (3, "string"),
}
CATEGORY_FIELD_COUNT = len(CATEGORY_LAYOUT)

# A commodity record has its id first, its attribute path in fields 60 to 64, and any number of other fields.
COMMODITY_SEPARATOR = "\x01"
PATH_FIELDS = range(60, 65)
COMMODITY_LAYOUT = {
    "commodity_id": (0, "bigint"),
    **{f"field_{index}": (index, "string") for index in PATH_FIELDS},
}

# The fields of a commodity record that form the foreign key to its category.
CATEGORY_KEY_LAYOUT = {"shop_id": (1, "bigint"), "cat_id": (2, "bigint")}


def is_accepted(line: Column) -> Column:
    """Check whether a category line has exactly four fields, the only requirement for the name counts."""
    return size(split_fields(line, CATEGORY_SEPARATOR)) == CATEGORY_FIELD_COUNT


def parse_category_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ``field_count`` and four typed columns. Missing or invalid fields become null."""
    parsed = parse_delimited(lines, "line_text", CATEGORY_SEPARATOR, CATEGORY_LAYOUT)
    return parsed.withColumn("cat_name", trim_controls("cat_name"))


def accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines with exactly four fields. Their ids may still be invalid."""
    return parse_category_lines(lines).filter(
        col("field_count") == CATEGORY_FIELD_COUNT
    )


def shop_lines(lines: DataFrame) -> DataFrame:
    """Return the accepted lines with a valid shop id."""
    return accepted_lines(lines).filter("shop_id IS NOT NULL")


def parse_shop_category_names(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``(shop_id, cat_name)`` for every line. Both are null for lines that :func:`shop_lines` would drop.

    With ``strict``, an accepted line with an invalid shop id fails the job.
    """
    has_shop_id = col("shop_id").isNotNull()
    if strict:
        has_shop_id = require(has_shop_id, "bad shop id", col("line_text"))
    is_valid = when(col("field_count") == CATEGORY_FIELD_COUNT, has_shop_id)
    return parse_category_lines(lines).select(
        *_null_unless(is_valid, "shop_id", "cat_name")
    )


def check_category_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and add ``reject_reason``: the first failed validation check, or null for a valid line."""
    reason = (
        when(col("line_text").isNull(), "null_line")
        .when(col("field_count") != CATEGORY_FIELD_COUNT, "field_count")
        .when(col("cat_id").isNull(), "bad_cat_id")
        .when(col("parent_cat_id").isNull(), "bad_parent_id")
        .when(col("shop_id").isNull(), "bad_shop_id")
    )
    return parse_category_lines(lines).withColumn(
        "reject_reason", with_pushdown_barrier(reason)
    )


def category_records(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that pass all validation checks."""
    return check_category_lines(lines).filter("reject_reason IS NULL")


def check_commodity_records(
    records: DataFrame, more_fields: Mapping[str, tuple[int, str]] | None = None
) -> DataFrame:
    """Parse ``record_text`` into ``commodity_id`` and ``field_60`` to ``field_64``, and add ``reject_reason``."""
    reason = (
        when(col("field_count").isNull(), "null_record")
        .when(col("field_count") < PATH_FIELDS.stop, "short_record")
        .when(col("commodity_id").isNull(), "bad_id")
    )
    parsed = parse_delimited(
        records,
        "record_text",
        COMMODITY_SEPARATOR,
        {**COMMODITY_LAYOUT, **(more_fields or {})},
    )
    return parsed.withColumn("reject_reason", reason)


def commodity_records(
    records: DataFrame, more_fields: Mapping[str, tuple[int, str]] | None = None
) -> DataFrame:
    """Return valid records with their three levels, ``path``, and any ``more_fields`` given by position and type."""
    return _with_path(
        check_commodity_records(records, more_fields).filter("reject_reason IS NULL")
    )


def parse_commodity_paths(records: DataFrame, strict: bool = False) -> DataFrame:
    """Return ``(commodity_id, path)`` per record. Invalid records yield nulls, or fail the job with ``strict``."""
    is_valid = col("reject_reason").isNull()
    if strict:
        first_field = substring_index("record_text", COMMODITY_SEPARATOR, 1)
        is_valid = require(
            is_valid,
            "bad commodity record",
            concat_ws(" at id ", "reject_reason", first_field),
        )
    return _with_path(check_commodity_records(records)).select(
        *_null_unless(is_valid, "commodity_id", "path")
    )


def _with_path(records: DataFrame) -> DataFrame:
    levels = {
        "level_1": col("field_60"),
        "level_2": col("field_61"),
        "level_3": concat("field_62", "field_63", "field_64"),
    }
    return records.withColumns(levels).withColumn("path", concat_ws("/", *levels))


def _null_unless(condition: Column, *col_names: str) -> list[Column]:
    return [when(condition, col(name)).alias(name) for name in col_names]
