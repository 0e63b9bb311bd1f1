"""Attribute path aggregations and field profiling for wide commodity records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    count,
    count_distinct,
    grouping_id,
    lag,
    length,
    posexplode,
    split,
)

from shelfmill.operators.concatenation import concatenate
from shelfmill.operators.ranking import count_by, most_frequent
from shelfmill.operators.skew import skew_join, repartition_if_small
from shelfmill.plans.records import (
    COMMODITY_SEPARATOR,
    CATEGORY_KEY_LAYOUT,
    commodity_records,
)
from shelfmill.sources.scratch import materialize

_LEVELS = ("level_1", "level_2", "level_3")


def paths_by_commodity(paths: DataFrame) -> DataFrame:
    """Sort and concatenate materialized ``paths`` per commodity into ``(commodity_id, part_no, parts, paths)`` parts."""
    concatenated = concatenate(
        paths.filter("commodity_id IS NOT NULL"), "commodity_id", "path"
    )
    return concatenated.selectExpr("commodity_id", "part_no", "parts", "path AS paths")


def most_frequent_paths(names: DataFrame, records: DataFrame) -> DataFrame:
    """Return the distinct commodity count and the most frequent path for each ``clean_name``."""
    join_keys = list(CATEGORY_KEY_LAYOUT)
    category_paths = (
        commodity_records(records, CATEGORY_KEY_LAYOUT)
        .select(*join_keys, "commodity_id", "path")
        .dropna()
        .distinct()
    )
    category_names = materialize(names.select(*join_keys, "clean_name").distinct())
    name_paths = materialize(
        skew_join(materialize(category_paths), category_names, join_keys)
        .drop(*join_keys)
        .distinct()
    )
    totals = name_paths.groupBy("clean_name").agg(
        count_distinct("commodity_id").alias("commodities")
    )
    top_paths = (
        count_by(name_paths, "clean_name", "path")
        .groupBy("clean_name")
        .agg(
            most_frequent("path", "cnt").alias("usual_path"),
            F.max("cnt").alias("path_commodities"),
        )
    )
    return totals.join(top_paths, "clean_name")


def path_rollup(records: DataFrame) -> DataFrame:
    """Count records and distinct commodities at each path ``depth``. Depth 0 is the grand total."""
    record_counts = count_by(commodity_records(records), *_LEVELS, "commodity_id")
    totals = record_counts.rollup(*_LEVELS).agg(
        (len(_LEVELS) - bit_count(grouping_id())).alias("depth"),
        F.sum("cnt").alias("records"),
        count_distinct("commodity_id").alias("commodities"),
    )
    return totals.fillna("", _LEVELS).select(
        "depth", *_LEVELS, "records", "commodities"
    )


def count_path_transitions(records: DataFrame) -> DataFrame:
    """Count occurrences and distinct commodities for each path transition between exports.

    Records are first deduplicated per commodity and export, keeping the last path in code point order, so the
    size of a window partition is bounded by the number of exports.
    """
    exports = (
        commodity_records(records)
        .groupBy("commodity_id", "exported_at")
        .agg(F.max("path").alias("new_path"))
    )
    export_window = Window.partitionBy("commodity_id").orderBy("exported_at")
    return (
        exports.withColumn("old_path", lag("new_path").over(export_window))
        .filter("old_path != new_path")
        .groupBy("old_path", "new_path")
        .agg(
            count("*").alias("moves"),
            count_distinct("commodity_id").alias("commodities"),
        )
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile the non-empty values at each field position: count, distinct count, mode and maximum length."""
    field_values = repartition_if_small(records).select(
        posexplode(split("record_text", COMMODITY_SEPARATOR)).alias("field_no", "value")
    )
    return (
        count_by(field_values.filter("value != ''"), "field_no", "value")
        .groupBy("field_no")
        .agg(
            F.sum("cnt").alias("filled"),
            count("*").alias("distinct_values"),
            most_frequent("value", "cnt").alias("top_value"),
            F.max("cnt").alias("top_cnt"),
            F.max(length("value")).alias("max_length"),
        )
    )
