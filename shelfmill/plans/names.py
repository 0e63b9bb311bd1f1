"""Category name frequencies, rankings and change history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from shelfmill.functions.dates import utc_date
from shelfmill.functions.text import trim_controls
from shelfmill.operators.ranking import (
    count_by,
    last_by,
    number_ranges,
    top_per_group,
    top_rows,
)
from shelfmill.operators.skew import skew_join
from shelfmill.plans.cleaning import NO_CLEANING, CleaningConfig
from shelfmill.plans.records import (
    CATEGORY_FIELD_COUNT,
    accepted_lines,
    category_records,
    parse_category_lines,
)
from shelfmill.sources.scratch import materialize


def name_counts(lines: DataFrame, cleaning: CleaningConfig = NO_CLEANING) -> DataFrame:
    """Count accepted lines per name, returning ``(value, cnt)``."""
    return count_by(
        accepted_lines(cleaning.lines(lines)), col("cat_name").alias("value")
    )


def count_names_and_dropped_lines(
    lines: DataFrame, cleaning: CleaningConfig
) -> DataFrame:
    """Count names as in :func:`name_counts`, and count dropped lines under a null ``value``."""
    name = when(col("field_count") == CATEGORY_FIELD_COUNT, col("cat_name"))
    return count_by(parse_category_lines(cleaning.lines(lines)), name.alias("value"))


def count_catalogue_names(categories: DataFrame) -> DataFrame:
    """Count catalogue rows per trimmed name, returning ``(value, cnt)``."""
    return count_by(
        categories.filter("cat_name IS NOT NULL"),
        trim_controls("cat_name").alias("value"),
    )


def top_names(counts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent values, breaking ties in code point order."""
    return top_rows(counts, [desc("cnt"), "value"], n).select("place", "value", "cnt")


def rank_tallies(partial_counts: DataFrame) -> DataFrame:
    """Sum ``tally`` per ``cat_name`` and assign ``line_no`` in ascending order of frequency."""
    totals = (
        partial_counts.dropna()
        .groupBy(col("cat_name").alias("value"))
        .agg(F.sum("tally").alias("cnt"))
    )
    return number_ranges(totals, ["cnt", "value"], "line_no")


def frequency_coverage(counts: DataFrame) -> DataFrame:
    """For each distinct count, return the number of names at or above it and their share of all lines.

    The window has one row per distinct count, which is at most ``sqrt(2n)`` rows for ``n`` lines.
    """
    histogram = counts.groupBy("cnt").agg(count("*").alias("names"))
    cumulative_window = Window.orderBy(desc("cnt"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_count = F.sum(col("cnt") * col("names"))
    return histogram.select(
        "cnt",
        "names",
        F.sum("names").over(cumulative_window).alias("names_at_least"),
        (line_count.over(cumulative_window) / line_count.over(total_window)).alias(
            "line_share"
        ),
    )


def daily_leaders(lines: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent names per export day, with each name's rank on the previous day.

    The previous rank may be far outside the top ``n``. Counting higher-ranked names avoids sorting a full day.
    """
    keys = utc_date("exported_at").alias("export_day"), col("cat_name").alias("value")
    counts = materialize(count_by(accepted_lines(lines), *keys))
    daily_top = materialize(
        top_per_group(counts, ["export_day"], [desc("cnt"), "value"], n)
    )

    sort_key = struct((-col("cnt")).alias("rarity"), "value").alias("standing")
    previous_day = counts.select(
        date_add("export_day", 1).alias("export_day"), "value", sort_key
    )
    target_sort_keys = (
        previous_day.join(daily_top, ["export_day", "value"], "semi")
        .groupBy("export_day")
        .agg(collect_list("standing").alias("leaders"))
    )
    previous_ranks = (
        skew_join(previous_day, materialize(target_sort_keys), ["export_day"])
        .withColumn("leader", explode("leaders"))
        .filter("standing <= leader")
        .groupBy("export_day", "leader.value")
        .agg(count("*").alias("previous_place"))
    )
    joined = daily_top.join(previous_ranks, ["export_day", "value"], "left")
    return joined.select("export_day", "place", "value", "cnt", "previous_place")


def build_name_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of category names. The current version has a null ``valid_to``.

    Lines are first deduplicated per category and export, so the size of a window partition is bounded by the
    number of exports, regardless of how many duplicates the input has.
    """
    keys = ["shop_id", "cat_id", "exported_at"]
    order_by = ["file_name", "byte_offset"]
    exports = last_by(
        category_records(lines).select(*keys, *order_by, "cat_name"), keys, order_by
    )
    export_window = Window.partitionBy("shop_id", "cat_id").orderBy("exported_at")
    name_changed = ~col("cat_name").eqNullSafe(lag("cat_name").over(export_window))
    return (
        exports.withColumn("renamed", name_changed)
        .filter("renamed")
        .select(
            "shop_id",
            "cat_id",
            row_number().over(export_window).alias("version_no"),
            "cat_name",
            col("exported_at").alias("valid_from"),
            lead("exported_at").over(export_window).alias("valid_to"),
        )
    )
