"""Data quality checks for the dump files, the stored catalogue and the noise patterns."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    length,
    lit,
    nullif,
    posexplode_outer,
    struct,
    when,
)

from shelfmill.functions.text import (
    SYMBOL_RUN,
    find_all,
    matches_any,
    pattern_removal_stages,
    split_on_whitespace,
    trim_controls,
)
from shelfmill.operators.ranking import count_by, most_frequent
from shelfmill.operators.skew import skew_join, repartition_if_small
from shelfmill.operators.vectors import fingerprint
from shelfmill.plans.records import (
    CATEGORY_FIELD_COUNT,
    is_accepted,
    parse_category_lines,
)
from shelfmill.sources.scratch import materialize


def audit_input_files(lines: DataFrame) -> DataFrame:
    """Count the lines in each dump file that jobs would read, accept, silently drop, or fail on in strict mode."""
    field_count = col("field_count")
    accepted = field_count == CATEGORY_FIELD_COUNT
    return (
        parse_category_lines(lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("lines_read"),
            count_if(col("line_text").isNull()).alias("null_lines"),
            count_if(field_count < CATEGORY_FIELD_COUNT).alias("too_few_fields"),
            count_if(field_count > CATEGORY_FIELD_COUNT).alias("too_many_fields"),
            count_if(accepted).alias("accepted"),
            count_if(accepted & col("shop_id").isNull()).alias("bad_shop_ids"),
            count_if(accepted & (col("cat_name") == "")).alias("empty_names"),
            F.sum(coalesce(array_size(split_on_whitespace("line_text")), lit(0))).alias(
                "tokens"
            ),
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find dump files that duplicate an earlier arrival line for line. These files inflate the name counts."""
    files = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"),
        count("*").alias("line_count"),
        fingerprint("byte_offset", "line_text").alias("content"),
    )
    files = materialize(files)
    originals = files.groupBy("content").agg(
        F.min(struct("arrived_at", "file_name"))["file_name"].alias("original")
    )
    duplicates = skew_join(files, originals, ["content"]).filter(
        "file_name != original"
    )
    return duplicates.select("file_name", "original", "line_count")


def find_id_conflicts(categories: DataFrame) -> DataFrame:
    """Report how the rows of each duplicated ``cat_id`` differ. One distinct row means exact duplicates."""
    # Duplicate ids are rare, so prefilter with a cheap count before computing the four distinct counts.
    duplicate_ids = count_by(categories, "cat_id").filter("cnt > 1").select("cat_id")
    return (
        skew_join(categories, duplicate_ids, ["cat_id"], "semi")
        .groupBy("cat_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct("parent_cat_id", "shop_id", "cat_name")).alias(
                "distinct_rows"
            ),
            count_distinct("shop_id").alias("shops"),
            count_distinct("parent_cat_id").alias("parents"),
            count_distinct("cat_name").alias("names"),
        )
    )


def profile_shops(categories: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Profile each shop with counts of its categories, root categories, and blank or noisy names."""
    name = col("name")
    trimmed = repartition_if_small(categories.filter("shop_id IS NOT NULL")).withColumn(
        "name", nullif(trim_controls("cat_name"), lit(""))
    )
    return (
        trimmed.withColumn("noisy", matches_any(name, patterns))
        .groupBy("shop_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("cat_id").alias("categories"),
            count_distinct(when(col("parent_cat_id") == 0, col("cat_id"))).alias(
                "roots"
            ),
            count_if(name.isNull()).alias("blank_rows"),
            count_distinct(name).alias("distinct_names"),
            count_if("noisy").alias("noisy_rows"),
            coalesce(F.max(length(name)), lit(0)).alias("longest_name"),
        )
    )


def measure_pattern_impact(
    lines: DataFrame, pattern_numbers: Mapping[str, int]
) -> DataFrame:
    """Apply the patterns in order and measure the characters removed and accepted lines lost or gained by each.

    ``pattern_numbers`` maps the patterns, in order, to their ``pattern_no``. The input is scanned once.
    """
    patterns = list(pattern_numbers)
    text = col("line_text")
    stages = (
        repartition_if_small(lines)
        .filter(matches_any(text, patterns))
        .select(pattern_removal_stages(text, patterns).alias("stages"))
    )
    changes = (
        stages.select("stages", posexplode_outer("stages").alias("turn", "before"))
        .select("turn", "before", get("stages", col("turn") + 1).alias("after"))
        .filter("before != after")
    )
    accepted_before = is_accepted(col("before"))
    accepted_after = is_accepted(col("after"))
    impact = changes.groupBy("turn").agg(
        count("*").alias("lines_changed"),
        F.sum(length("before") - length("after")).alias("chars_removed"),
        count_if(accepted_before & ~accepted_after).alias("lines_lost"),
        count_if(~accepted_before & accepted_after).alias("lines_gained"),
    )
    pattern_table = pa.table(
        {
            "turn": pa.array(range(len(patterns)), pa.int32()),
            "pattern_no": pa.array(pattern_numbers.values(), pa.int64()),
            "regex": pa.array(patterns, pa.string()),
        }
    )
    return (
        lines.sparkSession.createDataFrame(pattern_table)
        .join(impact, "turn", "left")
        .drop("turn")
        .fillna(0)
    )


def find_residual_noise(names: DataFrame) -> DataFrame:
    """Count the symbol sequences remaining in ``clean_name``, as candidates for new noise patterns."""
    symbol_runs = names.select(
        "shop_id", explode(find_all("clean_name", SYMBOL_RUN)).alias("noise")
    )
    return symbol_runs.groupBy("noise").agg(
        count("*").alias("occurrences"), count_distinct("shop_id").alias("shops")
    )


def find_spelling_variants(names: DataFrame) -> DataFrame:
    """Return row, shop and raw spelling counts for each ``clean_name``, along with its most frequent spelling."""
    by_spelling_or_shop = names.groupingSets(
        [["clean_name", "cat_name"], ["clean_name", "shop_id"]],
        "clean_name",
        "cat_name",
        "shop_id",
    ).agg(count("*").alias("cnt"))
    return by_spelling_or_shop.groupBy("clean_name").agg(
        F.sum(when(col("cat_name").isNotNull(), col("cnt"))).alias("row_count"),
        count("shop_id").alias("shops"),
        count("cat_name").alias("spellings"),
        most_frequent("cat_name", "cnt").alias("usual_spelling"),
    )
