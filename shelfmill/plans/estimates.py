"""Sketches and samples for profiling the data before running the full jobs."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    octet_length,
    spark_partition_id,
    xxhash64,
)

from shelfmill.functions.dates import utc_date
from shelfmill.operators.ranking import count_by, top_per_group
from shelfmill.plans.records import accepted_lines, shop_lines

# Number of intermediate groups used to merge per-partition sketches before the final merge.
_MERGE_GROUPS = 256

# The error of a frequent-items sketch with m counters is at most 3.5 / m of the total item count.
_SKETCH_ERROR_FACTOR = 3.5

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def estimate_frequent_names(lines: DataFrame, min_share: float) -> DataFrame:
    """Find all names on more than ``min_share`` of accepted lines, excluding any below half that share.

    Memory usage depends on ``min_share``, not on name cardinality. The count error is at most
    ``min_share / 4`` of the total line count.
    """
    num_counters = math.ceil(_SKETCH_ERROR_FACTOR / (min_share / 4))
    partial_sketches = (
        accepted_lines(lines)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(cat_name, {num_counters}) AS sketch"),
            count("*").alias("lines"),
        )
    )
    # Group by a constant so empty input returns no rows; a global aggregate would return an unusable sketch.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("lines").alias("total_lines"),
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    estimates = merged.selectExpr(
        f"inline({top_k_expr}) AS (value, est_cnt)", "total_lines"
    )
    return estimates.filter(col("est_cnt") >= col("total_lines") * (0.75 * min_share))


def estimate_distinct_names_and_shops(lines: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of names and shops by export day.

    Cumulative counts merge the daily sketches, so the input is scanned once and the window has one row per day.
    """
    # Hash names first because the sketch ignores empty strings.
    daily_sketches = (
        shop_lines(lines)
        .groupBy(utc_date("exported_at").alias("export_day"))
        .agg(
            count("*").alias("kept_lines"),
            hll_sketch_agg(xxhash64("cat_name"), _HLL_PRECISION).alias("names"),
            hll_sketch_agg("shop_id", _HLL_PRECISION).alias("shops"),
        )
    )
    cumulative_window = Window.orderBy("export_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sketch_cols = ("names", "shops")
    return daily_sketches.select(
        "export_day",
        "kept_lines",
        *(hll_sketch_estimate(name).alias(name) for name in sketch_cols),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ),
    )


def size_quantiles(categories: DataFrame, permilles: Sequence[int]) -> DataFrame:
    """Compute quantiles of bytes per name, rows per shop and bytes per shop. Permille 1000 is the maximum.

    Non-negative integers that sum to ``n`` have at most ``sqrt(2n) + 1`` distinct values. A histogram is
    therefore as small as a quantile sketch, merges in parallel, and is exact.
    """
    name_sizes = categories.select(
        "shop_id", octet_length("cat_name").cast("bigint").alias("size")
    ).dropna()
    shop_sizes = name_sizes.groupBy("shop_id").agg(
        count("*").alias("row_count"), F.sum("size").alias("bytes")
    )
    sizes = name_sizes.selectExpr("'name_bytes' AS measure", "size").union(
        shop_sizes.selectExpr("stack(2, 'shop_rows', row_count, 'shop_bytes', bytes)")
    )
    measure_window = Window.partitionBy("measure")
    positions = {
        "n": F.sum("cnt").over(measure_window),
        "last": F.sum("cnt").over(measure_window.orderBy("size")),
    }
    return (
        count_by(sizes, "measure", "size")
        .withColumns(positions)
        .withColumn("permille", explode(lit(list(permilles))))
        .filter("(n * permille + 999) DIV 1000 BETWEEN last - cnt + 1 AND last")
        .selectExpr("measure", "permille", "n", "size AS estimate")
    )


def sample_by_shop(lines: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample ``n`` lines per shop uniformly without replacement, or all lines if the shop has fewer.

    Lines are ordered by a hash of the seed, file name and byte offset, so the sample is independent of partitioning.
    """
    valid_lines = shop_lines(lines).select(
        "shop_id", "file_name", "byte_offset", "line_text"
    )
    sample_key = xxhash64(lit(seed), "file_name", "byte_offset")
    sampled = top_per_group(
        valid_lines, ["shop_id"], [sample_key, "file_name", "byte_offset"], n
    )
    line_counts = valid_lines.groupBy("shop_id").agg(count("*").alias("shop_lines"))
    return sampled.join(line_counts, "shop_id").select(
        "shop_id",
        col("place").alias("draw_no"),
        "shop_lines",
        "file_name",
        "byte_offset",
        "line_text",
    )
