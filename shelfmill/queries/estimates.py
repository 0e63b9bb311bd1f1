"""Approximate aggregations and sampling."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.jobs.exports import export_lines
from shelfmill.plans import estimates
from shelfmill.sources.scratch import scratch_path
from shelfmill.sources.tables import read_table


def approx_frequent_names(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate counts for the most frequent category names (heavy hitters) without counting every rare name."""
    return estimates.estimate_frequent_names(
        read_table(spark, data_dir, "category_lines"), min_share
    )


def approx_distinct_names_and_shops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct names and shops in the dumps, per export day and cumulatively."""
    return estimates.estimate_distinct_names_and_shops(
        read_table(spark, data_dir, "category_lines")
    )


def approx_document_size_quantiles(
    spark: SparkSession,
    data_dir: str,
    permilles: tuple[int, ...] = (500, 900, 990, 999, 1000),
) -> DataFrame:
    """Estimate quantiles of name and shop sizes, to detect oversized documents before building them."""
    return estimates.size_quantiles(
        read_table(spark, data_dir, "shop_categories"), permilles
    )


def sample_lines_by_shop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Write a reproducible test sample of raw lines, stratified by shop so that large shops do not dominate."""
    sampled_lines = estimates.sample_by_shop(
        read_table(spark, data_dir, "category_lines"), n, seed
    )
    return export_lines(sampled_lines, output or scratch_path(spark, "sample"))
