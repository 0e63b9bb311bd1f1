"""Exports of the stored catalogue. Each query reads its output files back and returns them as a DataFrame."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.jobs import exports
from shelfmill.queries import sql
from shelfmill.sources.scratch import scratch_path
from shelfmill.sources.tables import read_table


def export_name_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the catalogue's name counts as SequenceFiles for downstream cluster jobs."""
    categories = read_table(spark, data_dir, "shop_categories")
    return exports.export_name_counts(
        categories, output or scratch_path(spark, "name-counts")
    )


EXPORT_NAME_COUNTS_SQL = f"""
SELECT {sql.trim("cat_name")} AS value, CAST(count(*) AS INTEGER) AS cnt
FROM shop_categories WHERE cat_name IS NOT NULL GROUP BY ALL
"""


def export_categories_sharded(
    spark: SparkSession, data_dir: str, output: str | None = None, shards: int = 8
) -> DataFrame:
    """Write (shop, name) pairs as text shards, partitioned and sorted by shop."""
    categories = read_table(spark, data_dir, "shop_categories")
    return exports.export_category_shards(
        categories, output or scratch_path(spark, "shards"), shards
    )


EXPORT_CATEGORIES_SHARDED_SQL = r"""
SELECT CAST((shop_id & 2147483647) % 8 AS INTEGER) AS shard, shop_id,
    regexp_replace(coalesce(cat_name, ''), '[\r\n]', ' ', 'g') AS value
FROM shop_categories WHERE shop_id IS NOT NULL
"""
