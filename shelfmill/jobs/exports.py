"""Exports for downstream systems. Each export fails if the output path exists and returns the data it wrote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfmill.plans.names import rank_tallies, count_catalogue_names
from shelfmill.sources.filesystem import FileSystem
from shelfmill.sources.scratch import materialize, write_table
from shelfmill.sources.sequence_files import read_sequence_files, write_count_pairs
from shelfmill.sources.text_files import read_pairs, text_output, write_pairs


def export_name_counts(categories: DataFrame, output: str) -> DataFrame:
    """Write the catalogue's name counts as SequenceFiles with text keys and 32-bit values."""
    write_count_pairs(count_catalogue_names(categories), output, "value", "cnt")
    return read_sequence_files(categories.sparkSession, output).selectExpr(
        "key AS value", "int(value) AS cnt"
    )


def rank_tally_files(
    spark: SparkSession, source: str, output: str, single_file: bool = False
) -> DataFrame:
    """Sum the name counts in SequenceFiles and write ``cnt TAB value`` lines, globally sorted by ascending count."""
    with text_output(spark, output) as sink:
        counts = read_sequence_files(spark, source).selectExpr(
            "key AS cat_name", "bigint(value) AS tally"
        )
        ranking = rank_tallies(counts)
        sink.write_ranges(ranking, "cnt", "value", "line_no", single_file)
    return ranking.select("line_no", "cnt", "value")


def export_category_shards(
    categories: DataFrame, output: str, shards: int
) -> DataFrame:
    """Write ``shop_id TAB cat_name`` lines to ``shards`` files, partitioned and sorted by shop."""
    pairs = categories.filter("shop_id IS NOT NULL").select("shop_id", "cat_name")
    write_pairs(pairs, output, "shop_id", "cat_name", shards=shards)
    return read_pairs(categories.sparkSession, output).selectExpr(
        "shard", "bigint(key) AS shop_id", "value"
    )


def export_sorted_table(
    df: DataFrame,
    output: str,
    key: str,
    shards: int | None = None,
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Write a Parquet table hash-partitioned by ``key`` and sorted within each file. No key spans multiple files."""
    partitioned = df.repartition(key) if shards is None else df.repartition(shards, key)
    return write_table(partitioned.sortWithinPartitions(key, *then_by), output)


def export_lines(lines: DataFrame, output: str) -> DataFrame:
    """Write ``line_text`` as text files that the core jobs can read."""
    materialized = materialize(lines)
    with FileSystem(lines.sparkSession, output).publish(output) as staging_path:
        materialized.select(col("line_text").alias("value")).write.text(staging_path)
    return materialized
