"""The catalogue's input tables: one Parquet file or folder each, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SCHEMAS = {
    "shop_categories": "cat_id bigint, parent_cat_id bigint, shop_id bigint, cat_name string",
    "category_lines": (
        "file_name string, byte_offset bigint, exported_at timestamp, arrived_at timestamp, line_text string"
    ),
    "category_files": "file_name string, file_bytes binary",
    "commodity_records": (
        "file_name string, record_key bigint, exported_at timestamp, arrived_at timestamp, record_text string"
    ),
    "text_lines": "file_name string, byte_offset bigint, line_text string",
    "name_tallies": "cat_name string, tally int",
    "shop_labels": "shop_id bigint, trade string",
    "skip_patterns": "pattern_no bigint, file_name string, regex string",
    "segment_words": "word string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_table_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder or glob, using the schema of ``table``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(path)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark silently skips files last modified more than a week before the latest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
