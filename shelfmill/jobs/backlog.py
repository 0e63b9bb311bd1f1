"""Splitting a backlog of files into batches."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from shelfmill.operators.skew import skew_join
from shelfmill.sources.scratch import materialize


class FileBatch(NamedTuple):
    """The ``rows`` of a batch of whole files, plus a materialized list of the ``files`` to avoid scanning for names."""

    rows: DataFrame
    files: DataFrame


def split_into_file_batches(
    df: DataFrame, max_batches: int, order_by: str = "arrived_at"
) -> list[FileBatch]:
    """Split rows into at most ``max_batches`` batches of whole files, ordered by each file's minimum ``order_by``.

    Each batch's file name range is pushed down to the scan. If rows are clustered by file and file names are
    date-stamped, each batch therefore reads little more than its own part of the table.
    """
    file_order = df.groupBy("file_name").agg(F.min(order_by).alias("first"))
    batched = file_order.repartitionByRange(
        max_batches, "first", "file_name"
    ).withColumn("delivery", spark_partition_id())
    files = materialize(batched)

    def build_batch(batch_id: int, min_file_name: str, max_file_name: str) -> FileBatch:
        batch_files = files.filter(col("delivery") == batch_id).select("file_name")
        rows_in_range = df.filter(
            col("file_name").between(min_file_name, max_file_name)
        )
        return FileBatch(
            skew_join(rows_in_range, batch_files, ["file_name"], "semi"), batch_files
        )

    ranges = (
        files.groupBy("delivery").agg(F.min("file_name"), F.max("file_name")).collect()
    )
    return [build_batch(*bounds) for bounds in sorted(ranges)]
