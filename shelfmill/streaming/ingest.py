"""Streaming ingestion that deduplicates records and appends each one when it is first seen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from shelfmill.jobs.loading import CATEGORY_QUARANTINE
from shelfmill.plans.records import check_category_lines, commodity_records
from shelfmill.sources.store import Transaction, Store, Table
from shelfmill.streaming.sink import commit_batches

NEW_PATHS = Table("new_paths", "commodity_id bigint, path string")
DISTINCT_RECORDS = Table(
    "distinct_records",
    "exported_at timestamp, cat_id bigint, parent_cat_id bigint, shop_id int, cat_name string",
)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    Uses an aggregation because it combines duplicates before the shuffle, whereas ``dropDuplicates`` would send
    them all to one task. A row is new if only one batch has seen it; replayed batches keep their timestamp.
    There is no watermark, so arbitrarily late duplicates are detected and the state grows with the output.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def announce_paths(
    records: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each commodity's paths to ``NEW_PATHS`` as they are first seen. Invalid records are skipped."""
    new_paths_df = deduplicate_stream(
        commodity_records(records).select("commodity_id", "path")
    )
    return commit_batches(
        new_paths_df,
        store,
        lambda txn, batch_df: txn.append(NEW_PATHS, batch_df),
        every,
    )


def ingest_categories(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append new records to ``DISTINCT_RECORDS`` and invalid lines to ``CATEGORY_QUARANTINE``.

    Records are deduplicated by export time and field values across all files, and invalid lines by their origin.
    """
    is_valid = col("reject_reason").isNull()
    dedup_keys_df = check_category_lines(lines).select(
        *(when(is_valid, col(name)).alias(name) for name in DISTINCT_RECORDS.columns),
        *(
            when(~is_valid, col(name)).alias(name)
            for name in CATEGORY_QUARANTINE.columns
        ),
    )

    def route_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append_either(batch_df, is_valid, DISTINCT_RECORDS, CATEGORY_QUARANTINE)

    return commit_batches(deduplicate_stream(dedup_keys_df), store, route_batch, every)
