"""Incrementally maintained streaming counts.

Each micro-batch is aggregated independently and appended, and the table sums the partial aggregates. This needs
no streaming state or watermark, so late data is always counted and a batch's cost depends only on its own size.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from shelfmill.functions.dates import utc_date
from shelfmill.operators.ranking import sum_by
from shelfmill.plans.cleaning import NO_CLEANING, CleaningConfig
from shelfmill.plans.names import name_counts
from shelfmill.plans.records import is_accepted
from shelfmill.plans.words import count_text_words
from shelfmill.sources.store import Transaction, Store, Table
from shelfmill.streaming.sink import commit_batches


def _aggregate_by_day(rows: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("lines_read", "accepted", "late_lines")
    )
    return rows.groupBy("export_day").agg(
        *sums, F.max("last_arrival").alias("last_arrival")
    )


NAME_COUNTS = Table(
    "name_counts", "value string, cnt bigint", lambda rows: sum_by(rows, "value")
)
WORD_COUNTS = Table(
    "word_counts", "word string, cnt bigint", lambda rows: sum_by(rows, "word")
)
DAILY_INPUT = Table(
    "daily_input",
    "export_day date, lines_read bigint, accepted bigint, late_lines bigint, last_arrival timestamp",
    _aggregate_by_day,
)


def keep_name_counts(
    lines: DataFrame,
    store: Store,
    cleaning: CleaningConfig = NO_CLEANING,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``NAME_COUNTS`` from a stream of category lines."""

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(NAME_COUNTS, name_counts(batch_df, cleaning), folded=True)

    return commit_batches(lines.select("line_text"), store, append_batch, every)


def keep_word_counts(
    lines: DataFrame,
    store: Store,
    cleaning: CleaningConfig = NO_CLEANING,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update ``WORD_COUNTS`` from a stream of text lines."""

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(WORD_COUNTS, count_text_words(batch_df, cleaning), folded=True)

    return commit_batches(lines.select("line_text"), store, append_batch, every)


def monitor_input(
    lines: DataFrame,
    store: Store,
    late_after: timedelta = timedelta(hours=24),
    every: str | None = None,
) -> StreamingQuery:
    """Update ``DAILY_INPUT`` with counts of read, accepted and late category lines by UTC export date."""
    delay_micros = unix_micros("arrived_at") - unix_micros("exported_at")
    metrics_df = lines.select(
        utc_date("exported_at").alias("export_day"),
        lit(1).alias("lines_read"),
        when(is_accepted(col("line_text")), 1).otherwise(0).alias("accepted"),
        (delay_micros > late_after // timedelta(microseconds=1))
        .cast("int")
        .alias("late_lines"),
        col("arrived_at").alias("last_arrival"),
    )
    return commit_batches(
        metrics_df,
        store,
        lambda txn, batch_df: txn.append(DAILY_INPUT, batch_df),
        every,
    )
