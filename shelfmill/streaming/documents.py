"""Shop documents built incrementally from a stream of category lines.

Each micro-batch appends only its own phrases, so its cost is independent of the data already stored. Documents are
assembled at read time.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from shelfmill.operators.ranking import count_by, sum_by
from shelfmill.operators.segmentation import Segmenter
from shelfmill.plans.cleaning import CleaningConfig
from shelfmill.plans.documents import documents, extract_line_phrases
from shelfmill.sources.scratch import materialize_with_metrics
from shelfmill.sources.store import Transaction, Store, Table
from shelfmill.streaming.sink import commit_batches

log = logging.getLogger(__name__)

PHRASES = Table("phrases", "shop_id int, phrase string")
FAILURES = Table(
    "failures",
    "failed_text string, shop_id int, cnt bigint",
    lambda df: sum_by(df, "failed_text", "shop_id"),
)


def keep_documents(
    lines: DataFrame,
    store: Store,
    cleaning: CleaningConfig,
    segmenter: Segmenter,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``PHRASES`` from a stream of category lines and record segmentation failures in ``FAILURES``.

    Names that fail segmentation contribute no words. Phrases are stored in a table rather than in streaming state,
    where a large shop would overload a single task.
    """

    def append_batch(txn: Transaction, batch_df: DataFrame) -> None:
        accepted_df = extract_line_phrases(batch_df, cleaning, segmenter).filter(
            "shop_id IS NOT NULL"
        )
        phrases, metrics = materialize_with_metrics(
            accepted_df, accepted=count("*"), uncut=count("failed_text")
        )
        output_df = phrases.withColumn(
            "phrase", expr("if(failed_text IS NULL, phrase, '')")
        )
        txn.append(PHRASES, output_df.sortWithinPartitions("shop_id", "phrase"))
        if metrics["uncut"]:
            log.warning(
                "the segmenter failed on %(uncut)d of %(accepted)d names", metrics
            )
            txn.append(
                FAILURES,
                count_by(phrases.dropna(), "failed_text", "shop_id"),
                folded=True,
            )

    return commit_batches(lines.select("line_text"), store, append_batch, every)


def read_documents(store: Store, shop_filter: Column | str = "true") -> DataFrame:
    """Return the current documents as chunks. A filter on ``shop_id`` is pushed down to the scan."""
    return documents(store.read(PHRASES).filter(shop_filter))


def read_failures(store: Store) -> DataFrame:
    """Return ``(failed_text, uncut_lines, shops)`` for each text that has failed segmentation so far."""
    aggregates = F.sum("cnt").alias("uncut_lines"), count("*").alias("shops")
    return store.read(FAILURES).groupBy("failed_text").agg(*aggregates)


def read_counters(store: Store) -> dict[str, int]:
    """Return cumulative counts of ``accepted`` lines and the subset that failed segmentation (``uncut``)."""
    snapshot = store.snapshot()
    failure_count = snapshot.read(FAILURES).agg(F.sum("cnt")).first()[0]
    return {"accepted": snapshot.read(PHRASES).count(), "uncut": failure_count or 0}
