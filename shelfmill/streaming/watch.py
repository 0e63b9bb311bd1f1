"""Shared entry point for all streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfmill.operators.segmentation import Segmenter, chosen_segmenter
from shelfmill.plans.cleaning import CleaningConfig
from shelfmill.sources.patterns import read_pattern_files
from shelfmill.sources.store import Store
from shelfmill.sources.tables import read_table_stream
from shelfmill.sources.text_files import read_lines_stream
from shelfmill.streaming import counts, documents, ingest

_TEXT_STREAMS = {
    "name-counts": counts.keep_name_counts,
    "word-counts": counts.keep_word_counts,
    "shop-documents": documents.keep_documents,
}

# These streams need more than the line text, so they read Parquet files with the named table's schema.
_TABLE_STREAMS = {
    "input-monitor": (counts.monitor_input, "category_lines"),
    "category-ingest": (ingest.ingest_categories, "category_lines"),
    "new-paths": (ingest.announce_paths, "commodity_records"),
}

STREAMS = [*_TEXT_STREAMS, *_TABLE_STREAMS]


def watch(
    spark: SparkSession,
    stream: str,
    inbox: str,
    output: str,
    *,
    every: str | None = None,
    files_per_batch: int | None = None,
    case_sensitive: bool = True,
    pattern_files: Sequence[str] = (),
    segment: bool = True,
    segmenter: Segmenter | None = None,
) -> None:
    """Incrementally update the store at ``output`` from the files that arrive in ``inbox``.

    Runs until stopped if ``every`` sets a trigger interval, and otherwise until all available files are processed.
    The cleaning options apply only to text file streams, and segmentation only to ``shop-documents``.
    """
    store = Store(spark, output)
    if stream in _TABLE_STREAMS:
        start_query, table_name = _TABLE_STREAMS[stream]
        query = start_query(
            read_table_stream(spark, inbox, table_name, files_per_batch),
            store,
            every=every,
        )
    else:
        options = {
            "cleaning": CleaningConfig(
                read_pattern_files(spark, pattern_files), case_sensitive
            )
        }
        if stream == "shop-documents":
            options["segmenter"] = chosen_segmenter(segment, segmenter)
        query = _TEXT_STREAMS[stream](
            read_lines_stream(spark, inbox, files_per_batch),
            store,
            every=every,
            **options,
        )
    query.awaitTermination()
