"""The four core jobs, which read input files and write sorted text output.

Each job fails if the output path exists, publishes its output atomically, and cleans up its intermediate data.
It reads its input once, writes one line per key regardless of size, and returns the counters ``rows_read``,
``accepted`` and ``rows_written``. The counters and any ``note`` metadata are stored with the output.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from shelfmill.operators.concatenation import with_text_sample
from shelfmill.operators.segmentation import Segmenter, chosen_segmenter
from shelfmill.operators.skew import SAMPLED
from shelfmill.plans.cleaning import CleaningConfig
from shelfmill.plans.commodities import paths_by_commodity
from shelfmill.plans.documents import documents, extract_line_phrases
from shelfmill.plans.names import count_names_and_dropped_lines
from shelfmill.plans.records import parse_commodity_paths
from shelfmill.plans.words import count_words_and_lines
from shelfmill.sources.filesystem import FileSystem
from shelfmill.sources.patterns import read_pattern_files
from shelfmill.sources.scratch import (
    materialize_with_metrics,
    scratch_scope,
    write_table,
)
from shelfmill.sources.sequence_files import read_sequence_files
from shelfmill.sources.text_files import read_lines, text_output

log = logging.getLogger(__name__)


def rank_names(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    case_sensitive: bool = True,
    pattern_files: Sequence[str] = (),
    single_file: bool = True,
    note: Mapping | None = None,
) -> dict[str, int]:
    """Write ``cnt TAB value`` for every category name in the dump files, sorted by ascending count."""
    cleaning = CleaningConfig(read_pattern_files(spark, pattern_files), case_sensitive)
    has_name = col("value").isNotNull()
    counters = {
        "rows_read": F.sum("cnt"),
        "accepted": F.sum(when(has_name, col("cnt"))),
    }
    write_options = {"shards": 1} if single_file else {"total_order": True}
    with text_output(spark, output, note) as sink:
        counts = count_names_and_dropped_lines(read_lines(spark, source), cleaning)
        sink.write_pairs(
            counts,
            "cnt",
            "value",
            then_by=["value"],
            only=has_name,
            counters=counters,
            **write_options,
        )
    return sink.counters


def build_shop_documents(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    case_sensitive: bool = True,
    pattern_files: Sequence[str] = (),
    segment: bool = True,
    segmenter: Segmenter | None = None,
    strict: bool = False,
    shards: int | None = 3,
    note: Mapping | None = None,
) -> dict[str, int]:
    """Write ``shop_id TAB words`` for every shop in the dump files.

    Names are tokenized by ``segmenter``, by Unicode script if none is given, or on whitespace if ``segment`` is false.
    Names that fail segmentation are kept whole and counted as ``uncut``. ``strict`` fails the job on an invalid shop
    id. ``shards=None`` lets Spark choose the output partitioning, which avoids a shuffle.
    """
    cleaning = CleaningConfig(read_pattern_files(spark, pattern_files), case_sensitive)
    with text_output(spark, output, note) as sink, scratch_scope(spark):
        phrases = extract_line_phrases(
            read_lines(spark, source),
            cleaning,
            chosen_segmenter(segment, segmenter),
            strict,
        )
        materialized, metrics = _materialize_and_count(
            phrases, "shop_id", "phrase", uncut=count("failed_text")
        )
        sink.add(metrics)
        sink.write_pieces(documents(materialized), "shop_id", "words", shards)
    if metrics["uncut"]:
        log.warning("the segmenter failed on %(uncut)d of %(accepted)d names", metrics)
    return sink.counters


def extract_commodity_paths(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    strict: bool = False,
    shards: int | None = None,
    table: str | None = None,
    note: Mapping | None = None,
) -> dict[str, int]:
    """Write ``commodity_id TAB paths`` for every commodity in SequenceFiles of wide records.

    ``strict`` fails the job on an invalid id or a record with too few fields. Text output cannot preserve line breaks
    within a path; pass ``table`` to also write the unmodified chunks there as Parquet.
    """
    with text_output(spark, output, note) as sink, scratch_scope(spark):
        records = read_sequence_files(spark, source).select(
            col("value").alias("record_text")
        )
        parsed, metrics = _materialize_and_count(
            parse_commodity_paths(records, strict), "commodity_id", "path"
        )
        sink.add(metrics)
        if table is None:
            sink.write_pieces(
                paths_by_commodity(parsed), "commodity_id", "paths", shards
            )
        else:
            with FileSystem(spark, table).publish(table) as staging_path:
                sink.write_pieces(
                    write_table(paths_by_commodity(parsed), staging_path),
                    "commodity_id",
                    "paths",
                    shards,
                )
    return sink.counters


def count_words(
    spark: SparkSession,
    source: str,
    output: str,
    *,
    case_sensitive: bool = True,
    pattern_files: Sequence[str] = (),
    shards: int | None = None,
    note: Mapping | None = None,
) -> dict[str, int]:
    """Write ``word TAB cnt`` for each whitespace-separated word in text files. ``accepted`` counts words, not lines."""
    cleaning = CleaningConfig(read_pattern_files(spark, pattern_files), case_sensitive)
    is_word = col("word").isNotNull()
    counters = {
        "rows_read": F.sum(when(~is_word, col("cnt"))),
        "accepted": F.sum(when(is_word, col("cnt"))),
    }
    with text_output(spark, output, note) as sink:
        counts = count_words_and_lines(read_lines(spark, source), cleaning)
        sink.write_pairs(
            counts, "word", "cnt", shards=shards, only=is_word, counters=counters
        )
    return sink.counters


def _materialize_and_count(
    df: DataFrame, key: str, value: str, **extra_metrics
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize parsed rows and collect row counts during the write. Rejected rows have a null ``key``.

    The same pass draws the sample used to detect skewed keys with a large amount of ``value`` text to concatenate.
    """
    sampled = with_text_sample(df, value)
    return materialize_with_metrics(
        sampled,
        apart=SAMPLED,
        rows_read=count("*"),
        accepted=count(key),
        **extra_metrics,
    )
