"""Resumable pipeline that runs all four core jobs."""

import logging
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfmill.jobs import text_jobs
from shelfmill.operators.segmentation import Segmenter, chosen_segmenter
from shelfmill.sources.patterns import read_pattern_files
from shelfmill.sources.text_files import read_counters, read_metadata

log = logging.getLogger(__name__)


def run_catalog_jobs(
    spark: SparkSession,
    categories: str,
    commodities: str,
    texts: str,
    output: str,
    *,
    case_sensitive: bool = True,
    pattern_files: Sequence[str] = (),
    segment: bool = True,
    segmenter: Segmenter | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write each job's output to ``output/<job>`` and report ``(job, rows_read, accepted, rows_written)``.

    Each job's directory is published atomically with its counters and options, so it doubles as a completion
    marker. Rerunning with the same ``output`` runs only the jobs whose directory is missing. Raises ``ValueError``
    if a completed job used different options, since the outputs would be inconsistent.
    """
    cleaning_args = {"case_sensitive": case_sensitive, "pattern_files": pattern_files}
    document_args = {"segment": segment, "segmenter": segmenter, "strict": strict}
    jobs = {
        "name_ranking": partial(
            text_jobs.rank_names, spark, categories, **cleaning_args
        ),
        "shop_documents": partial(
            text_jobs.build_shop_documents,
            spark,
            categories,
            **cleaning_args,
            **document_args,
        ),
        "commodity_paths": partial(
            text_jobs.extract_commodity_paths, spark, commodities, strict=strict
        ),
        "word_counts": partial(text_jobs.count_words, spark, texts, **cleaning_args),
    }
    options = {
        "case_sensitive": case_sensitive,
        "patterns": list(read_pattern_files(spark, pattern_files)),
        "segmenter": str(chosen_segmenter(segment, segmenter)),
        "strict": strict,
    }
    completed = {
        name: counters
        for name in jobs
        if (counters := read_counters(spark, f"{output}/{name}"))
    }
    for name in completed:
        if (previous_options := read_metadata(spark, f"{output}/{name}")) != options:
            raise ValueError(
                f"{output}/{name} was written with other options: {previous_options}, not {options}"
            )
        log.info("%s was finished by an earlier run", name)
    report = [
        {"job": name, **(completed.get(name) or job(f"{output}/{name}", note=options))}
        for name, job in jobs.items()
    ]
    table = pa.Table.from_pylist(report).select(
        ["job", "rows_read", "accepted", "rows_written"]
    )
    return spark.createDataFrame(table)
