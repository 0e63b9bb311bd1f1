"""Streaming jobs match their batch counterparts regardless of micro-batch boundaries, input order or restarts."""

import os
import time
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmill import cli
from shelfmill.jobs.loading import CATEGORY_QUARANTINE
from shelfmill.operators.segmentation import ExternalSegmenter
from shelfmill.plans.cleaning import CleaningConfig
from shelfmill.plans.documents import documents, extract_line_phrases
from shelfmill.plans.records import check_category_lines, commodity_records, shop_lines
from shelfmill.queries.catalogue import Catalogue
from shelfmill.sources.store import Transaction
from shelfmill.sources.tables import read_table_stream
from shelfmill.sources.text_files import read_lines_stream
from shelfmill.streaming import counts, ingest
from shelfmill.streaming.documents import (
    keep_documents,
    read_counters,
    read_documents,
    read_failures,
)
from tests import brute_force
from tests.support import (
    collect_multiset,
    count_written_rows,
    read_table_rows,
    arrow_to_tuples,
)


@pytest.fixture(scope="module")
def catalogue(spark, folders) -> Catalogue:
    return Catalogue(spark, folders["odd"])


@pytest.fixture
def replay(spark, catalogue, store, configure, tmp_path, monkeypatch):
    """Stream a table in three micro-batches, failing once just before and once just after the second commit."""
    configure({"spark.sql.shuffle.partitions": 2})
    original_commit = Transaction.commit
    pending_failures = ["after", "before"]

    def flaky_commit(txn):
        failure_point = pending_failures.pop() if txn.batch == 1 else None
        if failure_point != "before":
            original_commit(txn)
        if failure_point:
            raise OSError("stopped on purpose")

    def run(job, source_table, *args):
        arrow_table = pq.read_table(f"{catalogue.data_dir}/{source_table}.parquet")
        (tmp_path / "inbox").mkdir()
        for i in range(3):
            pq.write_table(arrow_table[i::3], tmp_path / "inbox" / f"{i}.parquet")
        stream = read_table_stream(
            spark, f"{tmp_path}/inbox", source_table, files_per_batch=1
        )
        while pending_failures:
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job(stream, store, *args).awaitTermination()
        job(stream, store, *args).awaitTermination()
        assert store.snapshot().version == 3

    monkeypatch.setattr(Transaction, "commit", flaky_commit)
    return run


def test_name_counts(catalogue, store, replay):
    replay(counts.keep_name_counts, "category_lines")
    name_counts = Counter(
        row["name"]
        for row in brute_force.accepted(
            read_table_rows(catalogue.data_dir, "category_lines")
        )
    )
    assert collect_multiset(store.read(counts.NAME_COUNTS)) == Counter(
        name_counts.items()
    )


def test_word_counts_are_readable_while_stream_is_running(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    lines = read_lines_stream(spark, f"{tmp_path}/inbox")
    query = counts.keep_word_counts(
        lines, store, CleaningConfig(case_sensitive=False), every="50 milliseconds"
    )
    try:
        for text, expected in [
            ("a A b", {"a": 2, "b": 1}),
            ("B c", {"a": 2, "b": 2, "c": 1}),
        ]:
            (tmp_path / "draft").write_text(text)
            (tmp_path / "draft").rename(tmp_path / "inbox" / text)
            query.processAllAvailable()
            assert dict(store.read(counts.WORD_COUNTS).collect()) == expected
    finally:
        query.stop()


def test_late_file_with_old_mtime_is_ingested(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    for word, age in [("fresh", timedelta()), ("stale", timedelta(days=400))]:
        (tmp_path / "inbox" / word).write_text(word)
        os.utime(tmp_path / "inbox" / word, (0, time.time() - age.total_seconds()))
        counts.keep_word_counts(
            read_lines_stream(spark, f"{tmp_path}/inbox"), store
        ).awaitTermination()
    assert dict(store.read(counts.WORD_COUNTS).collect()) == {"fresh": 1, "stale": 1}


def test_store_with_missing_checkpoint_is_rejected(spark, store, tmp_path):
    txn = store.begin()
    txn.batch = 4
    txn.commit()
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        counts.keep_word_counts(read_lines_stream(spark, str(tmp_path)), store).stop()


def test_late_lines_are_counted_by_export_date(catalogue, store, replay):
    replay(counts.monitor_input, "category_lines")
    lines = read_table_rows(catalogue.data_dir, "category_lines")
    expected = []
    for day in sorted({line["exported_at"].date() for line in lines}):
        day_lines = [line for line in lines if line["exported_at"].date() == day]
        late_count = sum(
            line["arrived_at"] - line["exported_at"] > timedelta(hours=24)
            for line in day_lines
        )
        expected.append(
            (
                day,
                len(day_lines),
                len(brute_force.accepted(day_lines)),
                late_count,
                max(line["arrived_at"] for line in day_lines),
            )
        )
    assert sorted(arrow_to_tuples(store.read(counts.DAILY_INPUT).toArrow())) == expected


def test_shop_documents(catalogue, store, replay):
    segmentation_args = catalogue.cleaning(case_sensitive=True), catalogue.segmenter
    replay(keep_documents, "category_lines", *segmentation_args)
    expected = documents(
        extract_line_phrases(catalogue.table("category_lines"), *segmentation_args)
    )
    assert collect_multiset(read_documents(store)) == collect_multiset(expected)


def test_segmenter_failures_are_reported_once_and_add_no_words(
    catalogue, store, replay
):
    replay(
        keep_documents,
        "category_lines",
        CleaningConfig(),
        ExternalSegmenter(lambda: lambda text: 1 / 0),
    )
    valid_rows = shop_lines(catalogue.table("category_lines")).collect()
    name_counts = Counter(row.cat_name for row in valid_rows if row.cat_name)
    expected = [
        (
            name,
            name_counts[name],
            len({row.shop_id for row in valid_rows if row.cat_name == name}),
        )
        for name in name_counts
    ]
    assert collect_multiset(read_failures(store)) == Counter(expected)
    assert read_counters(store) == {
        "accepted": len(valid_rows),
        "uncut": name_counts.total(),
    }
    assert dict(read_documents(store).select("shop_id", "words").collect()) == {
        row.shop_id: "" for row in valid_rows
    }


def test_cli_processes_backlog_without_reading_earlier_batches(
    store, tmp_path, monkeypatch
):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "one").write_text("1\t0\t7\tTea/Pots\n")
    (tmp_path / "inbox" / "two").write_text("1\t0\t7\tCups\nbad line\n")
    monkeypatch.setattr(Transaction, "read", lambda txn, table: 1 / 0)
    cli.main(
        [
            "watch",
            "shop-documents",
            f"{tmp_path}/inbox",
            store.path,
            "--ignore-case",
            "--files-per-batch",
            "1",
        ]
    )
    assert store.snapshot().version == 2 and count_written_rows(store) == 2
    assert read_documents(store).select("shop_id", "words").collect() == [
        (7, "cups tea pots")
    ]


def test_each_path_is_emitted_once(catalogue, store, replay):
    replay(ingest.announce_paths, "commodity_records")
    expected = commodity_records(catalogue.table("commodity_records")).select(
        "commodity_id", "path"
    )
    assert collect_multiset(store.read(ingest.NEW_PATHS)) == collect_multiset(
        expected.distinct()
    )


def test_ingest_deduplicates_records_and_quarantines_invalid_lines(
    spark, catalogue, store, replay
):
    replay(ingest.ingest_categories, "category_lines")
    validated_df = check_category_lines(catalogue.table("category_lines"))
    valid_df = validated_df.filter("reject_reason IS NULL")
    rejected_df = validated_df.filter("reject_reason IS NOT NULL")
    assert collect_multiset(store.read(ingest.DISTINCT_RECORDS)) == collect_multiset(
        ingest.DISTINCT_RECORDS.conform(valid_df).distinct()
    )
    assert collect_multiset(store.read(CATEGORY_QUARANTINE)) == collect_multiset(
        CATEGORY_QUARANTINE.conform(rejected_df)
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
