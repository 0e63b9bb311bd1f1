"""Incremental jobs produce the same result regardless of input batching, ordering, replays or failures."""

from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from shelfmill.jobs import loading, merging
from shelfmill.jobs.backlog import split_into_file_batches
from shelfmill.plans.documents import assemble_documents
from shelfmill.queries import maintenance
from shelfmill.queries.catalogue import Catalogue
from shelfmill.sources.scratch import scratch_path
from shelfmill.sources.store import Transaction
from tests import odd_tables
from tests.support import (
    LOW_LIMITS_CONF,
    assert_matches_sql,
    collect_multiset,
    get_physical_plan,
    count_written_rows,
)
from tests.workload import recorded


class SimulatedFailure(Exception):
    pass


def stop(change):
    raise SimulatedFailure


@pytest.fixture(scope="module")
def catalogue(spark, folders) -> Catalogue:
    return Catalogue(spark, folders["odd"])


@pytest.fixture
def offer(catalogue, store, monkeypatch):
    """Run a job on the newer files, the older files (failing before commit), all files, then the older files again."""

    def run(job, source_table, target_table):
        source_df = catalogue.table(source_table)
        older_df, newer_df = (
            batch.rows for batch in split_into_file_batches(source_df, 2, "exported_at")
        )
        job(newer_df)
        before = collect_multiset(store.read(target_table))
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(Transaction, "commit", stop)
            job(older_df)
        assert collect_multiset(store.read(target_table)) == before
        job(source_df)
        job(older_df)

    return run


def test_load_is_idempotent_and_quarantines_rejected_lines(catalogue, store, offer):
    offer(
        partial(loading.load_category_lines, store),
        "category_lines",
        loading.CATEGORY_RECORDS,
    )
    report = loading.build_load_report(
        store, loading.CATEGORY_RECORDS, loading.CATEGORY_QUARANTINE
    )
    assert_matches_sql(
        report, maintenance.LOAD_CATEGORY_RECORDS_SQL, catalogue.data_dir
    )
    rejected = collect_multiset(
        store.read(loading.CATEGORY_QUARANTINE).drop("reject_reason")
    )
    assert rejected and rejected <= collect_multiset(
        catalogue.table("category_lines").drop("exported_at", "arrived_at")
    )


def test_name_counts(catalogue, store, offer):
    def merge(lines):
        merging.init_name_counts(store, catalogue.table("name_tallies"))
        merging.merge_name_counts(store, lines)

    offer(merge, "category_lines", merging.NAME_COUNTS)
    assert_matches_sql(
        store.read(merging.NAME_COUNTS),
        maintenance.MERGE_NAME_COUNTS_SQL,
        catalogue.data_dir,
    )


def test_batch_scans_only_its_file_range_and_skips_processed_files(
    catalogue, store, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    lines, files = split_into_file_batches(catalogue.table("category_lines"), 2)[0]
    assert "LessThanOrEqual(file_name," in get_physical_plan(lines)
    merging.merge_name_counts(store, lines, files)
    before = collect_multiset(store.read(merging.NAME_COUNTS))
    merging.merge_name_counts(
        store, lines.filter("raise_error('read again') IS NULL"), files
    )
    assert before and collect_multiset(store.read(merging.NAME_COUNTS)) == before


def test_late_file_does_not_overwrite_newer_path(catalogue, store, offer):
    offer(
        partial(merging.upsert_commodity_paths, store),
        "commodity_records",
        merging.CURRENT_PATHS,
    )
    assert_matches_sql(
        store.read(merging.CURRENT_PATHS),
        maintenance.UPSERT_COMMODITY_PATHS_SQL,
        catalogue.data_dir,
    )


def test_late_file_does_not_overwrite_newer_category(catalogue, store, offer):
    upsert = partial(merging.upsert_categories, store, original=catalogue.categories)
    offer(upsert, "category_lines", merging.LATEST_RECORDS)
    assert_matches_sql(
        merging.read_catalogue(store),
        maintenance.UPSERT_CATEGORIES_SQL,
        catalogue.data_dir,
    )
    assert set(collect_multiset(store.read(loading.CATEGORY_QUARANTINE)).values()) == {
        1
    }


def test_single_row_upsert_does_not_read_or_rewrite_catalogue(catalogue, store):
    lines = catalogue.table("category_lines")
    merging.upsert_categories(store, lines, catalogue.categories)
    before = count_written_rows(store)
    update_df = lines.limit(1).withColumns(
        {"file_name": lit("news"), "line_text": lit("77\t0\t77\tnew")}
    )
    merging.upsert_categories(
        store,
        update_df,
        catalogue.categories.filter("raise_error('read again') IS NULL"),
    )
    assert count_written_rows(store) - before == len(["the record", "its file's name"])
    assert merging.read_catalogue(store).filter("shop_id = 77").collect() == [
        (77, 0, 77, "new", "inserted")
    ]


def test_incremental_refreshes_are_cumulative(catalogue, store, offer):
    segmentation_args = catalogue.cleaning(case_sensitive=True), catalogue.segmenter

    def refresh(lines):
        merging.init_documents(store, catalogue.categories, *segmentation_args)
        merging.refresh_documents(
            store, catalogue.categories, lines, *segmentation_args
        )

    offer(refresh, "category_lines", merging.DOCUMENTS)
    documents = assemble_documents(store.read(merging.DOCUMENTS).drop("version"))
    assert_matches_sql(
        documents, maintenance.REFRESH_SHOP_DOCUMENTS_SQL, catalogue.data_dir
    )


def write_catalogue_tables(
    data_dir: Path, categories: list[tuple], lines: list[str | None]
) -> str:
    day = datetime(2024, 3, 4)
    line_rows = [("dump", offset, day, day, line) for offset, line in enumerate(lines)]
    odd_tables.write(
        data_dir, {"shop_categories": categories, "category_lines": line_rows}
    )
    return str(data_dir)


def test_refresh_after_initial_load_segments_each_name_once(spark, tmp_path):
    categories = [(i, 0, i % 5, f"name {i}") for i in range(1000)]
    data_dir = write_catalogue_tables(
        tmp_path, categories, [f"{shop}\t0\t{shop}\tnew" for shop in range(5)]
    )
    with recorded(spark, tmp_path) as metrics:
        assert (
            maintenance.refresh_shop_documents(spark, data_dir)
            .filter("refreshed")
            .count()
            == 5
        )
    assert metrics.python_rows() == 1000 + 5


def test_refresh_detects_large_shops_without_extra_full_scan(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    categories = [(i, 0, i % 5, f"name {i}") for i in range(1000)]
    data_dir = write_catalogue_tables(
        tmp_path, categories, [f"{shop}\t0\t{shop}\tnew" for shop in range(5)]
    )
    with recorded(spark, tmp_path) as metrics:
        maintenance.refresh_shop_documents(spark, data_dir)
    assert metrics.read_rows() // 1000 == len(
        ["segmenting", "first documents", "unchanged rows", "rebuilt documents"]
    )


@pytest.mark.parametrize("limits", [{}, LOW_LIMITS_CONF])
def test_refresh_is_idempotent_with_nulls_and_duplicates(
    spark, configure, store, tmp_path, limits
):
    configure(limits)
    # Synthetic rows: duplicate and null IDs, null and empty names, and malformed lines.
    categories = [
        (1, 0, 7, "old"),
        (1, 0, 7, "older"),
        (2, 0, 7, "twice"),
        (2, 0, 7, "twice"),
        (None, 0, 7, "no id"),
    ]
    categories += [
        (3, 0, 7, None),
        (4, 0, None, "no shop"),
        (1, 0, 8, None),
        (2, 0, 8, ""),
        (1, 0, 9, "gone"),
    ]
    lines = [
        "1\t0\t7\tearly",
        "1\t0\t7\tlate",
        "1\t0\t9\t ",
        "1\t0\t10\tnew",
        "x\t0\t8\tbad",
        "",
        None,
    ]
    data_dir = write_catalogue_tables(tmp_path, categories, lines)
    scratch_dir = Path(scratch_path(spark, "probe").removeprefix("file://")).parent
    before = set(scratch_dir.iterdir())
    for _ in range(2):
        documents = sorted(
            maintenance.refresh_shop_documents(spark, data_dir, store.path).collect()
        )
        assert documents == [
            (7, "late no id twice twice", True),
            (8, "", False),
            (9, "", True),
            (10, "new", True),
        ]
    assert set(scratch_dir.iterdir()) == before
