"""Incremental merges of incoming dumps into stored tables.

Every merge is a single commit, is idempotent, and gives the same result regardless of file arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shelfmill.jobs.loading import CATEGORY_QUARANTINE, claim_new_files
from shelfmill.operators.concatenation import with_text_sample
from shelfmill.operators.ranking import last_by, get_latest_version
from shelfmill.operators.segmentation import Segmenter
from shelfmill.operators.skew import SAMPLED, skew_join
from shelfmill.plans.cleaning import CleaningConfig
from shelfmill.plans.documents import documents
from shelfmill.plans.names import name_counts
from shelfmill.plans.records import (
    category_records,
    check_category_lines,
    commodity_records,
)
from shelfmill.sources.scratch import materialize, scratch_scope
from shelfmill.sources.store import Transaction, Store, Table

_CATEGORY_KEY = ["shop_id", "cat_id"]
_EXPORT_ORDER = ["exported_at", "file_name", "byte_offset"]
_CATEGORY = "cat_id bigint, parent_cat_id bigint, shop_id bigint, cat_name string"
_EXPORTED_CATEGORY = (
    f"{_CATEGORY}, exported_at timestamp, file_name string, byte_offset bigint"
)


def _sum_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("value").agg(
        *(F.sum(name).alias(name) for name in ("stored_cnt", "added_cnt", "cnt"))
    )


NAME_COUNTS = Table(
    "name_counts",
    "value string, stored_cnt bigint, added_cnt bigint, cnt bigint",
    _sum_counts,
)
CURRENT_PATHS = Table(
    "current_paths",
    "commodity_id bigint, path string, exported_at timestamp",
    lambda rows: last_by(rows, ["commodity_id"], ["exported_at", "path"]),
)
ORIGINAL_CATEGORIES = Table("original", _CATEGORY)
LATEST_RECORDS = Table(
    "latest_records",
    _EXPORTED_CATEGORY,
    lambda rows: last_by(rows, _CATEGORY_KEY, _EXPORT_ORDER),
)
DOCUMENTS = Table(
    "documents",
    "shop_id bigint, part_no int, parts int, words string, refreshed boolean, version bigint",
    lambda rows: get_latest_version(rows, "shop_id"),
)


def init_name_counts(store: Store, counts: DataFrame) -> None:
    """Initialize ``NAME_COUNTS`` from ``(cat_name, tally)`` pairs, unless it already exists."""
    txn = store.begin()
    if NAME_COUNTS not in txn:
        rows = counts.dropna().selectExpr(
            "cat_name AS value", "tally AS stored_cnt", "0 AS added_cnt", "tally AS cnt"
        )
        txn.append(NAME_COUNTS, rows)
        txn.commit()


def merge_name_counts(
    store: Store, lines: DataFrame, files: DataFrame | None = None
) -> None:
    """Merge name counts from new dump files into ``NAME_COUNTS``. Earlier files are neither required nor recounted.

    If ``files`` lists the source files, ``lines`` is scanned only once, and not at all if no file is new.
    """
    txn = store.begin()
    if (new_lines := claim_new_files(txn, lines, files)) is not None:
        txn.append(
            NAME_COUNTS,
            name_counts(new_lines).selectExpr(
                "*", "0 AS stored_cnt", "cnt AS added_cnt"
            ),
        )
        txn.commit()


def upsert_commodity_paths(store: Store, records: DataFrame) -> None:
    """Upsert records into ``CURRENT_PATHS``. The latest export is kept, so late or duplicate files are safe."""
    txn = store.begin()
    txn.append(CURRENT_PATHS, commodity_records(records))
    txn.commit()


def upsert_categories(store: Store, lines: DataFrame, original: DataFrame) -> None:
    """Upsert dumps into the catalogue, using ``original`` as the base table. Rejected lines are quarantined.

    The base table is written once. Each merge then appends only its latest record per category, with source metadata
    so that a late file cannot overwrite a newer one. :func:`read_catalogue` merges them with the base table on read.
    """
    txn = store.begin()
    new_lines = claim_new_files(txn, lines)
    if ORIGINAL_CATEGORIES not in txn:
        txn.append(ORIGINAL_CATEGORIES, original)
    elif new_lines is None:
        return
    if new_lines is not None:
        txn.append(
            CATEGORY_QUARANTINE,
            check_category_lines(new_lines).filter("reject_reason IS NOT NULL"),
        )
        txn.append(LATEST_RECORDS, category_records(new_lines))
    txn.commit()


def read_catalogue(store: Store) -> DataFrame:
    """Return the merged catalogue with each row's ``outcome``. A category's latest record replaces its base rows."""
    snapshot = store.snapshot()
    original = snapshot.read(ORIGINAL_CATEGORIES)
    latest = ORIGINAL_CATEGORIES.conform(snapshot.read(LATEST_RECORDS))
    unchanged = skew_join(
        original, latest.select(_CATEGORY_KEY), _CATEGORY_KEY, "anti"
    ).withColumn("outcome", lit("kept"))
    existing_keys = (
        original.select(_CATEGORY_KEY).distinct().withColumn("outcome", lit("updated"))
    )
    upserted = latest.join(existing_keys, _CATEGORY_KEY, "left").fillna(
        {"outcome": "inserted"}
    )
    return unchanged.unionByName(upserted).select(
        *ORIGINAL_CATEGORIES.columns, "outcome"
    )


def init_documents(
    store: Store, categories: DataFrame, cleaning: CleaningConfig, segmenter: Segmenter
) -> DataFrame | None:
    """Initialize ``DOCUMENTS`` from the stored catalogue, or return None if it already exists.

    On initialization, return the catalogue's phrases, which remain valid until the caller's ``scratch_scope`` exits.
    """
    txn = store.begin()
    if DOCUMENTS in txn:
        return None
    phrases = cleaning.phrases(categories, segmenter).select(*_CATEGORY_KEY, "phrase")
    return _commit_documents(txn, phrases, refreshed=False)


def refresh_documents(
    store: Store,
    categories: DataFrame,
    lines: DataFrame,
    cleaning: CleaningConfig,
    segmenter: Segmenter,
    phrases: DataFrame | None = None,
) -> None:
    """Rebuild ``DOCUMENTS`` for only the shops that have a record in ``lines``.

    A rebuilt document reflects the stored catalogue plus all records from this and earlier refreshes. If ``phrases``
    from :func:`init_documents` is passed for the same catalogue, only the names in those records are segmented.
    """
    txn = store.begin()
    has_earlier_records = LATEST_RECORDS in txn
    latest = txn.append(LATEST_RECORDS, category_records(lines))
    affected_shops = latest.select("shop_id").distinct()
    if has_earlier_records:
        latest = skew_join(
            txn.read(LATEST_RECORDS), affected_shops, ["shop_id"], "semi"
        )

    catalogue = categories if phrases is None else phrases
    base_rows = skew_join(catalogue, affected_shops, ["shop_id"], "semi")
    unchanged = skew_join(
        base_rows,
        latest.select(_CATEGORY_KEY),
        _CATEGORY_KEY,
        "anti",
        keys_from=catalogue,
    )
    names = latest.select("shop_id", "cat_name")
    phrase_cols = ["shop_id", "phrase"]
    if phrases is None:
        current_phrases = cleaning.phrases(
            unchanged.select(names.columns).union(names), segmenter
        ).select(phrase_cols)
    else:
        current_phrases = unchanged.select(phrase_cols).union(
            cleaning.phrases(names, segmenter).select(phrase_cols)
        )
    with scratch_scope(store.spark):
        _commit_documents(txn, current_phrases, refreshed=True)


def _commit_documents(
    txn: Transaction, phrases: DataFrame, refreshed: bool
) -> DataFrame:
    """Build and commit documents from ``phrases``, and return the materialized phrases."""
    metadata_cols = {"refreshed": lit(refreshed), "version": lit(txn.version)}
    materialized = materialize(with_text_sample(phrases, "phrase"), apart=SAMPLED)
    txn.append(
        DOCUMENTS, documents(materialized).withColumns(metadata_cols), folded=True
    )
    txn.commit()
    return materialized
