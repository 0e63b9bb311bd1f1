"""Loading and merging into stored tables.

``output`` is the store directory; reusing it resumes from the existing state. Each query returns
the updated table.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.jobs import loading, merging
from shelfmill.jobs.backlog import split_into_file_batches
from shelfmill.plans.documents import assemble_documents
from shelfmill.queries import sql
from shelfmill.queries.catalogue import Catalogue
from shelfmill.sources.scratch import scratch_path, scratch_scope
from shelfmill.sources.store import Store
from shelfmill.sources.tables import read_table


def load_category_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid category lines into a typed table and quarantine the rest with a reject reason."""
    store = _open_store(spark, output)
    loading.load_category_lines(store, read_table(spark, data_dir, "category_lines"))
    return loading.build_load_report(
        store, loading.CATEGORY_RECORDS, loading.CATEGORY_QUARANTINE
    )


LOAD_CATEGORY_RECORDS_SQL = f"""
WITH {sql.CATEGORY_LINE_CTES}
SELECT file_name, byte_offset, records.cat_id, records.parent_cat_id, records.shop_id, records.cat_name,
    CASE WHEN parsed.line_text IS NULL THEN 'null_line'
        WHEN parsed.field_count <> 4 THEN 'field_count'
        WHEN parsed.cat_id IS NULL THEN 'bad_cat_id'
        WHEN parsed.parent_cat_id IS NULL THEN 'bad_parent_id'
        WHEN parsed.shop_id IS NULL THEN 'bad_shop_id' END AS reject_reason
FROM parsed LEFT JOIN records USING (file_name, byte_offset)
"""


def load_commodity_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the ID and path fields of valid commodity records into a narrow table and quarantine the rest."""
    store = _open_store(spark, output)
    loading.load_commodity_records(
        store, read_table(spark, data_dir, "commodity_records")
    )
    return loading.build_load_report(
        store, loading.COMMODITY_RECORDS, loading.COMMODITY_QUARANTINE
    )


LOAD_COMMODITY_RECORDS_SQL = f"""
WITH {sql.COMMODITY_CTES}
SELECT file_name, record_key, commodity_id,
    f[61] AS field_60, f[62] AS field_61, f[63] AS field_62, f[64] AS field_63, f[65] AS field_64
FROM commodities
UNION ALL BY NAME
SELECT file_name, record_key,
    CASE WHEN f IS NULL THEN 'null_record'
        WHEN len(f) < 65 THEN 'short_record'
        WHEN commodity_id IS NULL THEN 'bad_id' END AS reject_reason
FROM wide WHERE reject_reason IS NOT NULL
"""


def merge_name_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Initialize name counts from the legacy ``name_tallies``, then merge in the dump files in arrival order."""
    store = _open_store(spark, output)
    merging.init_name_counts(store, read_table(spark, data_dir, "name_tallies"))
    for lines, files in split_into_file_batches(
        read_table(spark, data_dir, "category_lines"), num_batches
    ):
        merging.merge_name_counts(store, lines, files)
    return store.read(merging.NAME_COUNTS)


MERGE_NAME_COUNTS_SQL = f"""
WITH {sql.CATEGORY_LINE_CTES},
stored AS (SELECT cat_name, sum(tally) AS total FROM name_tallies WHERE cat_name || tally IS NOT NULL GROUP BY ALL),
added AS (SELECT cat_name, count(*) AS total FROM accepted GROUP BY ALL)
SELECT cat_name AS value, CAST(coalesce(stored.total, 0) AS BIGINT) AS stored_cnt,
    coalesce(added.total, 0) AS added_cnt, stored_cnt + added_cnt AS cnt
FROM stored FULL JOIN added USING (cat_name)
"""


def upsert_commodity_paths(
    spark: SparkSession, data_dir: str, output: str | None = None, num_batches: int = 3
) -> DataFrame:
    """Upsert the record files, in arrival order, into a table of each commodity's current path."""
    store = _open_store(spark, output)
    for batch in split_into_file_batches(
        read_table(spark, data_dir, "commodity_records"), num_batches
    ):
        merging.upsert_commodity_paths(store, batch.rows)
    return store.read(merging.CURRENT_PATHS)


UPSERT_COMMODITY_PATHS_SQL = f"""
WITH {sql.COMMODITY_CTES}
SELECT commodity_id, path, exported_at FROM commodities
QUALIFY row_number() OVER (PARTITION BY commodity_id ORDER BY exported_at DESC, path DESC) = 1
"""


def upsert_categories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert categories from the dumps into the stored catalogue, keeping the latest export of each."""
    store = _open_store(spark, output)
    catalogue = Catalogue(spark, data_dir)
    merging.upsert_categories(
        store, catalogue.table("category_lines"), catalogue.categories
    )
    return merging.read_catalogue(store)


_MERGED_CATALOGUE_CTES = f"""{sql.CATEGORY_LINE_CTES},
winners AS (
    SELECT cat_id, parent_cat_id, CAST(shop_id AS BIGINT) AS shop_id, cat_name FROM records
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, cat_id ORDER BY exported_at DESC, file_name DESC, byte_offset DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS outcome FROM shop_categories ANTI JOIN winners USING (shop_id, cat_id)
    UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN shop_categories USING (shop_id, cat_id)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN shop_categories USING (shop_id, cat_id)
)"""

UPSERT_CATEGORIES_SQL = f"WITH {_MERGED_CATALOGUE_CTES} SELECT * FROM merged"


def refresh_shop_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the catalogue's shop documents, then rebuild only those of shops that appear in the dumps."""
    store = _open_store(spark, output)
    catalogue = Catalogue(spark, data_dir)
    segment_args = catalogue.cleaning(case_sensitive=True), catalogue.segmenter
    with scratch_scope(spark):
        phrases = merging.init_documents(store, catalogue.categories, *segment_args)
        merging.refresh_documents(
            store,
            catalogue.categories,
            catalogue.table("category_lines"),
            *segment_args,
            phrases,
        )
    return assemble_documents(store.read(merging.DOCUMENTS).drop("version"))


REFRESH_SHOP_DOCUMENTS_SQL = f"""
WITH RECURSIVE {_MERGED_CATALOGUE_CTES}, {sql.build_segmentation_ctes("merged", sql.DENOISED_NAME_EXPR)}
SELECT shop_id, {sql.DOCUMENT_AGG_EXPR} AS words, bool_or(outcome <> 'kept') AS refreshed
FROM phrases WHERE shop_id IS NOT NULL GROUP BY shop_id
"""


def _open_store(spark: SparkSession, output: str | None) -> Store:
    return Store(spark, output or scratch_path(spark, "store"))
