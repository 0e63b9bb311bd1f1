"""Per-shop text documents."""

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators.concatenation import merge_parts
from shelfmill.operators.segmentation import ExternalSegmenter, SegmenterFactory
from shelfmill.plans import documents
from shelfmill.queries import sql
from shelfmill.queries.catalogue import Catalogue
from shelfmill.sources.tables import read_table


def shop_category_lists(
    spark: SparkSession, data_dir: str, order_by: tuple[str, ...] = ("cat_id",)
) -> DataFrame:
    """Concatenate each shop's category names into one line, sorted by the ``order_by`` columns."""
    parts = documents.build_category_lists(
        read_table(spark, data_dir, "shop_categories"), order_by
    )
    return merge_parts(parts, "shop_id", "names", ["name_count"])


SHOP_CATEGORY_LISTS_SQL = f"""
SELECT shop_id, count(name) AS name_count, coalesce(string_agg(name, ' ' ORDER BY cat_id, name), '') AS names
FROM (SELECT *, nullif({sql.trim("cat_name")}, '') AS name FROM shop_categories)
WHERE shop_id IS NOT NULL GROUP BY shop_id
"""


def character_pair_segmenter() -> Callable[[str], list[str] | None]:
    """Create an example segmenter plugin that splits common Han characters into pairs, leaving other text as is.

    Like many older libraries, it cannot segment text with characters beyond U+FFFF, and returns ``None`` for it.
    """
    token_pattern = re.compile("[\u4e00-\u9fff]{1,2}|[^\u4e00-\u9fff]+")
    return lambda text: token_pattern.findall(text) if max(text) <= "\uffff" else None


def shop_documents_external_segmenter(
    spark: SparkSession,
    data_dir: str,
    factory: SegmenterFactory = character_pair_segmenter,
) -> DataFrame:
    """Build shop documents from the dumps with a custom segmenter. Names it fails on are left unsegmented."""
    catalogue = Catalogue(spark, data_dir)
    lines = catalogue.table("category_lines")
    cleaning = catalogue.cleaning(case_sensitive=True)
    return documents.build_documents_with_external_segmenter(
        lines, cleaning, ExternalSegmenter(factory)
    )


SHOP_DOCUMENTS_EXTERNAL_SEGMENTER_SQL = rf"""
WITH {sql.CATEGORY_LINE_CTES}, {sql.PATTERN_CTES},
texts AS MATERIALIZED (SELECT shop_id, {sql.DENOISED_NAME_EXPR} AS text FROM shop_lines),
phrases AS (
    SELECT shop_id, regexp_matches(text, '[^\x00-\x{{FFFF}}]') AS uncut,
        if(uncut, text, regexp_replace(text, '[\x{{4E00}}-\x{{9FFF}}]{{1,2}}', ' \0 ', 'g')) AS spaced,
        array_to_string(regexp_extract_all(spaced, {sql.WHITESPACE_TOKEN_REGEX}), ' ') AS phrase
    FROM texts
)
SELECT shop_id, {sql.DOCUMENT_AGG_EXPR} AS words, count(*) AS line_count, count(*) FILTER (uncut) AS uncut_lines
FROM phrases GROUP BY shop_id
"""
