"""Build one text document per shop from its category names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfmill.functions.text import trim_controls
from shelfmill.operators.concatenation import concatenate, merge_parts
from shelfmill.operators.ranking import count_by
from shelfmill.operators.segmentation import ExternalSegmenter, Segmenter
from shelfmill.plans.cleaning import CleaningConfig
from shelfmill.plans.records import parse_shop_category_names
from shelfmill.sources.scratch import materialize


def extract_line_phrases(
    lines: DataFrame,
    cleaning: CleaningConfig,
    segmenter: Segmenter,
    strict: bool = False,
) -> DataFrame:
    """Return ``(shop_id, phrase, failed_text)`` for every input line. ``shop_id`` is null for rejected lines."""
    parsed = parse_shop_category_names(lines, strict).withColumn(
        "failed_text", lit(None).cast("string")
    )
    return cleaning.phrases(parsed, segmenter).select(
        "shop_id", "phrase", "failed_text"
    )


def documents(phrases: DataFrame) -> DataFrame:
    """Concatenate each shop's sorted phrases with spaces into ``(shop_id, part_no, parts, row_count, words)`` parts.

    Sorting makes the result independent of input partitioning. Shops with no words still get a row.
    ``phrases`` should be materialized.
    """
    concatenated = concatenate(
        phrases.filter("shop_id IS NOT NULL"), "shop_id", "phrase"
    )
    return concatenated.selectExpr(
        "shop_id", "part_no", "parts", "row_count", "phrase AS words"
    )


def assemble_documents(parts: DataFrame) -> DataFrame:
    """Merge document parts into one row per shop containing all its ``words``."""
    return merge_parts(parts.drop("row_count"), "shop_id", "words")


def build_documents_with_external_segmenter(
    lines: DataFrame, cleaning: CleaningConfig, segmenter: ExternalSegmenter
) -> DataFrame:
    """Return documents with segmenter failure counts as ``(shop_id, words, line_count, uncut_lines)``."""
    phrases = materialize(extract_line_phrases(lines, cleaning, segmenter))
    failure_counts = count_by(phrases.filter("failed_text IS NOT NULL"), "shop_id")
    joined = merge_parts(documents(phrases), "shop_id", "words", ["row_count"]).join(
        failure_counts, "shop_id", "left"
    )
    return joined.selectExpr(
        "shop_id", "words", "row_count AS line_count", "coalesce(cnt, 0) AS uncut_lines"
    )


def build_category_lists(categories: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Concatenate each shop's trimmed names in the given order into ``(shop_id, part_no, parts, name_count, names)`` parts."""
    trimmed = categories.filter("shop_id IS NOT NULL").withColumn(
        "names", trim_controls("cat_name")
    )
    concatenated = concatenate(trimmed, "shop_id", "names", order_by)
    return concatenated.selectExpr(
        "shop_id", "part_no", "parts", "item_count AS name_count", "names"
    )
