"""Segmentation and word statistics."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.plans import words
from shelfmill.queries import sql
from shelfmill.queries.catalogue import Catalogue
from shelfmill.sources.scratch import scratch_path, write_table
from shelfmill.sources.tables import read_table


def segment_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each raw category name into words using the dictionary."""
    catalogue = Catalogue(spark, data_dir)
    return words.segment_names(
        catalogue.categories.drop("parent_cat_id"), catalogue.segmenter
    )


SEGMENT_CATEGORY_NAMES_SQL = f"""
WITH RECURSIVE {sql.build_segmentation_ctes("shop_categories", "cat_name")}
SELECT cat_id, shop_id, cat_name, CASE WHEN cat_name IS NOT NULL THEN words END AS words, phrase FROM phrases
"""


def split_names_by_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category name into single-script tokens. No dictionary is required."""
    return words.tokenize_by_script(read_table(spark, data_dir, "shop_categories"))


SPLIT_NAMES_BY_SCRIPT_SQL = f"""
SELECT *, regexp_full_match(token, {sql.HAN_RUN_REGEX}) AS is_han FROM (
    SELECT cat_id, shop_id, CAST(generate_subscripts(runs, 1) AS INTEGER) AS token_no, unnest(runs) AS token
    FROM (SELECT *, regexp_extract_all(cat_name, {sql.SCRIPT_RUN_REGEX}) AS runs FROM shop_categories)
)
"""


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences, names and shops for each word in the category names."""
    return words.vocabulary(Catalogue(spark, data_dir).phrases())


CATEGORY_VOCABULARY_SQL = f"""
WITH RECURSIVE {sql.WORD_COUNT_CTES},
per_name AS (SELECT unnest(list_distinct(words)) AS word FROM phrases)
SELECT word, count(*) AS occurrences, any_value(name_rows) AS name_rows, count(DISTINCT shop_id) AS shops
FROM occurrences JOIN (SELECT word, count(*) AS name_rows FROM per_name GROUP BY word) USING (word)
GROUP BY word
"""


def shop_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each shop's document as a table of word counts, which scales to shops of any size."""
    counts = words.shop_word_counts(Catalogue(spark, data_dir).phrases())
    return write_table(counts, output or scratch_path(spark, "word-counts"))


SHOP_WORD_COUNTS_SQL = f"WITH RECURSIVE {sql.WORD_COUNT_CTES} SELECT * FROM counts"


def word_collocations(
    spark: SparkSession, data_dir: str, min_count: int = 5
) -> DataFrame:
    """Score adjacent word pairs by pointwise mutual information (PMI) to find candidate dictionary phrases."""
    catalogue = Catalogue(spark, data_dir)
    return words.find_collocations(
        catalogue.categories, catalogue.cleaning(), catalogue.segmenter, min_count
    )


WORD_COLLOCATIONS_SQL = f"""
WITH RECURSIVE {sql.WORD_COUNT_CTES},
pairs AS (
    SELECT *, count(*) AS cnt
    FROM (SELECT unnest(words[:-2]) AS left_word, unnest(words[2:]) AS right_word FROM phrases)
    GROUP BY ALL
)
SELECT *, ln(cnt * sum(cnt) OVER ()
    / (sum(cnt) OVER (PARTITION BY left_word) * sum(cnt) OVER (PARTITION BY right_word))) AS pmi
FROM pairs QUALIFY cnt >= 5
"""


def trending_words(
    spark: SparkSession, data_dir: str, days: int = 7, min_shops: int = 5
) -> DataFrame:
    """Compare each word's shop count in the latest ``days`` days of exports with the preceding period."""
    catalogue = Catalogue(spark, data_dir)
    lines = catalogue.table("category_lines")
    return words.find_trending_words(
        lines, catalogue.cleaning(), catalogue.segmenter, days, min_shops
    )


TRENDING_WORDS_SQL = f"""
WITH RECURSIVE {sql.CATEGORY_LINE_CTES}, {sql.build_segmentation_ctes("shop_lines", sql.DENOISED_LOWER_NAME_EXPR)},
uses AS (
    SELECT shop_id, unnest(words) AS word,
        (SELECT {sql.utc_date("max(exported_at)")} FROM category_lines) - {sql.utc_date("exported_at")} AS age
    FROM phrases
)
SELECT word, count(DISTINCT shop_id) FILTER (age < 7) AS recent_shops,
    count(DISTINCT shop_id) FILTER (age BETWEEN 7 AND 13) AS earlier_shops,
    (recent_shops + 1) / (earlier_shops + 1) AS growth
FROM uses GROUP BY word HAVING recent_shops >= 5
"""


def dictionary_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often segmentation uses each dictionary entry to identify unused and malformed entries."""
    catalogue = Catalogue(spark, data_dir)
    return words.count_dictionary_usage(
        catalogue.phrases(), catalogue.table("segment_words")
    )


DICTIONARY_USAGE_SQL = f"""
WITH RECURSIVE {sql.WORD_COUNT_CTES},
entries AS (SELECT DISTINCT word, regexp_full_match(word, {sql.HAN_RUN_REGEX}) AS usable FROM segment_words)
SELECT entries.word, usable, count(occurrences.word) AS uses, count(DISTINCT shop_id) AS shops
FROM entries LEFT JOIN occurrences ON occurrences.word = if(usable, entries.word, NULL)
WHERE entries.word <> '' GROUP BY ALL
"""


def new_word_candidates(
    spark: SparkSession, data_dir: str, min_shops: int = 2
) -> DataFrame:
    """Find out-of-vocabulary Han sequences used by at least ``min_shops`` shops."""
    catalogue = Catalogue(spark, data_dir)
    return words.find_new_word_candidates(
        catalogue.categories, catalogue.cleaning(), catalogue.segmenter, min_shops
    )


NEW_WORD_CANDIDATES_SQL = f"""
WITH RECURSIVE {sql.WORD_COUNT_CTES},
unknown AS (
    SELECT token, start, start - row_number() OVER (PARTITION BY token ORDER BY start) AS stretch
    FROM pieces ANTI JOIN segment_words ON word = substr(token, start, size)
),
stretches AS (
    SELECT token, substr(token, min(start), count(*)) AS candidate
    FROM unknown GROUP BY token, stretch HAVING count(*) >= 2
)
SELECT candidate, count(*) AS occurrences, count(DISTINCT shop_id) AS shops
FROM texts JOIN tokens USING (text) JOIN stretches USING (token)
GROUP BY candidate HAVING shops >= 2
"""
