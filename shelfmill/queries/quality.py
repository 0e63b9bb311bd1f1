"""Data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.plans import quality
from shelfmill.queries import sql
from shelfmill.queries.catalogue import Catalogue
from shelfmill.sources.tables import read_table


def category_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each dump file that the jobs would read, accept, silently drop or fail on."""
    return quality.audit_input_files(read_table(spark, data_dir, "category_lines"))


CATEGORY_INPUT_AUDIT_SQL = f"""
WITH {sql.CATEGORY_LINE_CTES}
SELECT file_name, count(*) AS lines_read,
    count(*) FILTER (line_text IS NULL) AS null_lines,
    count(*) FILTER (field_count < 4) AS too_few_fields,
    count(*) FILTER (field_count > 4) AS too_many_fields,
    count(*) FILTER (field_count = 4) AS accepted,
    count(*) FILTER (field_count = 4 AND shop_id IS NULL) AS bad_shop_ids,
    count(*) FILTER (field_count = 4 AND cat_name = '') AS empty_names,
    CAST(coalesce(sum(len(regexp_extract_all(line_text, {sql.WHITESPACE_TOKEN_REGEX}))), 0) AS BIGINT) AS tokens
FROM parsed GROUP BY file_name
"""


def resent_dump_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate dump files that were resent under a different name and inflate the counts."""
    return quality.find_duplicate_files(read_table(spark, data_dir, "category_lines"))


RESENT_DUMP_FILES_SQL = """
WITH files AS (
    SELECT file_name, min(arrived_at) AS arrived_at, count(*) AS line_count,
        list((byte_offset, line_text) ORDER BY byte_offset) AS content
    FROM category_lines GROUP BY file_name
)
SELECT file_name, first(file_name) OVER (PARTITION BY content ORDER BY arrived_at, file_name) AS original, line_count
FROM files QUALIFY file_name <> original
"""


def category_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate category IDs and report whether their rows are exact duplicates or conflict."""
    return quality.find_id_conflicts(read_table(spark, data_dir, "shop_categories"))


CATEGORY_ID_CONFLICTS_SQL = """
SELECT cat_id, count(*) AS row_count, count(DISTINCT (parent_cat_id, shop_id, cat_name)) AS distinct_rows,
    count(DISTINCT shop_id) AS shops, count(DISTINCT parent_cat_id) AS parents, count(DISTINCT cat_name) AS names
FROM shop_categories GROUP BY cat_id HAVING row_count > 1
"""


def shop_catalog_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shop with counts of its categories, root categories, and blank or noisy names."""
    catalogue = Catalogue(spark, data_dir)
    return quality.profile_shops(catalogue.categories, list(catalogue.patterns))


SHOP_CATALOG_PROFILE_SQL = f"""
WITH {sql.PATTERN_CTES}, named AS (SELECT *, coalesce({sql.trim("cat_name")}, '') AS name FROM shop_categories),
noisy AS (SELECT name FROM (SELECT DISTINCT name FROM named) JOIN patterns ON regexp_matches(name, regex))
SELECT shop_id, count(*) AS row_count, count(DISTINCT cat_id) AS categories,
    count(DISTINCT cat_id) FILTER (parent_cat_id = 0) AS roots,
    count(*) FILTER (name = '') AS blank_rows,
    count(DISTINCT name) FILTER (name <> '') AS distinct_names,
    count(*) FILTER (name <> '' AND name IN (SELECT name FROM noisy)) AS noisy_rows,
    CAST(max(length(name)) AS INTEGER) AS longest_name
FROM named WHERE shop_id IS NOT NULL GROUP BY shop_id
"""


def skip_pattern_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each noise pattern's effect on the raw lines, including lines the name ranking loses or gains."""
    catalogue = Catalogue(spark, data_dir)
    return quality.measure_pattern_impact(
        catalogue.table("category_lines"), catalogue.patterns
    )


SKIP_PATTERN_IMPACT_SQL = f"""
WITH RECURSIVE {sql.PATTERN_CTES},
turns AS (SELECT *, row_number() OVER (ORDER BY pattern_no) AS turn FROM patterns),
stages AS (
    SELECT CAST(0 AS BIGINT) AS turn, line_text AS old_text, line_text AS new_text FROM category_lines
    UNION ALL
    SELECT turns.turn, new_text, regexp_replace(new_text, regex, '', 'g')
    FROM stages JOIN turns ON turns.turn = stages.turn + 1
),
effects AS (
    SELECT *, len({sql.split_fields("old_text")}) = 4 AS was_accepted, len({sql.split_fields("new_text")}) = 4 AS is_accepted
    FROM stages WHERE old_text <> new_text
)
SELECT pattern_no, regex, count(old_text) AS lines_changed,
    CAST(coalesce(sum(length(old_text) - length(new_text)), 0) AS BIGINT) AS chars_removed,
    count(*) FILTER (was_accepted AND NOT is_accepted) AS lines_lost,
    count(*) FILTER (is_accepted AND NOT was_accepted) AS lines_gained
FROM turns LEFT JOIN effects USING (turn) GROUP BY ALL
"""


def leftover_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find decorative characters and symbol sequences that the noise patterns do not remove."""
    return quality.find_residual_noise(Catalogue(spark, data_dir).clean_names())


LEFTOVER_NOISE_SQL = rf"""
WITH {sql.CLEAN_NAME_CTES}
SELECT noise, count(*) AS occurrences, count(DISTINCT shop_id) AS shops
FROM (SELECT shop_id, unnest(regexp_extract_all(clean_name, '[^\x00-\x20\pL\pM\pN]+')) AS noise FROM names)
GROUP BY noise
"""


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw spelling variants of each cleaned category name and report the most frequent one."""
    return quality.find_spelling_variants(Catalogue(spark, data_dir).clean_names())


NAME_SPELLING_VARIANTS_SQL = f"""
WITH {sql.CLEAN_NAME_CTES}
SELECT clean_name, count(*) AS row_count, count(DISTINCT shop_id) AS shops, count(DISTINCT cat_name) AS spellings,
    first(cat_name ORDER BY uses DESC, cat_name) AS usual_spelling
FROM (SELECT *, count(*) OVER (PARTITION BY cat_name) AS uses FROM names) GROUP BY clean_name
"""
