"""Category name statistics."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.plans import names
from shelfmill.queries import sql
from shelfmill.sources.scratch import scratch_path, write_table
from shelfmill.sources.tables import read_table


def top_category_names(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent category names in the dumps."""
    return names.top_names(
        names.name_counts(read_table(spark, data_dir, "category_lines")), n
    )


TOP_CATEGORY_NAMES_SQL = f"""
WITH {sql.CATEGORY_LINE_CTES}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, cat_name) AS INTEGER) AS place,
    cat_name AS value, count(*) AS cnt
FROM accepted GROUP BY cat_name QUALIFY place <= 10
"""


def name_frequency_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of dump lines covered by the most frequent names, to help choose a threshold."""
    return names.frequency_coverage(
        names.name_counts(read_table(spark, data_dir, "category_lines"))
    )


NAME_FREQUENCY_COVERAGE_SQL = f"""
WITH {sql.CATEGORY_LINE_CTES}, counts AS (SELECT count(*) AS cnt FROM accepted GROUP BY cat_name)
SELECT DISTINCT cnt, count(*) OVER (PARTITION BY cnt) AS names,
    count(*) OVER (ORDER BY cnt DESC) AS names_at_least,
    sum(cnt) OVER (ORDER BY cnt DESC) / sum(cnt) OVER () AS line_share
FROM counts
"""


def daily_top_names(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent names per export day, with their rank on the previous day."""
    return names.daily_leaders(read_table(spark, data_dir, "category_lines"), n)


DAILY_TOP_NAMES_SQL = f"""
WITH {sql.CATEGORY_LINE_CTES},
counts AS (
    SELECT {sql.utc_date("exported_at")} AS export_day, cat_name AS value, count(*) AS cnt
    FROM accepted GROUP BY ALL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY export_day ORDER BY cnt DESC, value) AS place FROM counts)
SELECT today.export_day, CAST(today.place AS INTEGER) AS place, today.value, today.cnt,
    earlier.place AS previous_place
FROM ranked today
LEFT JOIN ranked earlier ON earlier.value = today.value AND earlier.export_day = today.export_day - 1
WHERE today.place <= 10
"""


def category_name_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each category's name history as an SCD Type 2 table, with a validity period per version."""
    history = names.build_name_history(read_table(spark, data_dir, "category_lines"))
    return write_table(history, output or scratch_path(spark, "history"))


CATEGORY_NAME_HISTORY_SQL = f"""
WITH {sql.CATEGORY_LINE_CTES},
exports AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, cat_id, exported_at ORDER BY file_name DESC, byte_offset DESC) = 1
),
changes AS (
    SELECT * FROM exports
    QUALIFY cat_name IS DISTINCT FROM lag(cat_name) OVER (PARTITION BY shop_id, cat_id ORDER BY exported_at)
)
SELECT shop_id, cat_id, CAST(row_number() OVER in_time AS INTEGER) AS version_no, cat_name,
    exported_at AS valid_from, lead(exported_at) OVER in_time AS valid_to
FROM changes WINDOW in_time AS (PARTITION BY shop_id, cat_id ORDER BY exported_at)
"""
