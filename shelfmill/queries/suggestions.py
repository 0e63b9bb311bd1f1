"""Autocomplete and typo correction suggestions for category names."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.plans import suggestions
from shelfmill.queries import sql
from shelfmill.queries.catalogue import Catalogue
from shelfmill.sources.scratch import scratch_path, write_table

_NAME_USAGE_CTES = f"""{sql.CLEAN_NAME_CTES},
usage AS MATERIALIZED (
    SELECT clean_name, count(DISTINCT shop_id) AS shops FROM names WHERE shop_id IS NOT NULL GROUP BY ALL
)"""


def category_name_completions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n: int = 10,
    min_shops: int = 2,
) -> DataFrame:
    """Write an autocomplete table with the top ``n`` names for each prefix, ranked by shop count."""
    completions = suggestions.completions(
        Catalogue(spark, data_dir).clean_names(), n, min_shops
    )
    return write_table(completions, output or scratch_path(spark, "completions"))


CATEGORY_NAME_COMPLETIONS_SQL = f"""
WITH {_NAME_USAGE_CTES}
SELECT left(clean_name, size) AS typed,
    CAST(row_number() OVER (PARTITION BY typed ORDER BY shops DESC, clean_name) AS INTEGER) AS place, clean_name, shops
FROM (SELECT *, unnest(generate_series(1, length(clean_name))) AS size FROM usage WHERE shops >= 2)
QUALIFY place <= 10
"""


def name_typo_candidates(
    spark: SparkSession, data_dir: str, min_length: int = 4
) -> DataFrame:
    """Find likely typos: names at Levenshtein distance 1 from a name used by more shops."""
    return suggestions.find_typo_candidates(
        Catalogue(spark, data_dir).clean_names(), min_length
    )


NAME_TYPO_CANDIDATES_SQL = f"""
WITH {_NAME_USAGE_CTES},
long_names AS (SELECT * FROM usage WHERE length(clean_name) >= 4),
shortened AS MATERIALIZED (
    SELECT clean_name, place, left(clean_name, place - 1) || substr(clean_name, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(clean_name))) AS place FROM long_names)
),
pairs AS (
    SELECT one.clean_name, other.clean_name AS neighbour FROM shortened one JOIN shortened other USING (place, rest)
    UNION SELECT clean_name, rest FROM shortened
    UNION SELECT rest, clean_name FROM shortened
)
SELECT own.clean_name, own.shops, other.clean_name AS suggested_name, other.shops AS suggested_shops
FROM pairs JOIN long_names own USING (clean_name) JOIN long_names other ON other.clean_name = neighbour
WHERE other.shops > own.shops
QUALIFY row_number() OVER (PARTITION BY own.clean_name ORDER BY other.shops DESC, other.clean_name) = 1
"""
