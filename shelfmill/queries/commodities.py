"""Commodity record statistics."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.plans import commodities
from shelfmill.queries import sql
from shelfmill.queries.catalogue import Catalogue
from shelfmill.sources.tables import read_table


def commodity_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field of the wide record, including its non-empty count and most frequent value."""
    return commodities.profile_fields(read_table(spark, data_dir, "commodity_records"))


COMMODITY_FIELD_PROFILE_SQL = """
WITH cells AS (
    SELECT generate_subscripts(f, 1) - 1 AS field_no, unnest(f) AS value
    FROM (SELECT string_split(record_text, chr(1)) AS f FROM commodity_records)
),
counts AS (SELECT field_no, value, count(*) AS cnt FROM cells WHERE value <> '' GROUP BY ALL)
SELECT CAST(field_no AS INTEGER) AS field_no, CAST(sum(cnt) AS BIGINT) AS filled, count(*) AS distinct_values,
    first(value ORDER BY cnt DESC, value) AS top_value, max(cnt) AS top_cnt,
    CAST(max(length(value)) AS INTEGER) AS max_length
FROM counts GROUP BY ALL
"""


def commodity_path_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct commodities at every level of the attribute path."""
    return commodities.path_rollup(read_table(spark, data_dir, "commodity_records"))


COMMODITY_PATH_ROLLUP_SQL = f"""
WITH {sql.COMMODITY_CTES}
SELECT depth, if(depth >= 1, level_1, '') AS level_1, if(depth >= 2, level_2, '') AS level_2,
    if(depth >= 3, level_3, '') AS level_3, count(*) AS records, count(DISTINCT commodity_id) AS commodities
FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM commodities) GROUP BY ALL
"""


def commodity_path_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commodity transitions between attribute paths, to detect renamed or commonly confused paths."""
    return commodities.count_path_transitions(
        read_table(spark, data_dir, "commodity_records")
    )


COMMODITY_PATH_MOVES_SQL = f"""
WITH {sql.COMMODITY_CTES},
exports AS (SELECT commodity_id, exported_at, max(path) AS path FROM commodities GROUP BY ALL)
SELECT earlier.path AS old_path, later.path AS new_path, count(*) AS moves,
    count(DISTINCT later.commodity_id) AS commodities
FROM exports later
ASOF JOIN exports earlier ON later.commodity_id = earlier.commodity_id AND later.exported_at > earlier.exported_at
GROUP BY ALL HAVING old_path <> new_path
"""


def category_name_path_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each category name to the most frequent attribute path among its commodities."""
    catalogue = Catalogue(spark, data_dir)
    return commodities.most_frequent_paths(
        catalogue.clean_names(), catalogue.table("commodity_records")
    )


CATEGORY_NAME_PATH_MAPPING_SQL = f"""
WITH {sql.CLEAN_NAME_CTES}, {sql.COMMODITY_CTES},
filings AS MATERIALIZED (
    SELECT commodity_id, path, {sql.parse_integer("f[2]", "BIGINT")} AS shop_id, {sql.parse_integer("f[3]", "BIGINT")} AS cat_id
    FROM commodities
),
filed AS (SELECT DISTINCT clean_name, commodity_id, path FROM filings JOIN names USING (shop_id, cat_id)),
totals AS (SELECT clean_name, count(DISTINCT commodity_id) AS total FROM filed GROUP BY ALL),
by_path AS (SELECT clean_name, path, count(*) AS cnt FROM filed GROUP BY ALL)
SELECT clean_name, total AS commodities, path AS usual_path, cnt AS path_commodities
FROM totals JOIN by_path USING (clean_name)
QUALIFY row_number() OVER (PARTITION BY clean_name ORDER BY cnt DESC, path) = 1
"""
