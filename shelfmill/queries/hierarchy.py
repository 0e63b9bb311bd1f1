"""Category trees and shop chains."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from shelfmill.plans import hierarchy
from shelfmill.queries import sql
from shelfmill.queries.catalogue import Catalogue
from shelfmill.sources.tables import read_table


def broken_parent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories whose parent is missing, belongs to another shop or is a self-reference."""
    return hierarchy.find_broken_links(read_table(spark, data_dir, "shop_categories"))


BROKEN_PARENT_LINKS_SQL = """
SELECT DISTINCT shop_id, cat_id, parent_cat_id,
    CASE WHEN parent_cat_id = cat_id THEN 'self'
        WHEN parent_cat_id IN (SELECT cat_id FROM shop_categories) THEN 'other_shop'
        ELSE 'missing' END AS problem
FROM shop_categories link
WHERE shop_id IS NOT NULL AND parent_cat_id <> 0 AND (parent_cat_id = cat_id OR NOT EXISTS (
    SELECT 1 FROM shop_categories WHERE shop_id = link.shop_id AND cat_id = link.parent_cat_id))
"""


def category_tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's topmost ancestor, depth and name path, flagging orphans and cycles."""
    return hierarchy.tree_paths(read_table(spark, data_dir, "shop_categories"))


_ANCESTOR_WALK_CTES = f"""nodes AS (
    SELECT shop_id, cat_id, min(parent_cat_id) AS parent, coalesce({sql.trim("min(cat_name)")}, '') AS name
    FROM shop_categories WHERE shop_id IS NOT NULL GROUP BY shop_id, cat_id
),
walks AS (
    SELECT shop_id, cat_id, parent, [cat_id] AS ids, [name] AS names FROM nodes
    UNION ALL
    SELECT walks.shop_id, walks.cat_id, above.parent, [above.cat_id] || ids, [above.name] || names
    FROM walks JOIN nodes above ON above.shop_id = walks.shop_id AND above.cat_id = nullif(walks.parent, 0)
    WHERE NOT list_contains(ids, above.cat_id)
)"""

CATEGORY_TREE_PATHS_SQL = f"""
WITH RECURSIVE {_ANCESTOR_WALK_CTES}
SELECT shop_id, cat_id,
    CASE WHEN parent = 0 THEN 'rooted' WHEN list_contains(ids, parent) THEN 'looped' ELSE 'orphaned' END AS status,
    if(status = 'looped', NULL, ids[1]) AS top_cat_id,
    if(status = 'looped', NULL, CAST(len(ids) - 1 AS INTEGER)) AS depth,
    if(status = 'looped', NULL, names) AS name_path
FROM walks QUALIFY row_number() OVER (PARTITION BY shop_id, cat_id ORDER BY len(ids) DESC) = 1
"""


def category_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and height of each category's subtree, to identify oversized branches."""
    return hierarchy.subtree_sizes(read_table(spark, data_dir, "shop_categories"))


CATEGORY_SUBTREE_SIZES_SQL = f"""
WITH RECURSIVE {_ANCESTOR_WALK_CTES}
SELECT shop_id, ids[1] AS cat_id, count(*) FILTER (len(ids) = 2) AS children, count(*) - 1 AS descendants,
    CAST(max(len(ids)) - 1 AS INTEGER) AS height
FROM walks GROUP BY shop_id, ids[1]
"""


def parent_child_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parent-child name pairs used by multiple shops, as input for a shared taxonomy."""
    return hierarchy.count_parent_child_name_pairs(
        Catalogue(spark, data_dir).clean_names()
    )


PARENT_CHILD_NAME_PAIRS_SQL = f"""
WITH {sql.CLEAN_NAME_CTES},
uses AS (
    SELECT child.shop_id, parent.clean_name AS parent_name, child.clean_name AS child_name,
        count(DISTINCT child.shop_id) OVER (PARTITION BY parent.clean_name) AS parent_shops
    FROM names child JOIN names parent ON parent.shop_id = child.shop_id AND parent.cat_id = child.parent_cat_id
    WHERE child.parent_cat_id NOT IN (0, child.cat_id)
)
SELECT parent_name, child_name, count(DISTINCT shop_id) AS shops, shops / any_value(parent_shops) AS share
FROM uses GROUP BY parent_name, child_name HAVING shops >= 2
"""


def shop_chains(
    spark: SparkSession,
    data_dir: str,
    min_jaccard: Fraction = Fraction(7, 10),
    min_names: int = 5,
) -> DataFrame:
    """Group shops into chains: connected components linked by the Jaccard similarity of their category names."""
    return hierarchy.find_shop_chains(
        Catalogue(spark, data_dir).clean_names(), min_jaccard, min_names
    )


SHOP_CHAINS_SQL = f"""
WITH RECURSIVE {sql.CLEAN_NAME_CTES},
sets AS (
    SELECT shop_id, clean_name, count(*) OVER (PARTITION BY shop_id) AS size
    FROM names WHERE shop_id IS NOT NULL GROUP BY shop_id, clean_name QUALIFY size >= 5
),
links AS MATERIALIZED (
    SELECT one.shop_id AS a, other.shop_id AS b
    FROM sets one JOIN sets other ON one.clean_name = other.clean_name AND one.shop_id <> other.shop_id
    GROUP BY a, b, one.size, other.size HAVING 10 * count(*) >= 7 * (one.size + other.size - count(*))
),
reached AS (SELECT a, a AS b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b)
SELECT a AS shop_id, min(b) AS chain_id, count(*) AS chain_size FROM reached GROUP BY a
"""
