"""Analyze per-shop category trees and detect shop chains from shared categories."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    nullif,
    struct,
    when,
)

from shelfmill.functions.text import trim_controls
from shelfmill.operators.set_groups import group_similar_sets
from shelfmill.operators.skew import skew_join
from shelfmill.operators.trees import measure_subtrees, trace_paths
from shelfmill.sources.scratch import materialize

ROOT_PARENT = 0


def find_broken_links(categories: DataFrame) -> DataFrame:
    """Return the distinct links whose parent is the category itself, belongs to another shop, or is missing."""
    links = categories.select("shop_id", "cat_id", "parent_cat_id").dropna()
    links = links.filter(col("parent_cat_id") != ROOT_PARENT)
    parent_keys = categories.select("shop_id", col("cat_id").alias("parent_cat_id"))
    unmatched = skew_join(
        links, parent_keys.distinct(), ["shop_id", "parent_cat_id"], "anti"
    )
    broken_links = materialize(
        unmatched.unionByName(links.filter("cat_id = parent_cat_id")).distinct()
    )

    known_ids = parent_keys.select(
        "parent_cat_id", lit(True).alias("exists")
    ).distinct()
    problem = (
        when(col("cat_id") == col("parent_cat_id"), "self")
        .when(col("exists"), "other_shop")
        .otherwise("missing")
    )
    joined = skew_join(broken_links, known_ids, ["parent_cat_id"], "left")
    return joined.select("shop_id", "cat_id", "parent_cat_id", problem.alias("problem"))


def tree_paths(categories: DataFrame) -> DataFrame:
    """Return each category's top-level ancestor, depth and name path, flagging orphans and cycles in ``status``."""
    status = (
        when(col("rooted"), "rooted")
        .when(~col("rooted"), "orphaned")
        .otherwise("looped")
    )
    return trace_paths(_build_nodes(categories), ROOT_PARENT).select(
        col("tree").alias("shop_id"),
        col("node").alias("cat_id"),
        status.alias("status"),
        col("top").alias("top_cat_id"),
        (array_size("path") - 1).alias("depth"),
        col("path").alias("name_path"),
    )


def subtree_sizes(categories: DataFrame) -> DataFrame:
    """Return each category's child count, descendant count and subtree height."""
    nodes = _build_nodes(categories).select(
        "tree", "node", nullif("parent", lit(ROOT_PARENT)).alias("parent")
    )
    return measure_subtrees(nodes).selectExpr(
        "tree AS shop_id",
        "node AS cat_id",
        "children",
        "descendants",
        "int(height) AS height",
    )


def count_parent_child_name_pairs(names: DataFrame) -> DataFrame:
    """Count shops per pair of cleaned parent and child names, keeping pairs used by at least two shops.

    ``share`` is the pair's shop count divided by the number of shops with any child under that parent name.

    A parent with many names and many children would produce their Cartesian product. However, a pair shared by
    two shops can still be found with any one shop excluded. For each parent name, the category with the most
    children (the anchor) is therefore skipped during candidate generation and only probed for the other pairs.
    """
    categories = materialize(
        names.dropna(subset="shop_id").select(
            "shop_id", "cat_id", "parent_cat_id", "clean_name"
        )
    )
    parent_keys = ["shop_id", "family"]
    child_rows = categories.filter(
        (col("parent_cat_id") != ROOT_PARENT) & (col("parent_cat_id") != col("cat_id"))
    )
    children = child_rows.selectExpr(
        "shop_id", "parent_cat_id AS family", "clean_name AS child_name"
    )
    children = materialize(children.distinct())
    parents = categories.selectExpr(
        "shop_id", "cat_id AS family", "clean_name AS parent_name"
    )
    child_counts = children.groupBy(parent_keys).agg(count("*").alias("size"))
    parents = materialize(skew_join(parents, child_counts, parent_keys).distinct())

    anchors = parents.groupBy("parent_name").agg(
        count_distinct("shop_id").alias("parent_shops"),
        F.max(struct("size", *parent_keys)).alias("anchor"),
    )
    non_anchors = skew_join(
        parents, anchors.filter("parent_shops > 1"), ["parent_name"]
    )
    non_anchors = non_anchors.filter(
        "shop_id != anchor.shop_id OR family != anchor.family"
    )
    candidate_pairs = (
        skew_join(children, non_anchors, parent_keys)
        .groupBy("parent_name", "child_name", "parent_shops", "anchor")
        .agg(
            count_distinct(nullif("shop_id", "anchor.shop_id")).alias("other_shops"),
            expr("any(shop_id = anchor.shop_id)").alias("in_anchor_shop"),
        )
        .select("*", "anchor.shop_id", "anchor.family")
    )
    child_lookup = children.withColumn("in_anchor", lit(True))
    flagged_pairs = skew_join(
        materialize(candidate_pairs), child_lookup, [*parent_keys, "child_name"], "left"
    )
    return (
        flagged_pairs.withColumn(
            "shops", expr("other_shops + int(in_anchor_shop OR in_anchor IS NOT NULL)")
        )
        .filter("shops > 1")
        .selectExpr(
            "parent_name", "child_name", "shops", "shops / parent_shops AS share"
        )
    )


def find_shop_chains(
    names: DataFrame, min_overlap: Fraction, min_names: int
) -> DataFrame:
    """Find connected components of shops, linking those whose cleaned names have Jaccard similarity >= ``min_overlap``."""
    members = names.dropna(subset="shop_id").selectExpr(
        "shop_id AS id", "clean_name AS item"
    )
    shop_chains = group_similar_sets(members, min_overlap, min_names).toDF(
        "shop_id", "chain_id"
    )
    chain_sizes = shop_chains.groupBy("chain_id").agg(count("*").alias("chain_size"))
    return skew_join(shop_chains, chain_sizes, ["chain_id"]).select(
        "shop_id", "chain_id", "chain_size"
    )


def _build_nodes(categories: DataFrame) -> DataFrame:
    """Build one node per shop and category, resolving conflicts with the minimum parent id and minimum name."""
    return (
        categories.dropna(subset="shop_id")
        .groupBy(col("shop_id").alias("tree"), col("cat_id").alias("node"))
        .agg(
            F.min("parent_cat_id").alias("parent"),
            coalesce(trim_controls(F.min("cat_name")), lit("")).alias("label"),
        )
    )
