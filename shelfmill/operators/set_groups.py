"""Exact clustering of sets that are linked, directly or transitively, by Jaccard similarity.

Candidates are generated by prefix filtering (Chaudhuri, Ganti and Kaushik, 2006): with items sorted by ascending
frequency, two similar sets must share an item in their prefixes. Only connectivity is needed, so a linear-time
first pass connects most of each component, and a second pass compares only sets still in different components.
This avoids all-pairs comparison within large clusters of duplicates or near-duplicates.
"""

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    floor,
    lit,
    log2,
    min_by,
    nvl,
    percentile_approx,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from shelfmill.operators.components import connected_components
from shelfmill.operators.ranking import count_by
from shelfmill.operators.skew import skew_join
from shelfmill.operators.vectors import (
    Tile,
    bucket_mates,
    compare_in_tiles,
    dot_products,
    fingerprint,
)
from shelfmill.settings import TILE_ROWS, VECTOR_FEATURES
from shelfmill.sources.scratch import materialize, materialize_with_metrics

# The first pass buckets each set by this many of its rarest items.
FIRST_PASS_ITEMS = 32

_QUANTILE_ACCURACY = 1000


def group_similar_sets(
    set_items: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Cluster sets given as ``(id, item)`` rows, returning ``(id, component)`` for each set linked to another.

    Two sets with at least ``min_size`` distinct items are linked if their Jaccard similarity is at least
    ``threshold``. Each component is identified by its smallest id. Items are compared by a 64-bit hash.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must lie above 0 and up to 1, not {threshold}")
    index = _PrefixIndex(set_items, threshold, min_size)
    components = connected_components(index.copies.union(index.first_links()))
    postings, metrics = materialize_with_metrics(
        index.undecided_postings(components), postings=count("*")
    )
    if not metrics["postings"]:
        return components
    edges, metrics = materialize_with_metrics(
        index.remaining_links(postings), links=count("*")
    )
    return (
        connected_components(edges.union(components))
        if metrics["links"]
        else components
    )


class _PrefixIndex:
    """Inverted index from prefix items to sets, with one representative per group of exact duplicates."""

    def __init__(self, set_items: DataFrame, threshold: Fraction, min_size: int):
        self._spark = set_items.sparkSession
        self._threshold = threshold
        entries = _compute_feature_rarity(set_items)
        set_stats = entries.groupBy("id").agg(
            count("*").alias("size"),
            count("rarity").alias("shared"),
            fingerprint("feature").alias("print"),
        )
        min_overlap = f"(size * {threshold.numerator} + {threshold.denominator - 1}) DIV {threshold.denominator}"
        set_stats = set_stats.selectExpr(
            "*",
            f"shared - {min_overlap} + 1 AS prefix",
            f"shared > {VECTOR_FEATURES.of(self._spark)} AS long",
        )
        # A set with too many items unique to it has no shared items in its prefix, so it cannot match another set.
        set_stats, metrics = materialize_with_metrics(
            set_stats.filter(f"size >= {min_size} AND prefix > 0"),
            long=count_if("long"),
        )
        representatives = set_stats.groupBy("print", "size", "prefix", "long").agg(
            F.min("id").alias("id")
        )
        duplicates = skew_join(
            set_stats, representatives.selectExpr("print", "id AS a"), ["print"]
        )
        self.copies = duplicates.selectExpr("a", "id AS b")

        shared_entries = skew_join(
            entries.filter("rarity IS NOT NULL"), representatives.drop("print"), ["id"]
        )
        self._entries = None
        if metrics["long"]:
            self._entries = shared_entries = materialize(
                shared_entries.withColumn("weight", lit(1))
            )
        self._packed = materialize(_collect_features(shared_entries.filter("NOT long")))
        self._postings = self._packed.selectExpr(
            "id",
            "size",
            "false AS long",
            "posexplode(slice(features, 1, prefix)) AS (position, bucket)",
        )
        if metrics["long"]:
            long_postings = _approximate_prefixes(
                self._entries.filter("long"), threshold
            )
            self._postings = materialize(
                self._postings.unionByName(long_postings, allowMissingColumns=True)
            )

    def first_links(self) -> DataFrame:
        """Find edges within each block of a bucket, and between each long set and the bucket's first long set."""
        first_pass = self._postings.filter(
            col("position") < FIRST_PASS_ITEMS
        ).withColumn("probe", lit(True))
        edges = self._packed_links(first_pass, diagonal_only=True)
        if self._entries is None:
            return edges
        long_postings = self._postings.filter("long")
        pivots = long_postings.groupBy("bucket").agg(
            F.min("id").alias("id"), min_by("size", "id").alias("size")
        )
        return edges.union(self._joined_links(bucket_mates(pivots, long_postings)))

    def undecided_postings(self, components: DataFrame) -> DataFrame:
        """Return the postings of buckets that the first pass only partly compared and that span multiple components.

        Sets in a bucket's largest component do not need to probe, because probes from the other components find them.
        """
        postings = self._postings.join(components, "id", "left").withColumn(
            "component", nvl("component", "id")
        )
        was_skipped = col("long") | (col("position") >= FIRST_PASS_ITEMS)
        unresolved_buckets = (
            postings.groupBy("bucket", "component")
            .agg(count("*").alias("members"), F.max(was_skipped).alias("unseen"))
            .groupBy("bucket")
            .agg(
                count("*").alias("components"),
                (
                    F.max("unseen") | (F.sum("members") > TILE_ROWS.of(self._spark))
                ).alias("partial"),
                F.max(struct("members", "component"))["component"].alias("largest"),
            )
            .filter("components > 1 AND partial")
            .select("bucket", "largest")
        )
        return skew_join(postings, unresolved_buckets, ["bucket"]).withColumn(
            "probe", expr("component != largest")
        )

    def remaining_links(self, postings: DataFrame) -> DataFrame:
        edges = self._packed_links(postings.filter("NOT long"), diagonal_only=False)
        if self._entries is None:
            return edges
        cross_component = "one.component != other.component"
        long_probe_pairs = bucket_mates(
            postings.filter("long AND probe"), postings, cross_component
        )
        long_target_pairs = bucket_mates(
            postings.filter("long AND NOT probe"),
            postings.filter("probe"),
            cross_component,
        )
        return edges.union(
            self._joined_links(long_probe_pairs.union(long_target_pairs).distinct())
        )

    def _packed_links(self, postings: DataFrame, diagonal_only: bool) -> DataFrame:
        vectors = self._packed.selectExpr(
            "id", "size", "features", "array_repeat(1Y, size(features)) AS weights"
        )
        extract_edges = partial(_spanning_links, threshold=self._threshold)
        return compare_in_tiles(
            postings,
            vectors,
            extract_edges,
            "a bigint, b bigint",
            diagonal_only=diagonal_only,
        )

    def _joined_links(self, pairs: DataFrame) -> DataFrame:
        smaller, larger = col("size_a"), col("size_b")
        candidates = materialize(
            pairs.filter(
                _meets_jaccard_threshold(smaller, smaller, larger, self._threshold)
            )
        )
        overlaps = dot_products(candidates, self._entries)
        return overlaps.filter(
            _meets_jaccard_threshold(col("product"), smaller, larger, self._threshold)
        ).select("a", "b")


def _meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check the Jaccard threshold using integer arithmetic. Accepts Spark columns or NumPy arrays."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _compute_feature_rarity(set_items: DataFrame) -> DataFrame:
    """Return ``(id, feature, rarity)``. ``rarity`` is the feature sort key, null for features unique to one set."""
    entries = materialize(
        set_items.select("id", xxhash64("item").alias("feature")).distinct()
    )
    # Pack a log-frequency bucket above 40 hash bits, so ties are rare and the value is exact as a double.
    rarity = shiftleft(floor(log2("cnt") * 16), 40) + shiftrightunsigned("feature", 24)
    shared_features = (
        count_by(entries, "feature")
        .filter("cnt > 1")
        .select("feature", rarity.alias("rarity"))
    )
    return materialize(skew_join(entries, shared_features, ["feature"], "left"))


def _collect_features(entries: DataFrame) -> DataFrame:
    sorted_features = sort_array(collect_list(struct("rarity", "feature")))["feature"]
    return entries.groupBy("id", "size", "prefix").agg(
        sorted_features.alias("features")
    )


def _approximate_prefixes(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Build postings for sets that are too long to sort in a single task.

    A quantile sketch estimates the prefix cutoff. Its error bound is added, since a longer prefix is safe.
    """
    error_margin = 2 / _QUANTILE_ACCURACY + 2 / VECTOR_FEATURES.of(entries.sparkSession)
    quantile = min(1.0, float(1 - threshold) + error_margin)
    cutoffs = entries.groupBy("id").agg(
        percentile_approx("rarity", quantile, _QUANTILE_ACCURACY).alias("last")
    )
    prefixes = skew_join(entries, cutoffs, ["id"]).filter("rarity <= last")
    return prefixes.select("id", "size", "long", col("feature").alias("bucket"))


def _spanning_links(tile: Tile, threshold: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the tile's similarity graph to at most one edge per set, preserving its connected components."""
    rows, cols = np.nonzero(
        _meets_jaccard_threshold(
            tile.products, tile.probe_sizes[:, None], tile.target_sizes, threshold
        )
    )
    ids, positions = np.unique(
        np.concatenate([tile.probes, tile.targets]), return_inverse=True
    )
    edges = np.stack([positions[rows], positions[len(tile.probes) + cols]])
    root = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
    is_non_root = root != np.arange(len(ids))
    return ids[root[is_non_root]], ids[is_non_root]
