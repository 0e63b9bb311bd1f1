"""Autocomplete and typo correction based on widely used category names.

``names`` contains catalogue rows with a ``clean_name`` column.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    explode,
    expr,
    length,
    lit,
    sequence,
)

from shelfmill.operators.ranking import number_rows, top_per_group
from shelfmill.operators.skew import skew_join
from shelfmill.settings import SHUFFLE_PARTITIONS
from shelfmill.sources.scratch import materialize


def completions(names: DataFrame, n: int, min_shops: int) -> DataFrame:
    """Return the top ``n`` completions of each name prefix by shop count, as ``(typed, place, clean_name, shops)``."""
    candidates = _count_shops_per_name(names).filter(col("shops") >= min_shops)
    prefix_lengths = candidates.withColumn(
        "length", explode(sequence(lit(1), length("clean_name")))
    )
    prefixes = prefix_lengths.selectExpr(
        "left(clean_name, length) AS typed", "clean_name", "shops"
    )
    top_completions = top_per_group(
        prefixes, ["typed"], [desc("shops"), "clean_name"], n
    )
    return top_completions.select("typed", "place", "clean_name", "shops")


def find_typo_candidates(names: DataFrame, min_length: int) -> DataFrame:
    """Find names at edit distance 1 from a name used by more shops, and suggest the most widely used match.

    A deletion variant is a name with the character at position ``gap`` removed, or the whole name for gap 0. Two names
    are one edit apart if and only if they share a variant at the same gap or one is a variant of the other. Keeping only
    the top-ranked name per variant and gap therefore avoids pairwise comparison. Variants are shuffled as 128-bit hashes
    and names as ranks, so row size is independent of name length.
    """
    shop_counts = _count_shops_per_name(
        names.filter(length("clean_name") >= min_length)
    )
    ranked = number_rows(
        shop_counts.withColumn("rarity", -col("shops")),
        ["rarity", "clean_name"],
        "rank",
    )

    # Repartition first: variants multiply the data size, which Spark's file splits and size estimates do not account for.
    repartitioned = ranked.repartition(
        SHUFFLE_PARTITIONS.of(names.sparkSession), "rank"
    )
    min_ranks = (
        _generate_deletion_variants(repartitioned.filter("shops > 1"))
        .groupBy("half_0", "half_1", "gap")
        .agg(F.min("rank"))
    )
    variant_index = materialize(
        min_ranks.toDF("half_0", "best_half_1", "best_gap", "best")
    )
    # Half of the hash is enough to detect hot keys, and lets Spark skip building variants that it does not sample.
    candidates = skew_join(
        _generate_deletion_variants(repartitioned).hint("merge"),
        variant_index,
        ["half_0"],
        keys_from=_generate_deletion_variants(ranked),
    )
    neighbours = candidates.filter(
        "half_1 = best_half_1 AND (gap = best_gap OR gap = 0 OR best_gap = 0)"
    )

    higher_ranked_matches = neighbours.filter("best < rank")
    best_matches = materialize(
        higher_ranked_matches.groupBy("rank")
        .agg(F.min("best").alias("best"))
        .join(ranked, "rank")
    )
    name_lookup = ranked.selectExpr(
        "rank AS best", "clean_name AS suggested_name", "shops AS suggested_shops"
    )
    suggestions = skew_join(
        best_matches, name_lookup.filter("suggested_shops > 1"), ["best"]
    ).filter("suggested_shops > shops")
    return suggestions.select(
        "clean_name", "shops", "suggested_name", "suggested_shops"
    )


def _generate_deletion_variants(ranked: DataFrame) -> DataFrame:
    """Return ``(half_0, half_1, gap, rank)`` for every deletion variant of every name."""
    positions = ranked.withColumn(
        "gap", explode(sequence(lit(0), length("clean_name")))
    )
    variants = positions.withColumn(
        "stem", expr("left(clean_name, gap - 1) || substring(clean_name, gap + 1)")
    )
    return variants.selectExpr(
        *(f"xxhash64({seed}, stem) AS half_{seed}" for seed in (0, 1)), "gap", "rank"
    )


def _count_shops_per_name(names: DataFrame) -> DataFrame:
    return (
        names.filter("shop_id IS NOT NULL")
        .groupBy("clean_name")
        .agg(count_distinct("shop_id").alias("shops"))
    )
