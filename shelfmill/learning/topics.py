"""Product topic modeling using non-negative matrix factorization (NMF) of per-shop word weights."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    posexplode,
    sort_array,
    struct,
)

from shelfmill.learning.factorization import additive_parts
from shelfmill.learning.features import build_shop_features
from shelfmill.operators.ranking import top_per_group
from shelfmill.operators.skew import skew_join
from shelfmill.sources.scratch import materialize


@dataclass(frozen=True)
class Topics:
    mixes: DataFrame  # (shop_id, topic_no, share); positive shares only, summing to 1 per shop
    descriptions: (
        DataFrame  # (topic_no, leading_words); words are sorted by descending relevance
    )


def fit_topics(
    word_counts: DataFrame, num_topics: int, num_top_words: int = 10, seed: int = 0
) -> Topics:
    """Fit a topic model on all shops and words. Shops that match no topic get a uniform distribution.

    A word ranks highly for a topic if it is common among that topic's shops and rare among other shops.
    """
    shares = additive_parts(
        build_shop_features(word_counts), num_topics, seed=seed
    ).toDF("shop_id", "shares")
    shop_topics = shares.select(
        "shop_id", posexplode("shares").alias("topic_no", "share")
    ).filter("share > 0")

    topic_totals = array(*(expr(f"sum(shares[{i}])") for i in range(num_topics)))
    word_stats = (
        skew_join(word_counts, shares, ["shop_id"])
        .groupBy("word")
        .agg(count("*").alias("shops"), topic_totals.alias("by_topic"))
        .select("word", "shops", posexplode("by_topic").alias("topic_no", "own_shops"))
        .filter("own_shops > 0")
    )
    relevance = col("own_shops") * F.pow(col("own_shops") / col("shops"), 2)
    descriptions = (
        top_per_group(
            word_stats, ["topic_no"], [relevance.desc(), "word"], num_top_words
        )
        .groupBy("topic_no")
        .agg(
            sort_array(collect_list(struct("place", "word")))["word"].alias(
                "leading_words"
            )
        )
    )
    return Topics(shop_topics, materialize(descriptions))
