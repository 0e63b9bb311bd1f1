"""Inverted indexing, keyword extraction and similarity search over shop documents.

``counts`` is a materialized ``(shop_id, word, cnt)`` table; each function scans it several times.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, desc, log

from shelfmill.operators.concatenation import collect_sorted
from shelfmill.operators.neighbours import sparse_neighbours
from shelfmill.operators.ranking import top_per_group, top_per_group_in_parts
from shelfmill.operators.skew import skew_join
from shelfmill.sources.scratch import materialize, materialize_with_metrics

# Broadcast this many of the most frequent words to avoid a shuffle. They cover most rows and all hot keys.
COMMON_WORDS = 50_000


def build_inverted_index(counts: DataFrame) -> DataFrame:
    """Build each word's posting list of ascending shop ids as ``(word, part_no, parts, shops, shop_ids)`` parts."""
    return collect_sorted(counts, "word", "shop_id").selectExpr(
        "word", "part_no", "parts", "item_count AS shops", "shop_id AS shop_ids"
    )


def with_idf(counts: DataFrame) -> DataFrame:
    """Add ``word_shops``, the document frequency, and ``idf``, computed as ``log(total shops / word_shops)``."""
    num_shops = counts.select("shop_id").distinct().count()
    doc_freq = count("*")
    word_idf = counts.groupBy("word").agg(
        doc_freq.alias("word_shops"), log(num_shops / doc_freq).alias("idf")
    )
    word_idf = materialize(word_idf)
    common_idf = broadcast(
        materialize(word_idf.orderBy(desc("word_shops"), "word").limit(COMMON_WORDS))
    )
    long_tail = counts.join(common_idf, "word", "anti").join(
        word_idf.hint("merge"), "word"
    )
    return counts.join(common_idf, "word").unionByName(long_tail)


def extract_keywords(counts: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` words per shop by TF-IDF score."""
    score = col("cnt") * col("idf")
    weighted = with_idf(counts).drop("word_shops")
    order_by = [_desc_rounded(score, 9), "word"]
    top_words = top_per_group_in_parts(
        weighted, ["shop_id"], order_by, n, split_by="word", keys_from=counts
    )
    return top_words.select("shop_id", "place", "word", "cnt", score.alias("score"))


def most_relevant_shops(
    counts: DataFrame, n: int, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the top ``n`` shops per word by BM25, whose length normalization keeps long documents from dominating."""
    doc_lengths, metrics = materialize_with_metrics(
        counts.groupBy("shop_id").agg(F.sum("cnt").alias("length")),
        shops=count("*"),
        mean=avg("length"),
    )
    doc_freq = count("*")
    word_idf = counts.groupBy("word").agg(
        log(1 + (metrics["shops"] - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    length_norm = k1 * (1 - b + b * col("length") / metrics["mean"])
    score = col("idf") * (k1 + 1) * col("cnt") / (col("cnt") + length_norm)
    joined = skew_join(
        skew_join(counts, doc_lengths, ["shop_id"]),
        word_idf,
        ["word"],
        keys_from=counts,
    )
    top_shops = top_per_group(
        joined.withColumn("score", score),
        ["word"],
        [_desc_rounded("score", 9), "shop_id"],
        n,
    )
    return top_shops.select("word", "place", "shop_id", "score")


def find_similar_shops(counts: DataFrame, n: int, min_similarity: float) -> DataFrame:
    """Find up to ``n`` nearest neighbours per shop with a TF-IDF cosine similarity of at least ``min_similarity``."""
    weights = with_idf(counts).selectExpr(
        "shop_id AS id", "word AS feature", "cnt * idf AS weight"
    )
    return sparse_neighbours(weights, n, min_similarity).toDF(
        "shop_id", "other_shop_id", "similarity"
    )


def resolve_shop_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(shop_id, trade)`` row per shop, dropping shops with conflicting labels."""
    trades = labels.groupBy("shop_id").agg(
        F.min("trade").alias("trade"), F.max("trade").alias("last_trade")
    )
    return trades.filter("trade = last_trade").drop("last_trade")


def extract_trade_keywords(counts: DataFrame, labels: DataFrame, n: int) -> DataFrame:
    """Each trade's ``n`` most distinctive words, by the chi-square test against all other labelled shops."""
    shops = resolve_shop_labels(labels).join(
        counts.select("shop_id").distinct(), "shop_id"
    )
    shops, metrics = materialize_with_metrics(shops, shops=count("*"))
    observed = (
        skew_join(counts, shops, ["shop_id"])
        .groupBy("trade", "word")
        .agg(count("*").alias("shops"))
    )
    observed = materialize(observed)
    contingency = skew_join(
        observed, shops.groupBy("trade").agg(count("*").alias("in_trade")), ["trade"]
    )
    contingency = skew_join(
        contingency,
        observed.groupBy("word").agg(F.sum("shops").alias("with_word")),
        ["word"],
        keys_from=observed,
    )

    # Rows are filtered on the sign of the excess over the expected count, so use exact decimals that cannot overflow.
    decimal_cols = {
        name: col(name).cast("decimal(18)")
        for name in ("shops", "in_trade", "with_word")
    }
    excess = (
        decimal_cols["shops"] * metrics["shops"]
        - decimal_cols["in_trade"] * decimal_cols["with_word"]
    ).cast("double")
    num_shops = float(metrics["shops"])
    in_trade = col("in_trade")
    with_word = col("with_word")
    marginal_product = (
        with_word * (num_shops - with_word) * in_trade * (num_shops - in_trade)
    )
    scored = contingency.withColumn("excess", excess).filter("excess > 0")
    scored = scored.withColumn(
        "chi_square", num_shops * (col("excess") * col("excess")) / marginal_product
    )
    top_words = top_per_group(
        scored, ["trade"], [_desc_rounded("chi_square", 6), "word"], n
    )
    return top_words.select("trade", "place", "word", "shops", "chi_square")


def _desc_rounded(score: Column | str, decimals: int) -> Column:
    """Return a descending sort expression, rounded so that scores differing only by floating-point error tie."""
    return F.round(score, decimals).desc()
