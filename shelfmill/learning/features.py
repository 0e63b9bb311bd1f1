"""Weighted bag-of-words shop features for the unsupervised models."""

from pyspark.sql import DataFrame

from shelfmill.plans.search import with_idf


def build_shop_features(word_counts: DataFrame) -> DataFrame:
    """Return ``(id, feature, weight)`` with sublinear TF-IDF weights.

    A word used by only one shop says nothing about similarity and gets zero weight. Weights are scaled to whole
    numbers so that sums are order-independent and identical shops get exactly the same vector.
    """
    weight_expr = "if(word_shops > 1, rint((1 + ln(cnt)) * idf * 1e6), 0)"
    return with_idf(word_counts).selectExpr(
        "shop_id AS id", "word AS feature", f"{weight_expr} AS weight"
    )
