"""Multinomial naive Bayes classifier that predicts a shop's trade from its word counts.

The model is stored as a DataFrame with one row per word, so training is an aggregation, prediction is a join, and
the vocabulary size does not need to be capped.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    expr,
    lit,
    log,
    when,
)

from shelfmill.operators.skew import skew_join
from shelfmill.plans.search import resolve_shop_labels
from shelfmill.sources.scratch import materialize, materialize_with_metrics

MAX_TRADES = 1000

# Weights and log-likelihood ratios are fixed-point integers (thousandths), so sums are independent of addition order.
_SCALE = 1000

# Sublinear term frequency scaling prevents one very large shop from dominating its trade.
_WEIGHT_EXPR = f"bigint({_SCALE} * (1 + ln(cnt)))"


@dataclass(frozen=True)
class TradeModel:
    trades: Sequence[str]
    priors: Sequence[int]
    words: DataFrame  # (word, evidence): the word's log-likelihood ratio for each trade versus all trades

    @classmethod
    def fit(
        cls, word_counts: DataFrame, labels: DataFrame, smoothing: float = 0.8
    ) -> "TradeModel":
        """Train on the word counts of the shops in ``labels``, a DataFrame of ``(shop_id, trade)``.

        ``smoothing`` is the weight of the global word distribution when interpolated with each trade's distribution.
        """
        class_counts = dict(
            labels.groupBy("trade").count().orderBy("trade").take(MAX_TRADES + 1)
        )
        if not 0 < len(class_counts) <= MAX_TRADES:
            raise ValueError(
                f"training needs labelled shops of 1 to {MAX_TRADES} trades"
            )
        trade_filters = {
            f"trade_{i}": col("trade") == trade for i, trade in enumerate(class_counts)
        }
        weight = expr(_WEIGHT_EXPR)
        trade_aggs = [
            F.sum(when(cond, weight).otherwise(0)).alias(name)
            for name, cond in trade_filters.items()
        ]
        word_stats, totals = materialize_with_metrics(
            skew_join(word_counts, labels, ["shop_id"])
            .groupBy("word")
            .agg(F.sum(weight).alias("overall"), *trade_aggs),
            **{name: F.sum(name) for name in ("overall", *trade_filters)},
        )
        lifts = (
            (col(name) / totals[name]) / (col("overall") / totals["overall"])
            for name in trade_filters
        )
        llr = array(
            *(_SCALE * log(smoothing + (1 - smoothing) * lift) for lift in lifts)
        )
        priors = [
            int(_SCALE * _SCALE * math.log(num_shops))
            for num_shops in class_counts.values()
        ]
        return cls(
            list(class_counts),
            priors,
            word_stats.select("word", llr.cast("array<bigint>").alias("evidence")),
        )

    def predict(self, word_counts: DataFrame) -> DataFrame:
        """Return ``(shop_id, predicted_trade)``. Shops with only out-of-vocabulary words get the most common trade."""
        score_exprs = (
            f"{prior} + coalesce(sum(weight * evidence[{i}]), 0)"
            for i, prior in enumerate(self.priors)
        )
        joined = skew_join(word_counts, self.words, ["word"], "left").withColumn(
            "weight", expr(_WEIGHT_EXPR)
        )
        scored = joined.groupBy("shop_id").agg(
            expr(f"array({', '.join(score_exprs)}) AS scores")
        )
        best_pos = array_position("scores", array_max("scores")).cast("int")
        return scored.select(
            "shop_id",
            element_at(lit(list(self.trades)), best_pos).alias("predicted_trade"),
        )


@dataclass(frozen=True)
class Classification:
    shops: DataFrame  # (shop_id, split, trade, predicted_trade)
    test_shops: int
    accuracy: float | None


def classify_shops(
    word_counts: DataFrame, labels: DataFrame, holdout_modulus: int = 5
) -> Classification:
    """Predict a trade for every shop in ``word_counts`` and evaluate accuracy on a holdout set.

    The holdout set consists of the labelled shops whose id is divisible by ``holdout_modulus``.
    """
    split = (
        when(col("trade").isNull(), "unlabelled")
        .when(col("shop_id") % holdout_modulus == 0, "test")
        .otherwise("train")
    )
    all_shops = (
        word_counts.select("shop_id")
        .distinct()
        .join(resolve_shop_labels(labels), "shop_id", "left")
    )
    shops = materialize(all_shops.select("shop_id", split.alias("split"), "trade"))
    if shops.isEmpty():
        return Classification(
            shops.withColumn("predicted_trade", col("trade")), 0, None
        )
    model = TradeModel.fit(
        word_counts, shops.filter("split = 'train'").select("shop_id", "trade")
    )
    predictions, metrics = materialize_with_metrics(
        shops.join(model.predict(word_counts), "shop_id"),
        test_shops=expr("count_if(split = 'test')"),
        accuracy=expr("avg(if(split = 'test', int(predicted_trade = trade), null))"),
    )
    return Classification(predictions, **metrics)
