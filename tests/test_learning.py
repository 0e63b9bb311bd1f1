"""Evaluate the machine learning jobs against held-out labels and dictionaries."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, max_by

from shelfmill.learning.clusters import cluster_shops
from shelfmill.learning.lexicon import learn_dictionary
from shelfmill.learning.topics import fit_topics
from shelfmill.learning.trades import classify_shops
from shelfmill.plans.cleaning import CleaningConfig
from shelfmill.plans.search import resolve_shop_labels
from shelfmill.queries.catalogue import Catalogue
from shelfmill.sources.scratch import materialize
from tests import odd_tables
from tests.support import collect_multiset, create_df

TRADES = ["tea", "toys", "home"]


def cluster_purity(
    cluster_by_shop: dict[int, int], trade_by_shop: dict[int, str]
) -> float:
    """The share of the labelled shops that have the most common trade of their group."""
    label_counts = defaultdict(Counter)
    for shop_id in cluster_by_shop.keys() & trade_by_shop.keys():
        label_counts[cluster_by_shop[shop_id]][trade_by_shop[shop_id]] += 1
    return sum(max(counts.values()) for counts in label_counts.values()) / sum(
        map(Counter.total, label_counts.values())
    )


@pytest.fixture(scope="module")
def market(spark, folders):
    catalogue = Catalogue(spark, folders["medium"])
    return catalogue.word_counts(), catalogue.table("shop_labels")


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> tuple[str, dict[str, str]]:
    """Write a synthetic catalogue with a separate vocabulary per trade; return its path and a word-to-trade map."""
    rng = random.Random(0)
    characters = [chr(0x4E00 + offset) for offset in range(400)]
    words_by_trade = {
        trade: ["".join(rng.sample(characters, rng.randint(2, 4))) for _ in range(25)]
        for trade in TRADES
    }
    rows = [
        (
            category_id,
            0,
            shop_id,
            "".join(
                rng.choices(words_by_trade[TRADES[shop_id % 3]], k=rng.randint(1, 4))
            ),
        )
        for shop_id in range(150)
        for category_id in range(10)
    ]
    rows += [
        (1, 0, 500, None),
        (1, 0, 501, "★"),
        (1, None, None, "nobody"),
        (1, 0, -505, "unheard of"),
    ]
    rows += [
        (category_id, parent_id, 600, name)
        for category_id, parent_id, shop_id, name in rows
        if shop_id == 0
    ]
    labels = [(shop_id, TRADES[shop_id % 3]) for shop_id in range(100)] + [
        (1, "tea"),
        (2, None),
        (3, "tea"),
        (999, "toys"),
    ]
    data_dir = tmp_path_factory.mktemp("planted")
    trade_by_word = {word: trade for trade in TRADES for word in words_by_trade[trade]}
    odd_tables.write(
        data_dir,
        {
            "shop_categories": rows,
            "shop_labels": labels,
            "segment_words": list(zip(trade_by_word)),
        },
    )
    return str(data_dir), trade_by_word


def test_classifier_learns_trades_without_test_label_leakage(market):
    counts_df, labels_df = market
    result = classify_shops(counts_df, labels_df)
    is_correct = [
        row.trade == row.predicted_trade
        for row in result.shops.filter("split = 'test'").collect()
    ]
    assert result.test_shops == len(is_correct) >= 100
    assert (
        result.accuracy == pytest.approx(sum(is_correct) / len(is_correct))
        and result.accuracy > 0.6
    )

    corrupted_labels_df = labels_df.withColumn(
        "trade", expr("if(shop_id % 5 = 0, reverse(trade), trade)")
    )
    assert collect_multiset(
        classify_shops(counts_df, corrupted_labels_df).shops.drop("trade")
    ) == collect_multiset(result.shops.drop("trade"))


def test_models_are_robust_to_large_outlier_shop(spark, market):
    counts_df, labels_df = market
    outlier_df = counts_df.groupBy(lit(1).cast("bigint"), "word").sum("cnt")
    counts_df = materialize(counts_df.union(outlier_df))
    assert (
        classify_shops(
            counts_df,
            labels_df.union(create_df(spark, [(1, "toys")], "id bigint, trade string")),
        ).accuracy
        > 0.6
    )
    clusters = dict(cluster_shops(counts_df, 12).drop("word_count").collect())
    assert (
        cluster_purity(clusters, dict(resolve_shop_labels(labels_df).collect())) > 0.45
    )


def test_training_without_labels_raises_error(spark, market):
    with pytest.raises(ValueError, match="labelled shops"):
        classify_shops(market[0], create_df(spark, [], "shop_id bigint, trade string"))


def test_clusters_align_with_trades_and_group_duplicate_shops(market):
    counts_df, labels_df = market
    duplicates_df = counts_df.filter("shop_id % 4 = 0").withColumn(
        "shop_id", -col("shop_id")
    )
    shops = cluster_shops(counts_df.union(duplicates_df), 12).collect()
    clusters = {row.shop_id: row.cluster_no for row in shops}
    assert set(clusters.values()) <= set(range(12))
    assert all(
        clusters[abs(shop_id)] == cluster for shop_id, cluster in clusters.items()
    )
    assert (
        cluster_purity(clusters, dict(resolve_shop_labels(labels_df).collect())) > 0.45
    )
    expected_word_counts = dict(counts_df.groupBy("shop_id").sum("cnt").collect())
    assert {
        row.shop_id: row.word_count for row in shops if row.shop_id > 0
    } == expected_word_counts


def test_dominant_topics_align_with_trades(market):
    counts_df, labels_df = market
    dominant_topics_df = (
        fit_topics(counts_df, 12)
        .mixes.groupBy("shop_id")
        .agg(max_by("topic_no", "share"))
    )
    assert (
        cluster_purity(
            dict(dominant_topics_df.collect()),
            dict(resolve_shop_labels(labels_df).collect()),
        )
        > 0.4
    )


def test_learns_words_of_any_length(spark):
    characters = iter(chr(0x4E00 + offset) for offset in range(400))
    words = {
        "".join(next(characters) for _ in range(length)) for length in (2, 6, 7, 12, 40)
    }
    names = [
        next(characters) + word + next(characters) for word in words for _ in range(4)
    ]
    dictionary_df = learn_dictionary(
        create_df(spark, zip(names), "cat_name string"), CleaningConfig()
    )
    assert collect_multiset(dictionary_df) == Counter((word, 4, 4) for word in words)
