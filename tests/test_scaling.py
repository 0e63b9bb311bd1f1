"""Broadcast, shuffle and sort sizes stay bounded relative to the input size."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfmill.learning import lexicon
from shelfmill.plans import search
from shelfmill.plans.cleaning import CleaningConfig
from shelfmill.settings import HOT_KEY_ROWS, TASK_ROWS
from shelfmill.sources.scratch import materialize
from tests.support import collect_multiset, create_df
from tests.workload import recorded


def test_idf_is_independent_of_common_word_limit(spark, monkeypatch):
    counts = spark.range(100).selectExpr(
        "id AS shop_id", "string(int(sqrt(id))) AS word", "1L AS cnt"
    )
    expected = collect_multiset(search.with_idf(counts))
    monkeypatch.setattr(search, "COMMON_WORDS", 4)
    assert (
        collect_multiset(search.with_idf(counts)) == expected
        and expected.total() == 100
    )


def assert_factorized_in_place(spark, configure, log_dir, factorize):
    """Assert that matrix entries are shuffled once and the factors do not depend on the block count."""
    entries = spark.range(100_000).selectExpr(
        "id DIV 50 AS id", "id % 150 AS feature", "1D + id % 7 AS weight"
    )
    baseline_factors = sorted(factorize(entries, 3).collect())
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, TASK_ROWS.key: 20_000})
    with recorded(spark, log_dir) as metrics:
        blocked_factors = sorted(factorize(entries, 3).collect())
    assert metrics.shuffled("Records") < 1.5 * 100_000
    assert [row.id for row in blocked_factors] == list(range(2000))
    expected, actual = (
        np.array([row.vector for row in rows])
        for rows in (baseline_factors, blocked_factors)
    )
    assert np.allclose(expected @ expected.T, actual @ actual.T, atol=1e-6)


def test_dictionary_learning_shuffle_is_linear_in_character_count(spark, tmp_path):
    """Each synthetic name is the same word surrounded by random characters."""
    code_points = np.random.default_rng(0).integers(0x4E00, 0x9000, (2000, 2, 8))
    names = [
        "绿茶".join("".join(map(chr, half)) for half in name) for name in code_points
    ]
    with recorded(spark, tmp_path) as metrics:
        dictionary = lexicon.learn_dictionary(
            create_df(spark, zip(names), "cat_name string"), CleaningConfig()
        ).collect()
    assert ("绿茶", 2000) in [row[:2] for row in dictionary]
    assert metrics.shuffled("Records") < 3 * sum(map(len, names))


def test_ngram_counts_are_exact_across_batches_and_tasks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 23})
    rng = np.random.default_rng(0)
    runs = [
        "".join(rng.choice(list("茶叶𠀀"), rng.integers(2, 12))) for _ in range(80)
    ] + ["花草" * 30]
    positions = []
    occurrences_by_ngram = defaultdict(list)
    for run_id, run in enumerate(runs):
        for start in range(len(run) - 1):
            positions.append((run, run_id, start + 1))
            for stop in range(start + 2, min(start + 5, len(run)) + 1):
                occurrences_by_ngram[run[start:stop]].append(
                    (run_id, run[:start][-1:], run[stop : stop + 1])
                )
    expected = Counter()
    for ngram, occurrences in occurrences_by_ngram.items():
        run_ids, *neighbours = zip(*occurrences)
        if len(set(run_ids)) > 1:
            max_neighbour_counts = (
                max(Counter(filter(None, side)).values(), default=0)
                for side in neighbours
            )
            expected[(ngram, len(run_ids), *max_neighbour_counts)] += 1
    positions_df = create_df(spark, positions, "run string, run_id bigint, start int")
    assert (
        collect_multiset(lexicon._compute_neighbour_stats(positions_df, 2, 5, 3))
        == expected
    )


def test_keyword_sort_size_is_bounded_per_task(spark, configure, tmp_path):
    """The input is a single synthetic counts file in which one shop exceeds the per-task row limit."""
    configure(
        {
            TASK_ROWS.key: 5000,
            HOT_KEY_ROWS.key: 1000,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    columns = (
        "least(id DIV 50, 1000) AS shop_id",
        "string(id % 25000) AS word",
        "id + 1 AS cnt",
    )
    counts = materialize(spark.range(75_000, numPartitions=1).selectExpr(*columns))
    with recorded(spark, tmp_path) as metrics:
        keywords = search.extract_keywords(counts, 1).collect()
    assert {row.shop_id: row.cnt for row in keywords} == {
        shop: 50 * shop + 50 for shop in range(1000)
    } | {1000: 75_000}
    assert metrics.largest_sort() < 2 * 5000
