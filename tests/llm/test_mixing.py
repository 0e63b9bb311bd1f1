import random
from collections import Counter
from fractions import Fraction
from functools import partial

import pytest

from shelfmill.llm import mixing, queries
from tests.llm.corpus import (
    SKEW_CONF,
    documents,
    keeps_clashes,
    build_edge_case_rows,
    generate_text,
)
from tests.support import collect_multiset


def allocate_source_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(uncapped_weights.values())
        )
        if not (
            over_cap := [
                source
                for source, weight in uncapped_weights.items()
                if scale * weight > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: float(scale * weight)
                for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def test_redistributes_capped_excess_and_meets_targets(spark, configure):
    configure(SKEW_CONF)
    rng = random.Random(0)
    doc_counts = {
        "": 5,
        "Z": 900,
        "a": 150,
        "b": 70,
        "\uffe5": 100,
        "𠀀": 200,
        None: 200,
    }
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 40)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(*row, "a") for row in build_edge_case_rows()] + [(-99, None, "wordless")]
    docs_df = documents(spark, rows, ", source string")
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").encode().split())

    measured_df = mixing.measure(docs_df)
    sampled_rows = mixing.sample_copy_counts(
        measured_df, mixing.plan_mix(measured_df, queries.SOURCE_WEIGHTS)
    ).collect()
    targets = allocate_source_targets(sizes)
    sampled_sizes = Counter()
    copy_counts = Counter()
    for row in sampled_rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert (
            abs(row.copies - row.target / max(row.source_size, 1)) < 1
            and row.copies <= 3
            and keeps_clashes(row)
        )
        sampled_sizes[row.source] += row.size * row.copies
        copy_counts[row[: len(docs_df.columns)]] += row.copies
    assert (
        len(sampled_rows) == len(rows)
        and sampled_sizes == pytest.approx(targets, rel=0.02)
        and sampled_sizes[""] == 3 * sizes[""]
    )
    assert (
        collect_multiset(
            mixing.mix_sources(docs_df.repartition(3), queries.SOURCE_WEIGHTS)
        )
        == +copy_counts
    )


def test_single_seed_sampling_is_unbiased_and_excludes_unweighted_sources(spark):
    rows = [(doc_id, "word", "abc"[doc_id % 3]) for doc_id in range(9000)] + [
        (-1, "word " * 300_000, "c")
    ]
    weight_fn = partial(mixing.fixed_weights, weights={"a": 9, "b": 1})
    mixed_df = mixing.mix_sources(
        documents(spark, rows, ", source string"),
        weight_fn,
        share=7500 / 309_000,
        seeds=1,
    )
    copy_histogram = Counter(
        (source, copies)
        for (_, source), copies in collect_multiset(
            mixed_df.select("doc_id", "source")
        ).items()
    )
    assert copy_histogram == pytest.approx(
        {("a", 2): 2250, ("a", 3): 750, ("b", 1): 750}, abs=75
    )


def test_sample_sources_meet_targets_within_tolerance(spark, folders):
    totals = (
        queries.source_mix(spark, folders["medium"])
        .groupBy("source", "target")
        .sum("taken")
        .collect()
    )
    assert len(totals) == 20 and all(
        actual == pytest.approx(target, rel=0.1) for _, target, actual in totals
    )
