import random

import pytest
from pyspark.sql.functions import col

from shelfmill.llm.sketches import BottomK, from_hex, to_hex
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.support import create_df


def extract_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def estimate_similarities(spark, bottom_k: BottomK, pairs: list[tuple]) -> list[tuple]:
    a, b = bottom_k.of("a"), bottom_k.of("b")
    metrics = (
        bottom_k.resemblance(a, b),
        bottom_k.containment(a, b),
        bottom_k.distinct_shingles(a),
    )
    return (
        add_conflicting_columns(create_df(spark, pairs, "a string, b string"))
        .select(*metrics)
        .collect()
    )


def compute_exact_similarity(a: str | None, b: str | None) -> tuple:
    shingles_a = extract_shingles(a)
    shingles_b = extract_shingles(b)
    overlap = len(shingles_a & shingles_b)
    return (
        overlap / len(shingles_a | shingles_b) if shingles_a | shingles_b else 1,
        overlap / len(shingles_a) if shingles_a else 1,
        len(shingles_a),
    )


def test_estimates_are_exact_below_sketch_capacity(spark):
    text = generate_text(random.Random(0), 60)
    texts = [
        *EDGE_CASE_TEXTS,
        text,
        text.replace(" ", "\n "),
        text[:150],
        f"{text} {text}",
    ]
    texts += ["a" * 17, "a" * 8 + "b" + "a" * 8]
    pairs = [(a, b) for a in texts for b in texts]
    assert estimate_similarities(spark, BottomK(), pairs) == [
        pytest.approx(compute_exact_similarity(*pair)) for pair in pairs
    ]
    assert estimate_similarities(spark, BottomK(), []) == []


def test_estimates_for_long_texts_are_within_tolerance(spark):
    rng = random.Random(0)
    sizes = [
        (3000, 0, 0),
        (2000, 1000, 1000),
        (2000, 0, 4000),
        (0, 2000, 2000),
        (150_000, 50_000, 0),
    ]
    parts = [
        [generate_text(rng, word_count) for word_count in part_sizes]
        for part_sizes in sizes
    ]
    pairs = [(f"{shared} {a}", f"{shared} {b}") for shared, a, b in parts]
    for actual, pair in zip(estimate_similarities(spark, BottomK(512), pairs), pairs):
        jaccard, containment, distinct_count = compute_exact_similarity(*pair)
        assert actual[:2] == pytest.approx((jaccard, containment), abs=0.07)
        assert actual[2] == pytest.approx(distinct_count, rel=0.15)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(spark):
    bottom_k = BottomK(16)
    words = generate_text(random.Random(0), 1004).split()
    chunks = [(1, " ".join(words[i : i + 104])) for i in range(0, 1000, 100)] * 2 + [
        (None, "a b"),
        (2, None),
    ]
    full_texts_df = create_df(
        spark, [(1, " ".join(words)), (None, "a b"), (2, "")], "hash int, text string"
    )
    chunk_sketches_df = create_df(spark, chunks, "hash int, text string").select(
        "hash", bottom_k.of("text").alias("sketch")
    )
    expected = dict(full_texts_df.select("hash", bottom_k.of("text")).collect())
    assert dict(bottom_k.merge_by(chunk_sketches_df, "hash").collect()) == expected

    halves_df = create_df(
        spark, [(" ".join(words[:504]), " ".join(words[500:]))], "a string, b string"
    )
    merged = bottom_k.merge(bottom_k.of("a"), bottom_k.of("b"))
    assert halves_df.select(merged, from_hex(to_hex(merged))).first() == (
        expected[1],
        expected[1],
    )


def test_null_sketch_is_treated_as_empty(spark):
    bottom_k = BottomK(size=4)
    rows = [
        (a, b)
        for a in (None, [], [1, 2], [1, 2, 3, 4])
        for b in (None, [], [2, 5], [2, 3, 5, 7])
    ]
    a, b = col("a"), col("b")
    exprs = [
        bottom_k.distinct_shingles(a),
        *(f(a, b) for f in (bottom_k.merge, bottom_k.resemblance)),
    ]
    pairs_df = spark.createDataFrame(rows, "a array<bigint>, b array<bigint>")
    actual = {
        str(row[:2]): row[2:]
        for row in pairs_df.select(a, b, *exprs, bottom_k.containment(a, b)).collect()
    }
    assert actual["(None, [2, 5])"] == (0, [2, 5], 0, 1)
    assert all(
        actual[str(row)] == actual[str(tuple(sketch or [] for sketch in row))]
        for row in rows
    )
