import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from shelfmill.llm import queries, substrings
from shelfmill.llm.substrings import remove_repeated_spans
from tests.llm.corpus import (
    SKEW_CONF,
    documents,
    keeps_clashes,
    build_edge_case_rows,
    generate_text,
)
from tests.support import collect_multiset


def brute_force_deduplicate_substrings(rows: list[tuple], window_size: int) -> Counter:
    tokenized_texts = [tuple((text or "").encode().split()) for _, text in rows]
    ngram_counts = Counter(
        words[i : i + window_size]
        for words in tokenized_texts
        for i in range(len(words) - window_size + 1)
    )
    result = Counter()
    for (doc_id, _), words in zip(rows, tokenized_texts):
        duplicate_starts = (
            i
            for i in range(len(words) - window_size + 1)
            if ngram_counts[words[i : i + window_size]] > 1
        )
        removed_indices = {
            i + offset for i in duplicate_starts for offset in range(window_size)
        }
        result[
            doc_id,
            len(words),
            len(removed_indices),
            tuple(word for i, word in enumerate(words) if i not in removed_indices),
        ] += 1
    return result


def summarize_rows(rows: list) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in rows
    )


def test_matches_brute_force_on_duplicates_repeated_spans_and_edge_cases(
    spark, configure
):
    configure(SKEW_CONF)
    rng = random.Random(0)
    passage = generate_text(rng, 70).split()
    original = generate_text(rng, 200)
    texts = [
        f"{generate_text(rng, size)} {' '.join(passage)}\n{generate_text(rng, rng.randint(0, 40))}"
        for size in range(40)
    ]
    texts += [
        " ".join([f"<{size}", *passage[5 : 5 + size], f"{size}>"])
        for size in (18, 34, 35, 36)
    ]
    texts += [original] * 40 + [
        original.replace(rng.choice(original.split()), "edit", 1) for _ in range(10)
    ]
    texts += ["a " * 35, "b " * 36, "c " * 5000, "x " + "d e f " * 30 + "y"]
    texts += [original.upper(), original.replace(" ", "\t")]
    texts += [f"{generate_text(rng, 120_000)} {' '.join(passage[:40])} end"]
    rows = [*enumerate(texts), *build_edge_case_rows()]
    actual = remove_repeated_spans(documents(spark, rows)).collect()
    assert summarize_rows(actual) == brute_force_deduplicate_substrings(
        rows, 35
    ) and all(map(keeps_clashes, actual))
    assert {(row.doc_id, row.text) for row in actual if not row.n_removed} <= set(rows)


@pytest.mark.parametrize(
    "colliding", [False, True], ids=["distinct hashes", "colliding hashes"]
)
def test_matches_brute_force_on_highly_branched_graph(spark, monkeypatch, colliding):
    if colliding:
        monkeypatch.setattr(
            substrings,
            "_edge_hashes",
            lambda words, k: (words.run_hashes(k) % 9973).astype(np.int64),
        )
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 60))))
        for doc_id in range(60)
    ]
    assert summarize_rows(
        remove_repeated_spans(documents(spark, rows), 8).collect()
    ) == brute_force_deduplicate_substrings(rows, 8)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, " a\tb  x y\nc x y d\n"), (2, "x y e  f x y "), (3, "x y")]
    deduplicated_df = remove_repeated_spans(documents(spark, rows), 2).select(
        "doc_id", "text", "removed_spans"
    )
    expected = [
        (1, " a\tb\nc d\n", [(2, 4), (5, 7)]),
        (2, "e  f", [(0, 2), (4, 6)]),
        (3, "", [(0, 2)]),
    ]
    assert sorted(deduplicated_df.collect()) == expected


def test_query_matches_reference_sql(spark, folders):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folders['medium']}/documents.parquet").create_view(
            "documents"
        )
        expected = conn.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert collect_multiset(
        queries.repeated_passages(spark, folders["medium"])
    ) == Counter(expected)
