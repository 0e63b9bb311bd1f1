import math
import random
from collections import Counter, defaultdict

import pytest
import xxhash

from shelfmill.llm import queries
from shelfmill.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    apply_rules,
    fit_url_model,
    classify_urls,
)
from tests.llm.corpus import (
    SKEW_CONF,
    keeps_clashes,
    generate_text,
    add_conflicting_columns,
)
from tests.support import create_df, get_physical_plan


def log_ratio(url: str, examples: set[tuple[str, str]], order: int) -> float:
    """Compute the reference per-character log-likelihood ratio in plain Python, using Witten-Bell interpolation."""
    ngram_counts = {ALLOW: defaultdict(Counter), BLOCK: defaultdict(Counter)}
    for example, verdict in examples:
        if (
            int.from_bytes(
                xxhash.xxh64_digest(example.encode(), 42), "big", signed=True
            )
            % 5
        ):
            padded = "\x02" * order + example + "\x03"
            for i in range(order, len(padded)):
                for length in range(order + 1):
                    ngram_counts[verdict][padded[i - length : i]][padded[i]] += 1
    padded, total = "\x02" * order + url + "\x03", 0.0
    for i in range(order, len(padded)):
        for verdict, sign in ((ALLOW, 1), (BLOCK, -1)):
            probability = 1 / 256
            for context in (padded[i - length : i] for length in range(order + 1)):
                if (char_counts := ngram_counts[verdict][context]) and sum(
                    class_counts[context].total()
                    for class_counts in ngram_counts.values()
                ) >= 3:
                    probability = (
                        char_counts[padded[i]] + len(char_counts) * probability
                    ) / (char_counts.total() + len(char_counts))
            total += sign * math.log(probability)
    return total / (len(url) + 1)


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        ("https://A.Com/x?y#z", "a.com", "/x", "com/", ALLOW),
        ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", BLOCK),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("://net/fr/\n://x", "net", "/fr/\n://x", "net/fr/", BLOCK),
        ("http://É.net/ES/", "É.net", "/ES/", None, None),
        ("http://a.com?x=/en/", "a.com", "", None, None),
        ("http://a.com:80/", "a.com:80", "/", None, None),
        ("a.com/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = create_df(spark, [row[:1] for row in expected], "url string")
    assert apply_rules(pages_df, queries.URL_RULES).collect() == expected


def test_unmatched_urls_are_classified_by_model_trained_on_rule_matches(
    spark, configure
):
    configure({**SKEW_CONF, "spark.shelfmill.hotKeyRows": 200})
    rng = random.Random(0)
    # Synthetic URLs; each class is generated from a different set of syllables.
    syllables = {ALLOW: "ba de ki lo", BLOCK: "xx 77 zq -w"}

    def generate_url(verdict: str, domain: str) -> str:
        return f"http://{generate_text(rng, 1, syllables[verdict])}.{domain}/{generate_text(rng, 3, syllables[verdict])}"

    examples = {
        (generate_url(verdict, f"{verdict}.test"), verdict)
        for verdict in [ALLOW] * 120 + [BLOCK] * 40
    }
    unmatched = {
        generate_url(verdict, "other.test"): verdict for verdict in [ALLOW, BLOCK] * 10
    }
    edge_case_urls = [
        None,
        None,
        "",
        "𠀀🎀\n\x02",
        "http://other.test/" + "ba" * 50_000,
    ]
    urls = [
        *(url for url, _ in examples),
        *unmatched,
        *edge_case_urls,
        *[min(examples)[0]] * 300,
    ]
    pages_df = add_conflicting_columns(create_df(spark, zip(urls), "url string"))
    classified_df = classify_urls(
        pages_df, [Rule(ALLOW, "allow.test", "/"), Rule(BLOCK, "block.test", "/")]
    )
    rows = classified_df.collect()

    assert Counter(row.url for row in rows) == Counter(urls) and all(
        map(keeps_clashes, rows)
    )
    assert not any(
        keyword in get_physical_plan(classified_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    rows_by_url = {row.url: row for row in rows}
    assert {
        url: rows_by_url[url].verdict for url in [*unmatched, *dict(examples)]
    } == unmatched | dict(examples)
    assert all(
        (row.verdict == ALLOW) == (row.allow_probability >= 0.5)
        for row in rows
        if row.rule is None
    )
    for url in [*list(unmatched)[:4], *edge_case_urls[:4]]:
        assert rows_by_url[url].log_ratio == pytest.approx(
            log_ratio(url or "", examples, 4), abs=1e-5
        )


def test_allows_all_urls_without_training_examples(spark):
    model = fit_url_model(
        create_df(spark, [(None, ALLOW), ("x", None)], "url string, verdict string")
    )
    classified_df = classify_urls(
        create_df(spark, [("http://a.test/",), (None,)], "url string"), [], model
    )
    assert (
        classified_df.select("rule", "verdict", "allow_probability").collect()
        == [(None, ALLOW, 0.5)] * 2
    )


def test_rules_are_case_sensitive_for_path_but_not_host(spark):
    urls = [
        ("http://www.example.com/Ads/1",),
        ("http://EXAMPLE.COM/Ads/",),
        ("http://example.com/ads/",),
    ]
    result_df = apply_rules(
        spark.createDataFrame(urls, "url string"), [Rule(BLOCK, "Example.com", "/Ads/")]
    )
    assert [(row.rule, row.verdict) for row in result_df.collect()] == [
        ("Example.com/Ads/", BLOCK)
    ] * 2 + [(None, None)]
