import random
from collections import Counter

import pytest
import regex

from shelfmill.llm import languages, queries
from shelfmill.llm.languages import fit_profiles, identify_languages
from tests.llm.corpus import (
    documents,
    keeps_clashes,
    build_edge_case_rows,
    generate_text,
)
from tests.support import read_table_rows

SYLLABLES = {"aa": "ba de ki lo mu", "bb": "Sch ü ei ng ba", "cc": "茶 壶 𠀀 и я"}


def build_ngram_profile(texts: list[str], profile_size: int) -> list[str]:
    counts = Counter()
    for word, frequency in Counter(
        regex.findall(r"[\p{L}\p{M}]+", " ".join(texts))
    ).items():
        padded = f" {''.join(letter.lower()[0] for letter in word)} "
        for ngram in (
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        ):
            counts[ngram] += frequency
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :profile_size
    ]


def find_nearest_language(
    text: str | None,
    profiles: dict[str, list[str]],
    profile_size: int,
    text_profile_size: int,
) -> tuple[str, float]:
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0.0
    text_profile = build_ngram_profile([text], text_profile_size)
    distance, lang = min(
        (
            sum(
                abs(profile.index(ngram) - rank) if ngram in profile else profile_size
                for rank, ngram in enumerate(text_profile)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (len(text_profile) * profile_size)


def test_profiles_and_distances_match_reference(spark):
    rng = random.Random(0)
    examples = [
        (1, generate_text(rng, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(5)
    ]
    examples += [(2, text, "twin") for _, text, lang in examples if lang == "aa"]
    invalid_examples = [
        (3, "zzz", None),
        (None, None, "aa"),
        (4, "12 \u0301", "digits"),
    ]
    profiles = fit_profiles(
        documents(spark, examples + invalid_examples, ", lang string"), 60
    )
    langs = sorted({lang for *_, lang in examples})
    expected = {
        lang: build_ngram_profile(
            [text for _, text, label in examples if label == lang], 60
        )
        for lang in langs
    }
    assert {lang: profiles.of(lang) for lang in profiles.languages} == expected

    mixed_language_text = (
        generate_text(rng, 20_000, SYLLABLES["aa"])
        + " "
        + generate_text(rng, 120_000, SYLLABLES["bb"])
    )
    rows = [
        *build_edge_case_rows(),
        (1, "\u0301"),
        (2, mixed_language_text),
        *((3, generate_text(rng, 6, syllables)) for syllables in SYLLABLES.values()),
    ]
    actual = identify_languages(documents(spark, rows), profiles, 25).collect()
    assert len(actual) == len(rows) and all(map(keeps_clashes, actual))
    assert [(row.lang_pred, row.score) for row in actual] == [
        find_nearest_language(row.text, expected, 60, 25) for row in actual
    ]


def test_language_accuracy_on_held_out_documents(spark, folders):
    true_langs = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(folders["medium"], "documents")
    }
    held_out = (
        queries.document_languages(spark, folders["medium"])
        .filter("held_out")
        .collect()
    )
    assert len(held_out) > 200 and sum(
        row.lang_pred == true_langs[row.doc_id] for row in held_out
    ) > 0.97 * len(held_out)


def test_language_is_undetermined_without_training_examples(spark):
    docs_df = documents(spark, [(1, "some text", None)], ", lang string")
    assert identify_languages(docs_df, fit_profiles(docs_df)).select(
        "lang_pred", "score"
    ).collect() == [("und", 0.0)]


def test_too_many_languages_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_profiles(
            documents(spark, [(1, "abc", lang) for lang in "xyz"], ", lang string"), 2
        )
