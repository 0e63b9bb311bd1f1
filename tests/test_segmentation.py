import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from shelfmill.operators.segmentation import DictionarySegmenter, ExternalSegmenter
from tests import brute_force
from tests.odd_tables import EDGE_CASE_WORDS, FRAGMENTS, WORDS
from tests.support import LOW_LIMITS_CONF, collect_multiset, create_df


@pytest.fixture(params=["broadcast", "joined"])
def segmenter_for(request, spark, configure):
    if request.param == "joined":
        configure(LOW_LIMITS_CONF)
    return lambda words: DictionarySegmenter(
        create_df(spark, zip(words), "word string")
    )


def segment_texts(spark, segmenter, texts) -> Counter:
    return collect_multiset(
        segmenter.segment(create_df(spark, zip(texts), "text string"), col("text"))
    )


def test_segmentation_matches_brute_force_for_nested_and_overlapping_entries(
    spark, segmenter_for
):
    rng = random.Random(0)
    entries = (
        ["".join(rng.choices("一二三𠀀", k=rng.randint(1, 6))) for _ in range(40)]
        + WORDS
        + EDGE_CASE_WORDS
    )
    texts = [
        "".join(
            rng.choices(
                [*"一二三𠀀" * 40, *FRAGMENTS, "\t", "\n"], k=rng.randint(0, 25)
            )
        )
        for _ in range(400)
    ]
    texts += [None, "一二三" * 2000, *["一二"] * 50]
    expected = Counter(
        (text, " ".join(brute_force.words(text or "", entries))) for text in texts
    )
    assert segment_texts(spark, segmenter_for(entries), texts) == expected


def test_han_text_is_split_into_characters_without_valid_entries(spark, segmenter_for):
    assert segment_texts(spark, segmenter_for([None, "t恤"]), ["t恤衫 xl"]) == Counter(
        [("t恤衫 xl", "t 恤 衫 xl")]
    )


def test_unmatched_spans_end_at_dictionary_entries_and_run_boundaries(
    spark, segmenter_for
):
    text = "闺蜜茶饕餮盛珍珠宴x席,面"
    unmatched_segmenter = segmenter_for(["茶", "珍珠"]).leftovers()
    assert segment_texts(spark, unmatched_segmenter, [text, "珍珠"]) == Counter(
        [(text, "闺蜜 饕餮盛 宴 席 面"), ("珍珠", "")]
    )


def test_external_segmenter_initializes_once_and_records_failures(spark, tmp_path):
    lifecycle_log = tmp_path / "diary"

    class CharacterSegmenter:
        def __init__(self):
            lifecycle_log.write_text(lifecycle_log.read_text() + "open ")

        def __call__(self, text):
            if text == "raises  here":
                raise RuntimeError(text)
            return None if text == "gives up" else list(text)

        def close(self):
            lifecycle_log.write_text(lifecycle_log.read_text() + "close")

    lifecycle_log.touch()
    texts = create_df(
        spark, zip(["a b", "raises  here", "gives up", "", None]), "text string"
    ).coalesce(1)
    assert [
        tuple(row)
        for row in ExternalSegmenter(CharacterSegmenter)
        .segment(texts, col("text"))
        .collect()
    ] == [
        ("a b", None, "a b"),
        ("raises  here", "raises  here", "raises here"),
        ("gives up", "gives up", "gives up"),
        ("", None, ""),
        (None, None, ""),
    ]
    assert lifecycle_log.read_text() == "open close"


def test_segmenter_initialization_error_fails_job(spark):
    def failing_factory():
        raise OSError("no model file")

    with pytest.raises(Exception, match="no model file"):
        segment_texts(spark, ExternalSegmenter(failing_factory), ["a"])
