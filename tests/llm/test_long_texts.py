"""Long texts are processed in chunks. Results must not depend on the chunk boundaries."""

import random
import tracemalloc
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmill.llm import batches, licenses, quality, simhash, sketches
from tests.llm.corpus import generate_text

LICENSE_WORDS = b"under the mit license".split()
TEXT_FRAGMENTS = [
    *LICENSE_WORDS,
    b" The mit ",
    b"-",
    "茶".encode(),
    b" ",
    b"  ",
    b"\n",
    b"\x0b \t",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map(b"".join)

FEATURE_EXTRACTORS = {
    simhash: lambda: simhash.simhash("text"),
    sketches: lambda: sketches.BottomK(size=4).of("text"),
    quality: lambda: quality.text_statistics("text"),
    licenses: lambda: licenses._extract_text_features(
        "text",
        dict(zip(pairwise(LICENSE_WORDS), range(3))),
        {"the mit": "mit"},
        stride=3,
    ),
}


@pytest.fixture(scope="module", params=FEATURE_EXTRACTORS)
def read(request):
    """Return the feature extraction function that an operator's tasks apply to each batch of texts."""
    with patch.object(
        request.param, "map_texts", lambda text, compute, return_type: compute
    ):
        return FEATURE_EXTRACTORS[request.param]()


def count_ngrams(text: bytes, n: int) -> Counter:
    words = text.split()
    return Counter(tuple(words[i : i + n]) for i in range(len(words) - n + 1))


@given(TEXT_STRATEGY, st.integers(1, 12), st.integers(0, 4))
@settings(deadline=None, max_examples=300)
def test_each_ngram_falls_in_exactly_one_chunk(text, size, overlap):
    with patch.object(batches, "SLICE_BYTES", size):
        chunks = list(batches.iter_text_chunks(text, overlap))
    assert sum(
        (count_ngrams(chunk, overlap + 1) for chunk in chunks), Counter()
    ) == count_ngrams(text, overlap + 1)
    assert len(text.split()) > overlap or chunks[-1].split() == text.split()


@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=3), size=st.integers(1, 12))
@settings(deadline=None, max_examples=300)
def test_chunk_size_does_not_change_results(read, texts, size):
    expected = read(texts)
    with patch.object(batches, "SLICE_BYTES", size), patch.object(
        sketches, "SLICE_BYTES", size
    ):
        assert read(texts) == expected


def test_peak_memory_is_small_multiple_of_text_size(read, monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10_000)
    text = f"{generate_text(random.Random(0), 1000)}\n".encode() * 150
    tracemalloc.start()
    try:
        read([text])
        assert tracemalloc.get_traced_memory()[1] < 4 * len(text)
    finally:
        tracemalloc.stop()
