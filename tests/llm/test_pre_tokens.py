import sys
from itertools import product

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmill.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer

PATTERN = regex.compile(SPLIT_PATTERN)
TEXT_FRAGMENTS = [*"'''   stmdS1½.\n\t\x00\x1c\x85\xa0　́é茶😀", "re", "ve", "ll"]


@pytest.fixture(scope="module")
def agrees():
    split = PreTokenizer().split
    return lambda text: split(text).to_pylist() == [
        match.encode() for match in PATTERN.findall(text)
    ]


def test_split_matches_regex_for_all_short_texts(agrees):
    texts = (
        "".join(chars)
        for length in range(5)
        for chars in product("'sl1. \né", repeat=length)
    )
    assert [text for text in texts if not agrees(text)] == []


@given(
    text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join) | st.text()
)
@settings(deadline=None, max_examples=500)
def test_split_matches_regex_for_mixed_texts(agrees, text):
    assert agrees(text)


def test_character_classes_match_regex_for_all_characters(agrees):
    assert agrees(
        "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    )
