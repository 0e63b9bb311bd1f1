"""Trimming, cleaning and tokenization of catalogue text."""

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    btrim,
    concat_ws,
    element_at,
    exists,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    rlike,
    split,
    when,
)

# Java regular expressions.
HAN_RUN = r"\p{IsHan}+"
OTHER_RUN = r"[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"
SYMBOL_RUN = r"[^\x00-\x20\p{L}\p{M}\p{N}]+"
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"

_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))

# Backreferences, named groups, unclosed \Q quoting and comment mode are unsafe in a combined regex,
# because wrapping the pattern in a group does not isolate them.
_NOT_EMBEDDABLE = re.compile(r"\\[1-9kQ]|\(\?<[A-Za-z]|\(\?[A-Za-z-]*x")

# Longer pattern lists use higher-order functions, since nested expressions would overflow the planner's stack.
_MAX_NESTED_PATTERNS = 64


def trim_controls(text: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends, including the U+0002 that terminates a dump line."""
    return btrim(text, lit(_SPACE_AND_CONTROLS))


def fold_case(text: Column, case_sensitive: bool) -> Column:
    return text if case_sensitive else lower(text)


def matches_any(text: Column, patterns: Sequence[str]) -> Column:
    """Check whether any pattern matches anywhere in the text, using a single scan where possible."""
    regexes = [pattern for pattern in patterns if _NOT_EMBEDDABLE.search(pattern)]
    combined_regex = "|".join(
        f"(?:{pattern})" for pattern in patterns if pattern not in regexes
    )
    if combined_regex:
        regexes.insert(0, combined_regex)
    if len(regexes) > _MAX_NESTED_PATTERNS:
        return exists(lit(regexes), lambda pattern: rlike(text, pattern))
    return reduce(or_, map(text.rlike, regexes), lit(False))


def replace_patterns(
    text: Column, patterns: Sequence[str], replacement: str = ""
) -> Column:
    """Replace all matches of each pattern in order, applying each pattern to the previous result.

    Most text is already clean, and text that initially matches no pattern cannot change, so one combined
    search lets it skip the whole replacement chain.
    """
    if not patterns:
        return text

    def replace(acc: Column, pattern: Column | str) -> Column:
        return regexp_replace(acc, pattern, replacement)

    if len(patterns) <= _MAX_NESTED_PATTERNS:
        cleaned = reduce(replace, patterns, text)
    else:
        cleaned = aggregate(lit(list(patterns)), text, replace)
    return when(matches_any(text, patterns), cleaned).otherwise(text)


def pattern_removal_stages(text: Column, patterns: Sequence[str]) -> Column:
    """Return an array of the original text followed by the result of removing each pattern in order."""
    return aggregate(
        lit(list(patterns)).cast("array<string>"),
        array(text).cast("array<string>"),
        lambda stages, pattern: array_append(
            stages, regexp_replace(element_at(stages, -1), pattern, "")
        ),
    )


def find_all(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into non-empty tokens. Only space, TAB, LF, CR and form feed are delimiters."""
    return find_all(text, WHITESPACE_TOKEN)


def script_runs(text: Column | str) -> Column:
    """Extract runs of Han characters and runs of other letters, marks and numbers, in order."""
    return find_all(text, f"{HAN_RUN}|{OTHER_RUN}")


def is_han(text: Column | str) -> Column:
    return rlike(text, lit(rf"\A{HAN_RUN}\z"))


def join_words(words: Column | str) -> Column:
    """Join words with single spaces. A null array yields an empty string."""
    return concat_ws(" ", words)


def split_phrase(phrase: Column) -> Column:
    """Split a phrase produced by :func:`join_words` back into words."""
    return array_remove(split(phrase, " "), "")


def replace_line_breaks(text: Column) -> Column:
    """Replace each CR and each LF with a space."""
    space = lit(" ")
    return F.replace(F.replace(text, lit("\r"), space), lit("\n"), space)
