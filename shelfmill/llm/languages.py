"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character 1- to 3-grams of lowercased, space-padded words, with ties broken by code
point. The distance between a text and a language is the out-of-place measure: the sum of rank differences over the
n-grams in the text's profile, with the maximum penalty for n-grams missing from the language's profile.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from shelfmill.llm.batches import (
    map_texts,
    offsets,
    find_run_starts,
    text_bytes,
    iter_text_slices,
)
from shelfmill.operators.ranking import top_per_group

UNDETERMINED = "und"

# Profiles are collected to the driver and shipped in task closures, so the number of languages is capped.
MAX_LANGUAGES = 256

# An n-gram's code points are packed into one integer, first in the high bits, so numeric order is lexicographic.
_POINT_BITS = 21
_SPACE = ord(" ")

# Longer texts are counted in chunks to bound memory usage.
_POINTS_AT_ONCE = 1 << 19


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[g, l]`` is the zero-based rank of ``grams[g]`` in the profile of ``languages[l]``, or -1 if absent."""

    size: int
    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def of(self, language: str) -> list[str]:
        """Return a language's n-grams in descending order of frequency."""
        ranks = self.ranks[:, self.languages.index(language)]
        grams = self.grams[ranks >= 0][np.argsort(ranks[ranks >= 0])].tolist()
        unpacked = (
            [gram >> pos * _POINT_BITS & 2**_POINT_BITS - 1 for pos in (2, 1, 0)]
            for gram in grams
        )
        return ["".join(map(chr, filter(None, points))) for points in unpacked]


def fit_profiles(examples: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile of the top ``size`` n-grams for each language from ``(text, lang)`` examples.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    labelled = examples.filter(col("lang").isNotNull()).select(
        "lang", text_bytes("text").alias("text")
    )
    partial_counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram bigint, cnt bigint"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("cnt").alias("cnt"))
    ranked = (
        top_per_group(totals, ["lang"], [desc("cnt"), "gram"], size)
        .limit(MAX_LANGUAGES * size + 1)
        .toArrow()
    )
    languages = sorted(pc.unique(ranked["lang"]).to_pylist())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    grams, gram_idx = np.unique(ranked["gram"].to_numpy(), return_inverse=True)
    language_idx = pc.index_in(
        ranked["lang"], pa.array(languages, ranked["lang"].type)
    ).to_numpy()
    ranks = np.full((len(grams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[gram_idx, language_idx] = ranked["place"].to_numpy() - 1
    return LanguageProfiles(size, languages, grams, ranks)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_grams: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to each row, based on the top ``text_grams`` n-grams of its full ``text``.

    The closest language is predicted, with ties broken by code point order. ``score`` is ``1 - distance / max``.
    Null texts and texts without letters get ``und`` and 0, as do all texts if ``profiles`` is empty. Duplicate rows
    get the same prediction. Existing columns with these two names are overwritten and all others are preserved.
    """
    prediction = map_texts(
        "text",
        partial(_predict_languages, profiles, text_grams),
        "lang_pred string, score double",
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _normalize_code_points(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return each text's lowercased code points, replacing everything except letters and marks with spaces.

    Texts without letters produce an empty array.
    """
    decoded = [f" {text.decode(errors='replace')} " for text in texts]
    points = np.frombuffer("".join(decoded).encode("utf-32-le"), "<i4")
    point_counts = np.bincount(points)
    char_map = np.full(len(point_counts), _SPACE, np.int32)
    is_letter = np.zeros(len(point_counts), bool)
    for point in np.flatnonzero(point_counts).tolist():
        if (category := unicodedata.category(chr(point))[0]) in "LM":
            char_map[point], is_letter[point] = (
                ord(chr(point).lower()[0]),
                category == "L",
            )
    bounds = offsets([len(text) for text in decoded])
    has_letter = np.logical_or.reduceat(is_letter[points], bounds[:-1])
    return [
        arr if valid else arr[:0]
        for arr, valid in zip(np.split(char_map[points], bounds[1:-1]), has_letter)
    ]


def _count_grams(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in ascending order and their counts. N-grams never span multiple words."""
    if len(points) > _POINTS_AT_ONCE:
        chunks = (
            points[start : start + _POINTS_AT_ONCE + 2]
            for start in range(0, len(points), _POINTS_AT_ONCE)
        )
        grams, counts = map(np.concatenate, zip(*map(_count_first_grams, chunks)))
        unique_grams, inverse = np.unique(grams, return_inverse=True)
        return unique_grams, np.bincount(inverse, counts).astype(np.int64)
    return _count_first_grams(points)


def _count_first_grams(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    in_word = points != _SPACE
    unigrams = points.astype(np.int64) << 2 * _POINT_BITS
    bigrams = unigrams[:-1] | unigrams[1:] >> _POINT_BITS
    by_order = [
        (unigrams, in_word),
        (bigrams, in_word[:-1] | in_word[1:]),
        (bigrams[:-1] | points[2:], in_word[1:-1]),
    ]
    grams = np.sort(
        np.concatenate(
            [arr[:_POINTS_AT_ONCE][valid[:_POINTS_AT_ONCE]] for arr, valid in by_order]
        )
    )
    run_starts = find_run_starts(grams)
    return grams[run_starts], np.append(run_starts[1:], len(grams)) - run_starts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for _, texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                grams, counts = _count_grams(
                    np.concatenate(_normalize_code_points(texts))
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(grams)),
                        "gram": grams,
                        "cnt": counts,
                    }
                )


def _predict_languages(
    profiles: LanguageProfiles, text_grams: int, texts: list[bytes]
) -> pa.Array:
    labels = [UNDETERMINED] * len(texts)
    scores = np.zeros(len(texts))
    for i, points in enumerate(
        _normalize_code_points(texts) if profiles.languages else ()
    ):
        if len(points):
            grams, counts = _count_grams(points)
            top_grams = grams[
                np.argsort(-counts, kind="stable")[: min(text_grams, profiles.size)]
            ]
            gram_idx = np.searchsorted(profiles.grams, top_grams) % len(profiles.grams)
            ranks = profiles.ranks[gram_idx].T
            in_profile = (ranks >= 0) & (profiles.grams[gram_idx] == top_grams)
            distances = np.where(
                in_profile, np.abs(ranks - np.arange(len(top_grams))), profiles.size
            ).sum(axis=1)
            best = distances.argmin()
            labels[i], scores[i] = profiles.languages[best], 1 - distances[best] / (
                len(top_grams) * profiles.size
            )
    return pa.StructArray.from_arrays(
        [pa.array(labels), scores], ["lang_pred", "score"]
    )
