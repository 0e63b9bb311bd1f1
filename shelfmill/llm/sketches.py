"""Bottom-k document sketches: the ``size`` smallest hashes of a text's word shingles.

A sketch is an ascending array of non-negative integers. It contains *every* hash of its text up to a *threshold*:
its last value if the sketch is full, unbounded otherwise. Two sketches are therefore compared on all hashes up to
the lower threshold, which is a uniform sample of both texts. Estimates are exact as long as no sketch is full.
A null sketch, e.g. from an outer join, is treated as the sketch of an empty text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    array_position,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    conv,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    sort_array,
    transform,
    try_divide,
    when,
)

from shelfmill.llm.batches import (
    SLICE_BYTES,
    WordBatch,
    list_array,
    map_texts,
    find_run_starts,
    iter_text_chunks,
)

_LARGEST_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Column expressions to build, merge and compare sketches. Estimation error is about ``1 / sqrt(size)``."""

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.size < 2 or self.shingle_words < 1:
            raise ValueError(
                f"{self} needs a size of 2 and a shingle of 1 word at least"
            )

    def of(self, text: Column | str) -> Column:
        """Compute the sketch of a text of any length. The result depends only on the text.

        Duplicate shingles count once. A text shorter than a shingle is one shingle; null or blank text has none.
        """
        return map_texts(text, self._sketches, "array<bigint>")

    def merge(self, a: Column, b: Column) -> Column:
        """Return the sketch of the union of two texts' shingles.

        Merging parts that overlap by ``shingle_words - 1`` words gives exactly the sketch of the full text.
        """
        return F.slice(
            sort_array(array_union(_or_empty(a), _or_empty(b))), 1, self.size
        )

    def merge_by(self, parts: DataFrame, key: str, sketch: str = "sketch") -> DataFrame:
        """Merge sketches into one ``(key, sketch)`` row per key. Null keys form a group; null sketches are empty.

        Each task emits only its local smallest hashes per key, so heavily skewed keys are safe.
        """
        hashes = parts.select(
            col(key).alias("key"), explode_outer(sketch).alias("hash")
        ).distinct()
        rank = row_number().over(
            Window.partitionBy("key").orderBy(asc_nulls_last("hash"))
        )
        bottom_k = hashes.withColumn("place", rank).filter(col("place") <= self.size)
        return (
            bottom_k.groupBy("key")
            .agg(sort_array(collect_list("hash")))
            .toDF(key, sketch)
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the fraction of the hash space the sketch covers."""
        sketch = _or_empty(sketch)
        sampled_fraction = (self._horizon(sketch).cast("double") + 1) / float(
            _LARGEST_HASH
        )
        return when(F.size(sketch) < self.size, F.size(sketch)).otherwise(
            (self.size - 1) / sampled_fraction
        )

    def resemblance(self, a: Column, b: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty."""
        a, b = _or_empty(a), _or_empty(b)
        union_size = self._seen_by_both(array_union(a, b), a, b)
        return coalesce(try_divide(F.size(array_intersect(a, b)), union_size), lit(1.0))

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of shingles in ``part`` that also occur in ``whole``; 1 if ``part`` is empty.

        Returns null when ``whole`` is so much longer that every hash of ``part`` exceeds its threshold.
        """
        part, whole = _or_empty(part), _or_empty(whole)
        overlap = try_divide(
            F.size(array_intersect(part, whole)), self._seen_by_both(part, part, whole)
        )
        return when(F.size(part) == 0, 1.0).otherwise(overlap)

    def _horizon(self, sketch: Column) -> Column:
        return coalesce(get(sketch, self.size - 1), lit(_LARGEST_HASH))

    def _seen_by_both(self, hashes: Column, a: Column, b: Column) -> Column:
        threshold = least(self._horizon(a), self._horizon(b))
        num_above = (
            array_position(
                sort_array(array_append(hashes, threshold), asc=False), threshold
            )
            - 1
        )
        return F.size(hashes) - num_above

    def _sketches(self, texts: list[bytes]) -> pa.Array:
        short_sketches = self._smallest(
            WordBatch([text for text in texts if len(text) <= SLICE_BYTES])
        )
        sketches = [
            (
                next(short_sketches)
                if len(text) <= SLICE_BYTES
                else self._merged_from_parts(text)
            )
            for text in texts
        ]
        return list_array(
            np.concatenate(sketches), [len(sketch) for sketch in sketches]
        )

    def _merged_from_parts(self, text: bytes) -> np.ndarray:
        sketch = np.zeros(0, np.int64)
        for chunk in iter_text_chunks(text, self.shingle_words - 1):
            words = WordBatch([chunk])
            if words.counts[0] >= self.shingle_words:
                sketch = np.union1d(sketch, next(self._smallest(words)))[: self.size]
        return sketch if len(sketch) else next(self._smallest(words))

    def _smallest(self, words: WordBatch) -> Iterator[np.ndarray]:
        hashes = (words.run_hashes(self.shingle_words) >> 1).view(np.int64)
        shingle_counts = np.maximum(
            words.counts - self.shingle_words + 1, words.counts > 0
        )
        sorted_hashes = (
            np.sort(hashes[first : first + count])
            for first, count in zip(words.first, shingle_counts)
        )
        return (
            values[find_run_starts(values)[: self.size]] for values in sorted_hashes
        )


def to_hex(sketch: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def from_hex(fingerprint: Column) -> Column:
    hex_hashes = regexp_extract_all(fingerprint, lit(".{16}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("bigint"))


def _or_empty(sketch: Column) -> Column:
    return coalesce(sketch, array().cast("array<bigint>"))
