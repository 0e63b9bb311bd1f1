"""Word segmentation.

Every segmenter adds a ``phrase`` column containing the words of the text, in order, separated by single spaces.
A text with no words yields an empty string, never null.
"""

from collections.abc import Callable, Iterable, Iterator
from copy import copy
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    collect_set,
    explode,
    expr,
    isnull,
    lit,
    regexp_replace,
    sha2,
    unhex,
    when,
    xxhash64,
)

from shelfmill.functions.text import (
    HAN_RUN,
    OTHER_RUN,
    find_all,
    is_han,
    join_words,
    script_runs,
    split_on_whitespace,
)
from shelfmill.operators.matching import Trie, cut
from shelfmill.operators.skew import skew_join
from shelfmill.settings import BROADCAST_DICTIONARY_BYTES
from shelfmill.sources.scratch import materialize

_WORD_OR_GAP = f"({HAN_RUN})|({OTHER_RUN})|(?s:.)"
_TRIE_BYTES_PER_CHARACTER = 9

SegmenterFactory = Callable[[], Callable[[str], Iterable[str] | None]]


class Segmenter(Protocol):
    def segment(self, df: DataFrame, text: Column) -> DataFrame:
        """Segment ``text`` and add the result to ``df`` as ``phrase``."""

    def __str__(self) -> str:
        """Return a description of the segmentation method that is stable across runs with the same configuration."""


class WhitespaceSegmenter:
    """Splits text on whitespace only. Used when segmentation is disabled."""

    def segment(self, df: DataFrame, text: Column) -> DataFrame:
        return df.withColumn("phrase", join_words(split_on_whitespace(text)))

    def __str__(self) -> str:
        return "white space"


class ScriptSegmenter:
    """Splits text into runs of Han characters and runs of other letters, marks and numbers."""

    def segment(self, df: DataFrame, text: Column) -> DataFrame:
        return df.withColumn("phrase", join_words(script_runs(text)))

    def __str__(self) -> str:
        return "script runs"


class DictionarySegmenter:
    """Like :class:`ScriptSegmenter`, but segments Han runs by forward maximum matching against a ``word`` table.

    A dictionary within the size limit is broadcast, which avoids a shuffle. A larger one is joined with the
    substrings of the texts to find the few entries that occur in each text. Both strategies use the same
    matching algorithm.
    """

    def __init__(self, dictionary: DataFrame):
        spark = dictionary.sparkSession
        self._entries = dictionary.select("word").filter(is_han("word"))
        self._shared, self._leftovers = None, False
        total_chars = self._entries.agg(F.sum(F.length("word"))).first()[0] or 0
        if total_chars * _TRIE_BYTES_PER_CHARACTER <= BROADCAST_DICTIONARY_BYTES.of(
            spark
        ):
            self._shared = spark.sparkContext.broadcast(
                tuple(Trie.of(self._entries.toArrow()["word"]))
            )

    def segment(self, df: DataFrame, text: Column) -> DataFrame:
        broadcast_trie = self._shared
        unmatched_only = self._leftovers
        marked = coalesce(regexp_replace(text, _WORD_OR_GAP, "\t$1\t$2"), lit(""))

        @arrow_udf("string")
        def segment_with_broadcast_trie(texts: pa.Array) -> pa.Array:
            return cut(texts, Trie(*broadcast_trie.value), unmatched_only)

        @arrow_udf("string")
        def segment_with_joined_entries(texts: pa.Array, entries: pa.Array) -> pa.Array:
            return cut(texts, Trie.of(entries.flatten()), unmatched_only)

        if broadcast_trie is not None:
            return df.withColumn("phrase", segment_with_broadcast_trie(marked))
        texts = materialize(
            df.withColumn("_marked", marked).withColumn(
                "_text", unhex(sha2("_marked", 256))
            )
        )
        joined = skew_join(texts, self._entries_within(texts), ["_text"], "left")
        return joined.select(
            *df.columns,
            segment_with_joined_entries("_marked", "_entries").alias("phrase"),
        )

    def __str__(self) -> str:
        digest = (
            self._entries.distinct().agg(F.hex(bit_xor(xxhash64("word")))).first()[0]
        )
        return f"dictionary {digest}"

    def leftovers(self) -> Segmenter:
        """Return a segmenter that emits only the Han spans not matched by this dictionary."""
        segmenter = copy(self)
        segmenter._leftovers = True
        return segmenter

    def _entries_within(self, texts: DataFrame) -> DataFrame:
        """Return ``(_text, _entries)`` with the dictionary entries that occur in each distinct text."""
        lengths = [
            length
            for (length,) in self._entries.select(F.length("word")).distinct().collect()
        ]
        han_runs = texts.select(
            "_text", explode(find_all("_marked", HAN_RUN)).alias("run")
        ).distinct()
        substrings = (
            han_runs.withColumn("length", explode(lit(lengths).cast("array<int>")))
            .filter("length <= length(run)")
            .withColumn("start", expr("explode(sequence(1, length(run) - length + 1))"))
            .select("_text", expr("substring(run, start, length)").alias("word"))
        )
        matches = skew_join(materialize(substrings), self._entries, ["word"], "semi")
        return matches.groupBy("_text").agg(collect_set("word").alias("_entries"))


@dataclass(frozen=True)
class ExternalSegmenter:
    """Segments text with a user-supplied library.

    ``factory`` is called once per task and returns a tokenizer: a callable that maps a non-empty text to its words.
    The tokenizer's ``close`` method, if any, is called when the task ends. An exception in the factory fails the job.
    If the tokenizer raises or returns None, the text falls back to whitespace splitting and is copied to
    ``failed_text``.
    """

    factory: SegmenterFactory

    def segment(self, df: DataFrame, text: Column) -> DataFrame:
        factory = self.factory

        @arrow_udf("string")
        def segment_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokenizer = factory()
            try:
                for batch in batches:
                    yield pa.array(
                        [
                            _try_segment(tokenizer, raw_text)
                            for raw_text in batch.to_pylist()
                        ],
                        pa.string(),
                    )
            finally:
                if hasattr(tokenizer, "close"):
                    tokenizer.close()

        segmented = df.withColumn("_cut", segment_batches(text)).withColumn(
            "failed_text", when(isnull("_cut"), text)
        )
        return (
            WhitespaceSegmenter()
            .segment(segmented, coalesce("_cut", "failed_text"))
            .drop("_cut")
        )

    def __str__(self) -> str:
        func_or_class = (
            self.factory
            if hasattr(self.factory, "__qualname__")
            else type(self.factory)
        )
        return f"plug-in {func_or_class.__module__}:{func_or_class.__qualname__}"


def chosen_segmenter(enabled: bool, segmenter: Segmenter | None) -> Segmenter:
    """Return ``segmenter`` (default :class:`ScriptSegmenter`) if enabled, otherwise :class:`WhitespaceSegmenter`."""
    return (segmenter or ScriptSegmenter()) if enabled else WhitespaceSegmenter()


def _try_segment(
    tokenizer: Callable[[str], Iterable[str] | None], text: str | None
) -> str | None:
    try:
        words = tokenizer(text) if text else []
        return None if words is None else " ".join(words)
    except Exception:
        # A third-party library can raise any exception, and one bad record must not fail the job.
        return None
