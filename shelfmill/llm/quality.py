"""Text quality classification using a weighted rule ensemble over document-level statistics."""

import logging
import math
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from shelfmill.llm.batches import map_texts, iter_text_chunks
from shelfmill.llm.rule_ensemble import RuleEnsemble, fit_rules

log = logging.getLogger(__name__)

# Each of these statistics is the fraction of a text's bytes that belong to the given class.
_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii_share": bytes(range(128, 256)),
}
_IN_CLASS = np.array(
    [[value in members for value in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)

STATISTICS = (
    "words",
    "bytes_per_word",
    "monotony",
    "top_word_share",
    "words_per_line",
    "repeated_line_share",
    "unfinished_line_share",
    *_BYTE_CLASSES,
)


def text_statistics(text: Column | str) -> Column:
    """Return a struct column of the :data:`STATISTICS`. All fields are 0 for null or empty text."""

    def compute_batch(texts: list[bytes]) -> pa.Array:
        return pa.StructArray.from_arrays(
            list(np.array([_compute_statistics(text) for text in texts]).T), STATISTICS
        )

    return map_texts(
        text, compute_batch, ", ".join(f"{name} double" for name in STATISTICS)
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, **options
) -> RuleEnsemble:
    """Fit a model on ``(doc_id, text)`` and ``(doc_id, quality)``; ``options`` are passed to :func:`fit_rules`.

    At most ``max_examples`` labeled documents are sampled by ID hash. Their IDs are broadcast and their statistics
    are collected to the driver. Labels other than 0 and 1, null IDs and IDs with conflicting labels are ignored, and
    duplicate rows count once. With no training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter("label = highest")
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    sample_order = [xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        valid_labels.orderBy(*sample_order)
        .limit(max_examples)
        .select("doc_id", "label")
    )
    labeled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = labeled_docs.select(
        "doc_id", "label", text_statistics("text").alias("statistics")
    ).distinct()
    sample = (
        examples.orderBy(*sample_order, "statistics")
        .limit(max_examples)
        .select("label", "statistics.*")
        .toArrow()
    )
    features = np.column_stack([sample[name].to_numpy() for name in STATISTICS])
    model = fit_rules(
        features, STATISTICS, sample["label"].to_numpy().astype(float), **options
    )
    log.info("quality rules from %d examples:\n%s", len(sample), model)
    return model


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if the score is at least 0.5.

    Scores depend only on the full ``text``, with null treated as empty, so duplicate rows score the same. Empty
    input returns no rows. Existing ``score`` and ``predicted`` columns are replaced; all others are preserved.
    """
    with_statistics = docs.withColumn("score", text_statistics("text"))
    scored = with_statistics.withColumn("score", model.probability(col("score")))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return the rows with a predicted label of 1, unchanged."""
    scored = score_quality(docs.select("text", struct("*").alias("row")), model)
    return scored.filter("predicted = 1").select("row.*")


def _compute_statistics(text: bytes) -> tuple[float, ...]:
    word_counts, byte_counts = Counter(), 0
    for chunk in iter_text_chunks(text):
        word_counts.update(chunk.split())
        byte_counts += np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)
    n_words = word_counts.total()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_denom = max(n_words, 1)
    line_denom = max(len(lines), 1)
    return (
        n_words,
        (len(text) - byte_counts[32] - byte_counts[9:14].sum()) / word_denom,
        # On a log scale, the type-token ratio is nearly independent of text length.
        math.log(word_denom / max(len(word_counts), 1)) / math.log(word_denom + 1),
        (max(word_counts.values(), default=1) - 1) / word_denom,
        n_words / line_denom,
        (len(lines) - len(set(lines))) / line_denom,
        sum(line[-1] not in b".!?\"'" for line in lines) / line_denom,
        *(_IN_CLASS @ byte_counts / max(len(text), 1)),
    )
