"""License notice detection using an exact set-similarity join (Xiao et al., 2008).

Tokens are word bigrams, so scattered words do not match a notice. Texts are split into overlapping blocks, and a
block matches a template if it contains at least a given fraction of the template's tokens. With tokens sorted by
ascending corpus frequency, a matching pair must share a token in their prefixes. The join generates candidates
from these prefixes, prunes them with length and positional filters, and computes the exact overlap of the rest.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfmill.llm.batches import map_texts, iter_text_chunks
from shelfmill.llm.license_notices import PHRASES, TEMPLATES, Template
from shelfmill.sources.scratch import materialize

# Limit the total template size, because templates are broadcast and their token frequencies are collected.
MAX_TEMPLATE_WORDS = 500_000

# Words consist of digits, letters and non-ASCII bytes. Lowercase A-Z and replace non-word bytes with spaces.
_TO_WORDS = bytes(
    value if value > 127 or bytes([value]).isalnum() else 32 for value in range(256)
).lower()

_READING = pa.struct(
    [
        ("n_words", pa.int64()),
        (
            "phrases",
            pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())])),
        ),
        (
            "blocks",
            pa.list_(
                pa.struct(
                    [("block_start", pa.int64()), ("tokens", pa.list_(pa.int32()))]
                )
            ),
        ),
    ]
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return one row of license findings per ``(doc_id, text)`` row, including duplicates. Null text has no words.

    ``n_base`` counts occurrences of ``phrases``, ``first_word`` and ``last_word`` are their first and last start
    offsets among the ``n_words`` words, and ``base_labels`` lists their labels. ``matches`` lists every block and
    template pair with a ``containment`` of at least ``threshold``. ``labels`` combines the base labels with those of
    matches that no other match of the same family outscores in the same or an overlapping block. ``score`` is the
    highest containment, 1 if a phrase matches, or 0 if there are no labels.

    Blocks start every :func:`block_stride` words and span twice that many, so no notice is missed at a block
    boundary, regardless of text length. Extra columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"containment must be above 0 and at most 1, not {threshold}")
    word_lists = [_tokenize(template.text.encode()) for template in templates]
    if (
        not word_lists
        or min(map(len, word_lists)) < 2
        or sum(map(len, word_lists)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"templates need two words each, and at most {MAX_TEMPLATE_WORDS} together"
        )
    bigrams = sorted({bigram for words in word_lists for bigram in pairwise(words)})
    token_ids = {bigram: token_id for token_id, bigram in enumerate(bigrams)}
    token_sets = [
        {token_ids[bigram] for bigram in pairwise(words)} for words in word_lists
    ]

    stride = block_stride(templates)
    features = docs.select(
        "doc_id",
        _extract_text_features("text", token_ids, phrases, stride).alias("reading"),
    )
    features = materialize(
        features.select(
            "doc_id", "reading.*", monotonically_increasing_id().alias("row_no")
        )
    )
    matches = _containment_join(
        features.select("row_no", inline("blocks")), templates, token_sets, threshold
    )
    match_list = sort_array(
        collect_list(
            struct("block_start", "template_no", "label", "family", "containment")
        )
    )
    overlap_window = (
        Window.partitionBy("row_no", "family")
        .orderBy("block_start")
        .rangeBetween(-stride, stride)
    )
    best_label = when(
        col("containment") == F.max("containment").over(overlap_window), col("label")
    )
    by_row = matches.withColumn("best", best_label).groupBy("row_no")
    joined = features.join(
        by_row.agg(match_list.alias("matches"), collect_set("best").alias("best")),
        "row_no",
        "left",
    )
    return _summarize_matches(
        joined.withColumns(
            {name: coalesce(name, array()) for name in ("matches", "best")}
        )
    )


def block_stride(templates: Sequence[Template]) -> int:
    """Return twice the word count of the longest template, to allow for words inserted into a notice."""
    return 2 * max(len(_tokenize(template.text.encode())) for template in templates)


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


def _extract_text_features(
    text: str, token_ids: Mapping[tuple, int], phrases: Mapping[str, str], stride: int
) -> Column:
    """Extract the word count, phrase matches and blocks. Non-template tokens cannot overlap and are skipped."""
    patterns = [
        (b" %s " % b" ".join(_tokenize(phrase.encode())), label)
        for phrase, label in phrases.items()
    ]
    if any(pattern.isspace() for pattern, _ in patterns):
        raise ValueError("a phrase needs a word")

    def extract(text: bytes) -> tuple:
        chunks = []
        blocks = defaultdict(set)
        n_words = 0
        prev_tail = []
        for words in filter(
            None, map(bytes.split, iter_text_chunks(text.translate(_TO_WORDS)))
        ):
            tokens = np.fromiter(
                map(token_ids.get, pairwise(prev_tail + words), repeat(-1)), np.int32
            )
            for pos in np.flatnonzero(tokens >= 0).tolist():
                last_block = (n_words - len(prev_tail) + pos) // stride
                for block in range(max(last_block - 1, 0), last_block + 1):
                    blocks[block * stride].add(int(tokens[pos]))
            chunks.append(b" ".join(words))
            n_words = n_words + len(words)
            prev_tail = words[-1:]
        normalized = b" ".join([b"", *chunks, b""])
        phrase_matches = []
        for pattern, label in patterns:
            word_offset, prev_pos, pos = 0, 0, -1
            while (pos := normalized.find(pattern, pos + 1)) >= 0:
                word_offset = word_offset + normalized.count(b" ", prev_pos, pos)
                prev_pos = pos
                phrase_matches.append((word_offset, label))
        return (
            n_words,
            phrase_matches,
            [(start, list(block_tokens)) for start, block_tokens in blocks.items()],
        )

    return_type = from_arrow_type(_READING).simpleString()
    return map_texts(
        text,
        lambda texts: pa.array([extract(text) for text in texts], _READING),
        return_type,
    )


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[Template],
    token_sets: Sequence[set[int]],
    threshold: float,
) -> DataFrame:
    """Return the block and template pairs where the block contains at least ``threshold`` of the template's tokens."""
    frequency = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    tokens_by_frequency = sorted(
        set().union(*token_sets), key=lambda token: (frequency.get(token, 0), token)
    )
    token_ranks = np.argsort(tokens_by_frequency).tolist()
    metadata, prefixes = [], []
    for template_no, (template, tokens) in enumerate(zip(templates, token_sets)):
        ranks = sorted(token_ranks[t] for t in tokens)
        min_overlap = max(1, math.ceil(threshold * len(tokens) - 1e-9))
        metadata.append(
            {
                "template_no": template_no,
                "label": template.label,
                "family": template.family,
                "wanted": ranks,
            }
        )
        for pos, rank in enumerate(ranks[: len(ranks) - min_overlap + 1], 1):
            prefixes.append(
                {
                    "rank": rank,
                    "template_no": template_no,
                    "needed": min_overlap,
                    "after": len(ranks) - pos,
                }
            )
    prefix_index, metadata_df = map(
        blocks.sparkSession.createDataFrame,
        map(pa.Table.from_pylist, (prefixes, metadata)),
    )

    min_tokens = min(prefix["needed"] for prefix in prefixes)
    rank_lookup = split(lit(",".join(map(str, token_ranks))), ",").cast("array<bigint>")
    eligible_blocks = blocks.where(size("tokens") >= min_tokens)
    ranked = eligible_blocks.withColumn(
        "tokens", sort_array(transform("tokens", lambda token: rank_lookup[token]))
    )
    longest_prefix = F.slice("tokens", 1, size("tokens") - min_tokens + 1)
    probes = ranked.select("*", posexplode(longest_prefix).alias("place", "rank"))
    # A shared token is in the block's prefix for this template if enough tokens remain to reach the minimum overlap.
    prefix_matches = probes.join(broadcast(prefix_index), "rank").where(
        "size(tokens) - place >= needed"
    )
    overlap_upper_bound = count("*") + F.min(
        least("after", size("tokens") - col("place") - 1)
    )
    candidates = (
        prefix_matches.groupBy(
            "row_no", "block_start", "tokens", "template_no", "needed"
        )
        .agg(overlap_upper_bound.alias("reachable"))
        .where("reachable >= needed")
        .join(broadcast(metadata_df), "template_no")
    )
    overlap = size(array_intersect("tokens", "wanted"))
    return candidates.where(overlap >= col("needed")).withColumn(
        "containment", overlap / size("wanted")
    )


def _summarize_matches(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(phrases)) AS n_base",
        "array_min(phrases.word) AS first_word",
        "array_max(phrases.word) AS last_word",
        "array_join(sort_array(array_distinct(phrases.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(phrases.label, best)), ',') AS labels",
        "greatest(array_max(matches.containment), if(size(phrases) > 0, 1D, 0D)) AS score",
        "matches",
    )
