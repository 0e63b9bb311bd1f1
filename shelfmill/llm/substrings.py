"""Exact substring deduplication using a compacted de Bruijn graph.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, and a text is a walk.

1. Most windows are unique and are filtered out using seeds. A window's seed is its minimizer: the half-length
   n-gram with the smallest hash. A repeated window has a repeated seed, and only about one word in ten starts a
   seed. The remaining *candidate spans* (the ``stretch`` column) are deduplicated and added to the graph with
   their occurrence counts.
2. Edges are counted, and repeated edges are joined to their successors to find non-branching paths. Only the
   first and last edge of each path are kept.
3. Joining these endpoints to the candidate spans gives the position of every occurrence of a path.
4. Occurrences are verified against the text: a span counts only if identical words appear at two positions.
   Edges with colliding hashes look like a branch, get their own path, and are dropped here as false positives.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    when,
    xxhash64,
    zip_with,
)

from shelfmill.llm.batches import (
    WordBatch,
    list_array,
    map_texts,
    find_run_starts,
    iter_text_slices,
)
from shelfmill.llm.rows import pack_and_join, document_key, unpack_rows
from shelfmill.operators.skew import skew_join
from shelfmill.sources.scratch import materialize

_SPANS = "array<struct<start: int, stop: int>>"
_DIGEST_BYTES = 16


def find_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Return ``(key, spans)`` for each ``(doc_id, text)`` with a repeated window; see :func:`remove_repeated_spans`.

    Spans are sorted, disjoint, zero-based word ranges with an exclusive ``stop``.
    """
    if window < 1:
        raise ValueError(f"a window needs a word, not {window}")
    candidates = _find_candidate_spans(docs.select("doc_id", "text"), window)
    candidate_counts = candidates.groupBy("stretch", "words").agg(
        count("*").alias("copies")
    )
    unique_spans = materialize(
        candidate_counts.withColumn("stretch_no", monotonically_increasing_id())
    )
    edges = _map_candidate_spans(
        unique_spans,
        _extract_edges,
        window,
        "stretch_no bigint, edge bigint, next bigint, times bigint",
    )
    occurrences = _verify_occurrences(
        _find_path_occurrences(unique_spans, edges, _find_path_endpoints(edges), window)
    )

    relative_spans = occurrences.groupBy("stretch").agg(
        sort_array(flatten(collect_list("spans"))).alias("spans")
    )
    relative_spans = materialize(
        relative_spans.withColumn("spans", _merged(col("spans")))
    )
    matched = skew_join(candidates.drop("words"), relative_spans, ["stretch"])
    absolute_spans = expr(
        "transform(spans, span -> struct(span.start + first_word AS start, span.stop + first_word AS stop))"
    )
    spans = matched.groupBy("key").agg(
        sort_array(flatten(collect_set(absolute_spans))).alias("spans")
    )
    return materialize(spans.withColumn("spans", _merged(col("spans"))))


def remove_repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove repeated spans from each row's ``text`` and add ``n_words``, ``n_removed`` and ``removed_spans``.

    A word is removed if it is part of ``window`` consecutive words that also occur at another position, in the same
    text or another. All occurrences are removed. Each row is a document, so duplicate rows count as repeats of each
    other regardless of id. Words are compared without normalization, whitespace between retained words is preserved,
    and null text stays null. Texts shorter than the window are unchanged. Existing columns with the output names are
    overwritten; all others are preserved.
    """
    joined = pack_and_join(docs, document_key(), find_repeated_spans(docs, window))
    joined = joined.withColumn("spans", coalesce("spans", array().cast(_SPANS)))
    cleaned = joined.withColumn(
        "cut", map_texts("row.text", _cut, "n_words bigint, rest binary", "spans")
    )
    return unpack_rows(
        cleaned,
        text=coalesce(col("cut.rest").cast("string"), "row.text"),
        n_words=col("cut.n_words"),
        n_removed=expr(
            "aggregate(spans, 0L, (words, span) -> words + span.stop - span.start)"
        ),
        removed_spans=col("spans"),
    )


def _find_candidate_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return ``(key, first_word, stretch, words)`` for each run of consecutive windows with repeated seeds.

    Seeds are joined back on a hash of the text. A collision is harmless: both texts just get each other's seeds too.
    """
    texts = docs.select(
        document_key().alias("key"), xxhash64("text").alias("route"), "text"
    )
    seed_arrays = texts.select(
        "route",
        map_texts("text", partial(_seeds, window), "array<bigint>").alias("seeds"),
    )
    seeds = materialize(seed_arrays).select("route", explode("seeds").alias("seed"))
    repeated = materialize(
        seeds.groupBy("seed").count().filter("count > 1").select("seed")
    )
    candidate_seeds = (
        skew_join(seeds, repeated, ["seed"], "semi")
        .groupBy("route")
        .agg(collect_set("seed").alias("seeds"))
    )
    return_type = "array<struct<first_word: int, stretch: binary, words: binary>>"
    candidates = map_texts(
        "text", partial(_extract_candidate_spans, window), return_type, "seeds"
    )
    return materialize(
        skew_join(texts, materialize(candidate_seeds), ["route"]).select(
            "key", inline(candidates)
        )
    )


def _find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Return ``(edge, opens)`` for the first (``opens`` is true) and last edge of each repeated non-branching path.

    A path continues when an edge always has the same successor and both have the same count. Every walk that
    enters a path therefore follows it from its first edge to its last.
    """
    has_one_successor = bool_and(col("next").isNotNull()) & (
        F.min("next") == F.max("next")
    )
    edge_counts = edges.groupBy("edge").agg(
        F.sum("times").alias("times"),
        when(has_one_successor, F.min("next")).alias("next"),
    )
    repeated = materialize(edge_counts.filter("times > 1"))
    outgoing = repeated.filter("next IS NOT NULL").selectExpr(
        "edge AS before", "next AS edge", "times"
    )
    transitions = outgoing.join(
        repeated.selectExpr("edge", "times", "edge AS after"), ["edge", "times"], "full"
    )
    unmatched = transitions.filter("before IS NULL OR after IS NULL")
    endpoints = unmatched.selectExpr(
        "coalesce(before, after) AS edge", "before IS NULL AS opens"
    )
    return materialize(
        endpoints.union(
            repeated.filter("next IS NULL").selectExpr("edge", "false AS opens")
        )
    )


def _find_path_occurrences(
    candidates: DataFrame, edges: DataFrame, endpoints: DataFrame, window: int
) -> DataFrame:
    """Locate paths in candidate spans as ``(stretch, passage, times, spans)``; ``passage`` is a content digest."""
    heads, tails = (
        collect_list(when(col("opens") == is_start, col("edge")))
        for is_start in (True, False)
    )
    matched = skew_join(edges.select("stretch_no", "edge"), endpoints, ["edge"])
    boundaries = matched.groupBy("stretch_no").agg(
        heads.alias("heads"), tails.alias("tails")
    )
    schema = f"stretch binary, passage binary, times bigint, spans {_SPANS}"
    return materialize(
        _map_candidate_spans(
            candidates.join(boundaries, "stretch_no"),
            _extract_path_occurrences,
            window,
            schema,
        )
    )


def _verify_occurrences(occurrences: DataFrame) -> DataFrame:
    false_positives = (
        occurrences.groupBy("passage")
        .agg(F.sum("times").alias("times"))
        .filter("times = 1")
    )
    return skew_join(
        occurrences, materialize(false_positives.select("passage")), ["passage"], "anti"
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans. Both starts and stops must be in ascending order."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > get(spans, i - 1)["stop"])
    )
    last_spans = F.filter(
        spans,
        lambda span, i: coalesce(span["stop"] < get(spans, i + 1)["start"], lit(True)),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _map_candidate_spans(
    candidates: DataFrame, func: Callable, window: int, schema: str
) -> DataFrame:
    """Call ``func`` on each batch slice with its rows, words, window start indices, edge hashes and window size."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["words"]):
                words = WordBatch(texts)
                starts = np.flatnonzero(words.words_left() >= window)
                yield func(
                    batch[rows],
                    words,
                    starts,
                    _edge_hashes(words, window)[starts],
                    window,
                )

    return candidates.mapInArrow(process_batches, schema)


def _edge_hashes(words: WordBatch, window: int) -> np.ndarray:
    return words.run_hashes(window).view(np.int64)


def _digest(words: bytes) -> bytes:
    return hashlib.sha256(words).digest()[:_DIGEST_BYTES]


def _sliding_extremum(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the min or max of each value and the next ``width - 1``, doubling the covered range on each pass."""
    values, covered = values.copy(), 1
    while covered < width:
        step = min(covered, width - covered)
        values[:-step], covered = reducer(values[:-step], values[step:]), covered + step
    return values


def _window_seeds(words: WordBatch, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash and window seed at each word position. The seed is 0 where no window starts."""
    hashes = words.run_hashes(window - window // 2) | 1
    return hashes, np.where(
        words.words_left() >= window,
        _sliding_extremum(np.minimum, hashes, window // 2 + 1),
        0,
    )


def _seeds(window: int, texts: list[bytes]) -> pa.Array:
    """Return the seeds of each text. A seed that occurs at multiple positions in a text is listed twice."""
    words = WordBatch(texts)
    hashes, seeds = _window_seeds(words, window)
    # A window's seed never exceeds the hash of an n-gram in it, so an n-gram is a seed if the largest seed of its windows equals it.
    indices = np.flatnonzero(
        _sliding_extremum(np.maximum, seeds[::-1], window // 2 + 1)[::-1] == hashes
    )
    indices = indices[np.lexsort((hashes[indices], words.text_no[indices]))]
    run_starts = find_run_starts(words.text_no[indices], hashes[indices])
    indices = np.repeat(
        indices[run_starts], np.minimum(np.diff(run_starts, append=len(indices)), 2)
    )
    return list_array(
        hashes[indices].view(np.int64),
        np.bincount(words.text_no[indices], minlength=len(texts)),
    )


def _extract_candidate_spans(
    window: int, texts: list[bytes], repeated: pa.Array
) -> pa.Array:
    words = WordBatch(texts)
    _, seeds = _window_seeds(words, window)
    run_starts = find_run_starts(seeds)
    is_repeated = np.isin(
        seeds[run_starts].view(np.int64), repeated.flatten().to_numpy()
    )
    indices = np.flatnonzero(
        np.repeat(is_repeated, np.diff(run_starts, append=len(seeds)))
    )
    boundaries = find_run_starts(
        indices - np.arange(len(indices)), words.text_no[indices]
    )
    starts = indices[boundaries]
    window_counts = np.diff(boundaries, append=len(indices))
    contents = [
        b" ".join(passage.split())
        for passage in words.passages(starts, starts + window_counts + window - 2)
    ]
    columns = {
        "first_word": pa.array(starts - words.first[words.text_no[starts]], pa.int32()),
        "stretch": pa.array([_digest(content) for content in contents], pa.binary()),
        "words": pa.array(contents, pa.binary()),
    }
    spans_per_text = np.bincount(words.text_no[starts], minlength=len(texts))
    return list_array(pa.record_batch(columns).to_struct_array(), spans_per_text)


def _extract_edges(
    rows: pa.RecordBatch,
    words: WordBatch,
    starts: np.ndarray,
    edges: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Return the distinct edges of each candidate span. ``next`` is null unless the successor is always the same."""
    row_indices = words.text_no[starts]
    successors = np.roll(edges, -1)
    is_last = words.words_left()[starts] == window
    order = np.lexsort((edges, row_indices))
    run_starts = find_run_starts(row_indices[order], edges[order])
    min_next, max_next = (
        reducer.reduceat(successors[order], run_starts)
        for reducer in (np.minimum, np.maximum)
    )
    is_branch = (min_next != max_next) | np.logical_or.reduceat(
        is_last[order], run_starts
    )
    row_indices = row_indices[order[run_starts]]
    return pa.record_batch(
        {
            "stretch_no": rows["stretch_no"].take(row_indices),
            "edge": edges[order[run_starts]],
            "next": pa.array(min_next, mask=is_branch),
            "times": np.diff(run_starts, append=len(order))
            * rows["copies"].to_numpy()[row_indices],
        }
    )


def _extract_path_occurrences(
    rows: pa.RecordBatch,
    words: WordBatch,
    starts: np.ndarray,
    edges: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Extract path occurrences by pairing the n-th head with the n-th tail, as they alternate within a candidate."""
    heads, tails = (
        starts[np.isin(edges, rows[name].flatten().to_numpy())]
        for name in ("heads", "tails")
    )
    row_indices = words.text_no[heads]
    bounds = zip(
        (heads - words.first[row_indices]).tolist(),
        (tails + window - words.first[row_indices]).tolist(),
    )
    occurrences = defaultdict(list)
    for row_index, passage, span in zip(
        row_indices.tolist(), words.passages(heads, tails + window - 1), bounds
    ):
        occurrences[row_index, passage].append(span)
    row_indices = np.array([row_index for row_index, _ in occurrences], np.int64)
    span_type = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
    return pa.record_batch(
        {
            "stretch": rows["stretch"].take(row_indices),
            "passage": pa.array(
                [_digest(passage) for _, passage in occurrences], rows["stretch"].type
            ),
            "times": np.fromiter(map(len, occurrences.values()), np.int64)
            * rows["copies"].to_numpy()[row_indices],
            "spans": pa.array(list(occurrences.values()), pa.list_(span_type)),
        }
    )


def _cut(texts: list[bytes], spans: pa.Array) -> pa.Array:
    """Return each text's word count and the text with its spans removed (null if it has no spans)."""
    words = WordBatch(texts)
    cleaned_texts = [None] * len(texts)
    for text_index in np.flatnonzero(spans.value_lengths()):
        first_word = words.first[text_index]
        num_words = words.counts[text_index]
        fragments = []
        cursor = words.text_starts[text_index]
        end = words.text_starts[text_index + 1] - 1
        for span in spans[text_index].as_py():
            start = first_word + span["start"]
            stop = first_word + span["stop"]
            if span["start"] > 0:
                fragments.append(words.data[cursor : words.ends[start - 1]])
                if span["stop"] < num_words:
                    fragments.append(
                        b"\n"
                        if b"\n"
                        in words.data[words.ends[start - 1] : words.starts[stop]]
                        else b" "
                    )
            cursor = words.starts[stop] if span["stop"] < num_words else end
        cleaned_texts[text_index] = b"".join([*fragments, words.data[cursor:end]])
    return pa.StructArray.from_arrays(
        [words.counts, pa.array(cleaned_texts, pa.binary())], ["n_words", "rest"]
    )
