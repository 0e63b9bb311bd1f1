"""Vectorized operations on small batches of UTF-8 encoded texts, for use inside Spark tasks."""

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

# Working memory is a small multiple of this (or of the longest text, if larger), regardless of Spark's batch size.
SLICE_BYTES = 1 << 19

# Word delimiters match ``bytes.split``: space, TAB, LF, VT, FF and CR.
WHITE_SPACE = r"\x20\x09-\x0D"
_GAP = re.compile(f"[{WHITE_SPACE}]".encode())
_IS_WORD_BYTE = bytes(not bytes([value]).isspace() for value in range(256))

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_BASE = 0x9E3779B97F4A7C15


def map_texts(
    text: Column | str,
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column | str,
    slice_bytes: int = SLICE_BYTES,
    once: bool = False,
) -> Column:
    """Apply ``func`` as an Arrow UDF to batches of whole texts (as bytes) and the matching rows of ``extra_cols``.

    Null texts are passed as empty bytes. Spark re-evaluates a Python UDF inside every downstream UDF that uses its
    result. ``once`` prevents this by marking the UDF nondeterministic, which also blocks filter pushdown past it.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_text_slices(columns[0], slice_bytes)
        result = pa.concat_arrays(
            [
                func(texts, *(column[rows] for column in columns[1:]))
                for rows, texts in slices
            ]
        )
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        return result

    udf = arrow_udf(apply_in_slices, return_type)
    return (udf.asNondeterministic() if once else udf)(text_bytes(text), *extra_cols)


def text_bytes(text: Column | str) -> Column:
    return coalesce(text, lit("")).cast("binary")


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Split a binary array into slices of about ``slice_bytes`` and yield each row slice with its values."""
    for rows in slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes):
        yield rows, texts[rows].to_numpy(zero_copy_only=False).tolist()


def iter_text_chunks(text: bytes, overlap: int = 0) -> Iterator[bytes]:
    """Split a text at word boundaries into chunks of about :data:`SLICE_BYTES`, to limit the words held in memory.

    Each chunk is prefixed with the preceding ``overlap`` words, so every n-gram of ``overlap + 1`` words falls in
    exactly one chunk, and a shorter text appears in full in the last. Yields at least one chunk, possibly empty.
    """
    start, prefix = 0, b""
    while delimiter := _GAP.search(text, start + SLICE_BYTES):
        chunk = prefix + text[start : delimiter.start()]
        yield chunk
        start = delimiter.start()
        prefix = b" ".join(chunk.rsplit(None, overlap)[-overlap:] if overlap else ())
    yield prefix + text[start:]


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return slices of consecutive rows whose sizes sum to about ``target_size``."""
    starts = find_run_starts(offsets(sizes)[:-1] // target_size).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row that differs from the previous one in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def list_array(
    values: np.ndarray | pa.Array, sizes: Sequence[int] | np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``. Spans of up to 16 bytes use two vectorized uint64 reads."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    sizes = ends - starts
    hashes = mix64(
        uint64_view[starts] & _LOW_BYTES[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    idx_over_8 = np.flatnonzero(sizes > 8)
    hashes[idx_over_8] = mix64(hashes[idx_over_8]) ^ uint64_view[ends[idx_over_8] - 8]
    idx_over_16 = idx_over_8[sizes[idx_over_8] > 16]
    spans = zip(starts[idx_over_16].tolist(), ends[idx_over_16].tolist())
    hashes[idx_over_16] = np.array(
        [xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans], np.uint64
    )
    return mix64(hashes)


class WordBatch:
    """A batch of whitespace-tokenized texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``text_no[i]``. Text ``t`` starts at byte offset
    ``text_starts[t]`` and contains the words from ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes]):
        self.data = b" ".join([b"", *texts, b""])
        in_word = np.frombuffer(self.data.translate(_IS_WORD_BYTE), bool)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.text_starts = offsets([len(text) + 1 for text in texts]) + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.text_no = np.repeat(np.arange(len(texts)), self.counts)

    def words_left(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.starts))

    def run_hashes(self, length: int) -> np.ndarray:
        """Return a rolling hash of the ``length``-word n-gram starting at each word, truncated at the text's end."""
        num_words = len(self.starts)
        powers, inv_powers = (
            np.cumprod(np.full(num_words, base, np.uint64))
            for base in (_BASE, pow(_BASE, -1, 2**64))
        )
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            hash_spans(self.data, self.starts, self.ends) * powers, out=prefix_sums[1:]
        )
        stops = np.arange(num_words) + np.minimum(self.words_left(), length)
        return mix64((prefix_sums[stops] - prefix_sums[:-1]) * inv_powers)

    def passages(self, first_idx: np.ndarray, last_idx: np.ndarray) -> Iterator[bytes]:
        """Return the text spanning each pair of first and last word indices, inclusive."""
        return (
            self.data[lo:hi]
            for lo, hi in zip(
                self.starts[first_idx].tolist(), self.ends[last_idx].tolist()
            )
        )
