"""Byte-level BPE tokenization with a pretrained vocabulary, using a lookup fast path and a merge fallback.

A regex splits each text into pre-tokens. Those already in the vocabulary are looked up in batches with a minimal
perfect hash. The rest are merged using a linked list of bytes and a heap of adjacent pairs, so a pre-token of
``n`` bytes takes ``O(n log n)`` steps at any length. No shuffle is required.
"""

import base64
import os
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfmill.llm.batches import slice_by_size, list_array, map_texts, offsets
from shelfmill.llm.perfect_hash import PerfectHash
from shelfmill.llm.pre_tokens import SPLIT_PATTERN, PreTokenizer

# The vocabulary is broadcast, so its size is capped.
MAX_RANK_FILE_BYTES = 32 << 20

_SLICE_BYTES = 2 << 20
_SLICE_IDS = 1 << 20
_SLICE_PIECES = 1 << 16
_REMEMBERED_PIECES = 1 << 19
_REMEMBERED_PIECE_BYTES = 32


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file from the driver's local filesystem. Each line holds a Base64-encoded token and its rank."""
    if os.path.getsize(path) > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_RANK_FILE_BYTES} bytes")
    with open(path, "rb") as lines:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a pre-token as token ids by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    size, get_rank = len(piece), ranks.get
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, left, end = heappop(heap)
        right = next_pos[left]
        # Skip stale heap entries, where either side of the pair has already been merged with another token.
        if right >= end or next_pos[right] != end:
            continue
        next_pos[left], next_pos[right], prev_pos[end] = end, size + 1, left
        if left and (rank := get_rank(piece[prev_pos[left] : end])) is not None:
            heappush(heap, (rank, prev_pos[left], end))
        if end < size and (rank := get_rank(piece[left : next_pos[end]])) is not None:
            heappush(heap, (rank, left, next_pos[end]))
    return [
        ranks[piece[start:end]] for start, end in enumerate(next_pos) if end <= size
    ]


class Vocabulary:
    """Token lookup tables and a bounded cache of merge results that persists for the Python worker's lifetime."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "every single byte needs a rank, and no two tokens may share one"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._pre_tokenizer = PreTokenizer() if pattern == SPLIT_PATTERN else None
        self._whole = PerfectHash(list(ranks))
        self._slot_ids = np.array(
            [ranks[token] for token in self._whole.keys.to_pylist()], np.int32
        )
        self._merged: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> pa.Array:
        pre_tokens = [self._split(text) for text in texts]
        pieces = pa.concat_arrays(pre_tokens).dictionary_encode()
        slots = self._whole.find(pieces.dictionary)
        is_miss = slots < 0
        missed_pieces = pieces.dictionary.filter(is_miss).to_numpy(zero_copy_only=False)
        merged = [
            self._merged.get(piece) or self._merge(piece) for piece in missed_pieces
        ]

        # Build one lookup table of token ids (hash slots first, then misses) and gather a row for each pre-token.
        ids = np.concatenate(
            [self._slot_ids, np.frombuffer(b"".join(merged), np.int32)]
        )
        sizes = np.concatenate(
            [
                np.ones_like(self._slot_ids),
                np.fromiter(map(len, merged), int) // ids.itemsize,
            ]
        )
        slots[is_miss] = len(self._slot_ids) + np.arange(len(merged))
        encoded = list_array(ids, sizes).take(slots[pieces.indices])
        return pa.ListArray.from_arrays(
            encoded.offsets.take(offsets([len(arr) for arr in pre_tokens])),
            encoded.values,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        slots = pc.index_in(ids.flatten(), pa.array(self._slot_ids))
        tokens = list_array(
            self._whole.keys.take(slots), ids.value_lengths().fill_null(0).to_numpy()
        )
        texts = pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).cast(
            pa.binary()
        )
        return pc.if_else(ids.is_valid(), texts, None)

    def _split(self, text: bytes) -> pa.Array:
        """Split a text into pre-tokens. For long texts or custom patterns, matches are streamed to Arrow in chunks."""
        decoded = text.decode(errors="replace")
        if self._pre_tokenizer and len(text) <= _SLICE_BYTES:
            return self._pre_tokenizer.split(decoded)
        matches = self._pattern.finditer(decoded)
        chunks = iter(
            lambda: [match[0] for match in islice(matches, _SLICE_PIECES)], []
        )
        return pa.chunked_array(chunks, pa.large_binary()).combine_chunks()

    def _merge(self, piece: bytes) -> bytes:
        packed_ids = array("i", merge_bytes(piece, self._ranks)).tobytes()
        if len(piece) <= _REMEMBERED_PIECE_BYTES:
            # Frequent pre-tokens tend to be cached early, so evict the most recently added half.
            if len(self._merged) >= _REMEMBERED_PIECES:
                for _ in range(_REMEMBERED_PIECES // 2):
                    self._merged.popitem()
            self._merged[piece] = packed_ids
        return packed_ids


class Tokenizer:
    """Builds column expressions for BPE encoding and decoding. The vocabulary is broadcast once."""

    def __init__(
        self, spark: SparkSession, rank_file: str, pattern: str = SPLIT_PATTERN
    ):
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary(read_ranks(rank_file), pattern)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode each text independently as token ids, without truncation. Null or empty text gives an empty array.

        Special tokens are encoded as ordinary text, and invalid UTF-8 is replaced with U+FFFD.
        """
        return map_texts(
            text, self.encode_batch, "array<int>", slice_bytes=_SLICE_BYTES, once=True
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to bytes. Returns null if it is null or contains a null or unknown id."""

        @arrow_udf("binary")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return decode_udf(ids)

    def encode_batch(self, texts: list[bytes]) -> pa.Array:
        """Batch version of :meth:`encode` for code already running inside a Spark task."""
        return self._vocabulary.value.encode(texts)

    def decode_batch(self, id_lists: pa.Array) -> pa.Array:
        """Batch version of :meth:`decode` for code already running inside a Spark task."""
        slices = slice_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _SLICE_IDS
        )
        return pa.concat_arrays(
            [self._vocabulary.value.decode(id_lists[rows]) for rows in slices]
        )
