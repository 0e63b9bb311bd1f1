"""Lossless dictionary encoding for sparse vectors that are shuffled many times.

Count-based weights repeat, so most entries are one of a few ``(feature, weight)`` pairs and encode to two bytes.
All other entries are stored as literals. The choice of pairs only affects the encoded size, never the values.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shelfmill.operators.ranking import count_by
from shelfmill.operators.vectors import Entries, plain_entries

MAX_CODES = 2**16 - 1

_SAMPLED_ENTRIES = 4_000_000
_ESCAPE_CODE = 2**16 - 1
_CODE_DTYPE = np.dtype("<u2")
_ENTRY_DTYPE = np.dtype([("feature", "<i8"), ("weight", "<f8")])


class Codebook:
    """A dictionary of the most frequent pairs, built from a bounded sample of the ``count`` input entries."""

    def __init__(self, entries: DataFrame, count: int):
        sample = entries.sample(min(1.0, _SAMPLED_ENTRIES / max(count, 1)), seed=0)
        top_pairs = (
            count_by(sample, "feature", "weight")
            .orderBy(desc("cnt"))
            .select("feature", "weight")
            .take(MAX_CODES)
        )
        pairs = np.array(
            [tuple(pair) for pair in top_pairs] or [(0, 0.0)], _ENTRY_DTYPE
        )
        self._pairs = entries.sparkSession.sparkContext.broadcast(
            pairs[np.argsort(_entry_keys(pairs))]
        )

    def encode(self, vectors: DataFrame) -> DataFrame:
        """Replace ``features`` and ``weights`` with the binary columns ``codes`` and ``spelled`` (the literals)."""
        passthrough_schema = vectors.drop("features", "weights").schema
        names = list(passthrough_schema.names)

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pairs = self._pairs.value
            keys = _entry_keys(pairs)
            for batch in batches:
                lengths, features, weights = plain_entries(batch)
                entries = np.empty(len(features), _ENTRY_DTYPE)
                entries["feature"], entries["weight"] = features, weights
                codes = np.minimum(
                    np.searchsorted(keys, _entry_keys(entries)), len(keys) - 1
                ).astype(_CODE_DTYPE)
                is_literal = pairs[codes] != entries
                codes[is_literal] = _ESCAPE_CODE
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                literals = _as_binary(
                    entries[is_literal],
                    np.concatenate([[0], np.cumsum(is_literal)])[offsets],
                )
                columns = [
                    *batch.select(names).columns,
                    _as_binary(codes, offsets),
                    literals,
                ]
                yield pa.record_batch(columns, names=[*names, "codes", "spelled"])

        return vectors.mapInArrow(
            encode_batches,
            f"{passthrough_schema.toDDL()}, codes binary, spelled binary",
        )

    def decode(self, batch: pa.RecordBatch) -> Entries:
        """Decode a batch of encoded vectors into lengths, features and weights."""
        codes, lengths = _from_binary(batch["codes"], _CODE_DTYPE)
        entries = self._pairs.value.take(codes, mode="clip")
        entries[codes == _ESCAPE_CODE] = _from_binary(batch["spelled"], _ENTRY_DTYPE)[0]
        return lengths, entries["feature"].copy(), entries["weight"].copy()


def _entry_keys(entries: np.ndarray) -> np.ndarray:
    return entries["feature"] ^ entries["weight"].view("<i8")


def _as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _from_binary(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a binary column and the number of values per row."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // dtype.itemsize,
    )
