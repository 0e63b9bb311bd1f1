"""Pairwise comparison within buckets, using tiles of bounded size regardless of bucket skew.

A bucket's rows are hash-partitioned into blocks, and each pair of blocks forms a tile that any task can process.
*Probe* rows (``guest``) are compared with the bucket's regular rows, but not with each other. In a ``settled``
bucket, the links between regular rows are already known, so they are compared only with probe rows.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shelfmill.llm.batches import find_run_starts
from shelfmill.operators.skew import skew_join
from shelfmill.sources.scratch import materialize

_SAMPLED_ROWS_PER_BLOCK = 32


class TileBatch(NamedTuple):
    """A batch of complete tiles. Tile ``t`` compares rows ``starts[t]:middles[t]`` with ``middles[t]:stops[t]``.

    A ``diagonal`` tile contains only the first block, which is compared with itself.
    """

    rows: pa.Table
    starts: np.ndarray
    middles: np.ndarray
    stops: np.ndarray
    diagonal: np.ndarray


def compare_in_tiles(
    members: DataFrame,
    bucket_cols: Sequence[str],
    compare: Callable[[TileBatch], Iterable[pa.RecordBatch]],
    schema: str,
    block_rows: int,
    guest: Column | None = None,
    settled: Column | None = None,
) -> DataFrame:
    """Apply ``compare`` to all tiles and return its output. Each eligible pair appears in exactly one tile.

    ``members`` must have the numeric ``bucket_cols`` and ``node``. It is scanned multiple times but shuffled once:
    the number of blocks per bucket is estimated from a sample, which only affects block size. ``guest`` is a
    row-level predicate and ``settled`` is a bucket-level predicate.
    """
    if block_rows < 1:
        raise ValueError(f"a block must hold a row, not {block_rows}")
    has_probes = guest is not None
    guest, settled = (
        lit(False) if condition is None else condition for condition in (guest, settled)
    )
    sample_step = max(1, block_rows // _SAMPLED_ROWS_PER_BLOCK)
    block_counts = (
        members.filter(pmod(xxhash64("node"), lit(sample_step)) == 0)
        .groupBy(*bucket_cols)
        .agg(
            *(
                ceil(count_if(condition) * sample_step / block_rows).cast("int")
                for condition in (~guest, guest)
            )
        )
        .toDF(*bucket_cols, "own_blocks", "guest_blocks")
    )
    joined = skew_join(
        members,
        materialize(block_counts.filter("own_blocks > 1 OR guest_blocks > 1")),
        bucket_cols,
        "left",
    )
    regular_blocks = greatest("own_blocks", lit(1))
    probe_blocks = greatest("guest_blocks", lit(int(has_probes)))
    block = when(guest, regular_blocks + pmod(F.hash("node"), probe_blocks)).otherwise(
        pmod(F.hash("node"), regular_blocks)
    )
    target_blocks = sequence(
        when(settled & ~guest, regular_blocks).otherwise(0),
        when(guest, regular_blocks).otherwise(regular_blocks + probe_blocks) - 1,
    )
    paired = joined.select(
        *members.columns, block.alias("own"), explode(target_blocks).alias("partner")
    )
    replicated = paired.selectExpr(
        *members.columns,
        "least(own, partner) AS low",
        "greatest(own, partner) AS high",
        "own > partner AS second",
    )
    tile_cols = [*bucket_cols, "low", "high"]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in _iter_complete_tiles(batches, tile_cols):
            yield from compare(tiles)

    return (
        replicated.repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols, "second")
        .mapInArrow(process_batches, schema)
    )


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch], tile_cols: Sequence[str]
) -> Iterator[TileBatch]:
    """Regroup sorted batches into complete tiles, buffering the last tile as it may continue in the next batch."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*pending, batch])
        starts = find_run_starts(*(rows[name].to_numpy() for name in tile_cols))
        if len(starts) > 1:
            yield _build_tile_batch(rows[: starts[-1]], starts[:-1])
        pending = rows[starts[-1] :].to_batches()
    if pending:
        yield _build_tile_batch(pa.Table.from_batches(pending), np.zeros(1, np.int64))


def _build_tile_batch(rows: pa.Table, starts: np.ndarray) -> TileBatch:
    stops = np.append(starts[1:], len(rows))
    middles = stops - np.add.reduceat(
        rows["second"].to_numpy().astype(np.int64), starts
    )
    return TileBatch(
        rows,
        starts,
        middles,
        stops,
        rows["low"].to_numpy()[starts] == rows["high"].to_numpy()[starts],
    )
