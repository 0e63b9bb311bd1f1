"""Near-duplicate vector detection using an exact range join with pivot-based (Voronoi) partitioning.

Two unit vectors have cosine similarity of at least ``t`` if and only if they are within ``r = sqrt(2 - 2t)``.
Each vector is assigned to the cell of its nearest pivot. For matching vectors ``x`` and ``y`` in different cells, the
segment between them crosses the boundary ``B`` between their pivots where the triangle inequality is tight, so
``d(x, B) + d(y, B) <= d(x, y) <= r``. At least one is therefore within ``r / 2`` of the boundary. Replicating only
those vectors across it (as ``guest`` rows) lets each cell be joined independently without missing a match.

The same inequality handles skew from dense clusters. Vectors within ``r / 2`` of their pivot (the cell's *core*) all
match each other, so they are simply counted. Only vectors within ``3r / 2`` of the pivot are compared with them.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from shelfmill.llm.groups import UnionFind, assign_groups, assign_component_ids
from shelfmill.llm.rows import pack_and_join, unpack_rows
from shelfmill.llm.tiles import TileBatch, compare_in_tiles
from shelfmill.operators.skew import skew_join
from shelfmill.sources.scratch import materialize, materialize_with_metrics

# Pivots are chosen from a sample on the driver and shipped in task closures. They affect performance, never results.
MAX_PIVOTS = 2048
_MAX_SAMPLE_VALUES = 1 << 22
_SAMPLE_ROWS_PER_PIVOT = 4

_STRIP_ROWS = 256
_ROUNDING_ALLOWANCE = 1e-6

_CELLS = pa.list_(pa.int32())
_PLACE = pa.struct(
    [
        ("home", pa.int32()),
        ("core", pa.bool_()),
        ("visits", _CELLS),
        ("core_visits", _CELLS),
    ]
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    *,
    pivots: int | None = None,
    block_rows: int = 8192,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to every ``(vec_id, embedding)`` row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. Identical vectors and
    duplicate rows are linked to each other. Null, empty and zero vectors, and those with null or non-finite values,
    have no links, and vectors of different dimensions are never linked. ``component_id`` is the minimum id in the
    connected component (null if all ids are null), and ``kept`` is true when it equals the row's own id. Existing
    columns with these names are overwritten.

    ``pivots`` sets the number of pivots. By default it scales with the square root of the input size.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, unlike {threshold}")
    distinct_vectors = (
        vectors.where(_is_finite_nonzero(col("embedding")))
        .groupBy(col("embedding").alias("vector"))
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .select(
            "*",
            size("vector").alias("length"),
            monotonically_increasing_id().alias("node"),
        )
    )
    nodes, metrics = materialize_with_metrics(
        distinct_vectors, count=count("*"), length=F.max("length")
    )
    num_pivots = min(pivots or math.isqrt(metrics["count"]) // 8 + 1, MAX_PIVOTS)
    pivots_by_dim = _pick_pivots(nodes, num_pivots, metrics["length"] or 1, threshold)
    assigned = _assign_cells(nodes, pivots_by_dim, math.sqrt(2 - 2 * threshold))
    matches = materialize(
        _find_pairwise_links(assigned, threshold, block_rows).union(
            _links_within_cores(assigned)
        )
    )

    link_counts = nodes.join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    components = assign_component_ids(
        assign_groups(link_counts, matches.where("node != root").select("node", "root"))
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    results = components.select(
        col("vector").alias("key"), n_links.alias("n_links"), "component_id"
    )
    component_id = coalesce("component_id", "row.vec_id")
    return unpack_rows(
        pack_and_join(vectors, col("embedding"), results),
        n_links=coalesce("n_links", lit(0)),
        component_id=component_id.cast("bigint"),
        kept=component_id.eqNullSafe(col("row.vec_id")),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return same-dimension vectors as a matrix of L2-normalized rows. Rescaling first avoids overflow in the norm."""
    matrix = np.asarray(pc.list_flatten(vectors), float).reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _pick_pivots(
    nodes: DataFrame, wanted: int, max_dim: int, threshold: float
) -> dict[int, np.ndarray]:
    """Sample pivots, keyed by vector dimension. Pivots never match each other, so a dense cluster gets only one."""
    sample_size = max(
        1, min(_SAMPLE_ROWS_PER_PIVOT * wanted, _MAX_SAMPLE_VALUES // max_dim)
    )
    sample = (
        nodes.orderBy(xxhash64("vector"))
        .limit(sample_size)
        .select("length", "vector")
        .toArrow()
    )
    pivots = {}
    for dim in pc.unique(sample["length"]).to_pylist():
        normalized = _normalize_vectors(
            sample.filter(pc.field("length") == dim)["vector"]
        )
        selected = []
        eligible = np.ones(len(normalized), bool)
        while eligible.any() and len(selected) * _SAMPLE_ROWS_PER_PIVOT < len(
            normalized
        ):
            selected.append(eligible.argmax())
            eligible &= (
                normalized @ normalized[selected[-1]] < threshold - _ROUNDING_ALLOWANCE
            )
        pivots[dim] = normalized[selected]
    return pivots


def _assign_cells(
    nodes: DataFrame, pivots: dict[int, np.ndarray], radius: float
) -> DataFrame:
    """Add each vector's ``home`` cell, ``core`` flag and replication targets (``visits`` and ``core_visits``)."""

    @arrow_udf(from_arrow_type(_PLACE))
    def assign_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pivot_distances = {
            dim: _cosine_to_euclidean(matrix @ matrix.T)
            for dim, matrix in pivots.items()
        }
        for batch in batches:
            for start in range(0, len(batch), _STRIP_ROWS):
                yield _place(
                    batch[start : start + _STRIP_ROWS], pivots, pivot_distances, radius
                )

    node_cols = ["node", "copies", "length", "vector"]
    return materialize(
        nodes.select(*node_cols, assign_udf("vector").alias("place")).select(
            *node_cols, "place.*"
        )
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _place(
    vectors: pa.Array, pivots: dict, pivot_distances: dict, radius: float
) -> pa.Array:
    """Compute cell assignments for a batch. Vectors whose dimension has no pivots share one cell with no core."""
    dims = pc.list_value_length(vectors).to_numpy()
    assignments = [(0, False, [], [])] * len(vectors)
    for dim in pivots.keys() & set(dims.tolist()):
        rows = np.flatnonzero(dims == dim)
        cosines = _normalize_vectors(vectors.take(rows)) @ pivots[dim].T
        home_cells = cosines.argmax(axis=1)
        distances = _cosine_to_euclidean(cosines)
        in_core = distances.min(axis=1) <= radius / 2 - _ROUNDING_ALLOWANCE
        near_core = distances <= 3 * radius / 2 + _ROUNDING_ALLOWANCE
        near_core[in_core, home_cells[in_core]] = False
        # Distance to a boundary is the difference in cosine similarity divided by the distance between the pivots.
        cosine_diffs = cosines.max(axis=1, keepdims=True) - cosines
        near_boundary = (
            cosine_diffs
            <= pivot_distances[dim][home_cells] * radius / 2 + _ROUNDING_ALLOWANCE
        )
        near_boundary[np.arange(len(rows)), home_cells] = False
        for i, *fields, cell_mask, core_mask in zip(
            rows, home_cells.tolist(), in_core.tolist(), near_boundary, near_core
        ):
            assignments[i] = (
                *fields,
                np.flatnonzero(cell_mask).tolist(),
                np.flatnonzero(core_mask).tolist(),
            )
    return pa.array(assignments, _PLACE)


def _links_within_cores(assigned: DataFrame) -> DataFrame:
    cores = assigned.where("core").select("length", "home", "node", "copies")
    totals = cores.groupBy("length", "home").agg(
        F.min("node").alias("root"), F.sum("copies").alias("total")
    )
    # Safe to broadcast: there is at most one core per pivot.
    return cores.join(broadcast(totals), ["length", "home"]).selectExpr(
        "node", "root", "total - copies AS links"
    )


def _find_pairwise_links(
    assigned: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Self-join each cell and return ``(node, root, links)``. Core and non-core vectors use separate buckets."""
    buckets_expr = """inline(concat(
        array(named_struct('cell', home, 'at_core', core, 'guest', false)),
        transform(visits, cell -> named_struct('cell', cell, 'at_core', false, 'guest', true)),
        transform(core_visits, cell -> named_struct('cell', cell, 'at_core', true, 'guest', true))
    ))"""
    host_only_cols = {
        name: expr(f"if(guest, array(), {name})") for name in ("visits", "core_visits")
    }
    return compare_in_tiles(
        assigned.selectExpr("*", buckets_expr).withColumns(host_only_cols),
        ["length", "cell", "at_core"],
        partial(_join, threshold),
        "node bigint, root bigint, links bigint",
        block_rows,
        guest=col("guest"),
        settled=col("at_core"),
    )


def _join(threshold: float, tiles: TileBatch) -> Iterator[pa.RecordBatch]:
    for start, split, stop, is_diagonal in zip(*tiles[1:]):
        if split > start:
            yield _join_tile(
                tiles.rows[start:stop], split - start, is_diagonal, threshold
            )


def _join_tile(
    tile: pa.Table, num_left: int, is_diagonal: bool, threshold: float
) -> pa.RecordBatch:
    """Compare the first ``num_left`` rows with the remaining rows, or with each other in a diagonal tile.

    Returns ``(node, root, links)`` for rows with at least one match.
    """
    normalized = _normalize_vectors(tile["vector"])
    nodes, copies, home_cells, cells, in_core = (
        tile[c].to_numpy() for c in ("node", "copies", "home", "cell", "core")
    )
    replicas = []
    for mask, name in ((~in_core, "visits"), (in_core, "core_visits")):
        targets = tile[name][:num_left].combine_chunks()
        replicas.append(
            (
                mask,
                pc.list_parent_indices(targets).to_numpy(),
                targets.flatten().to_numpy(),
            )
        )
    link_counts = np.zeros(len(tile), np.int64)
    uf = UnionFind(len(tile))
    for lo in range(0 if is_diagonal else num_left, len(tile), _STRIP_ROWS):
        is_match = (
            normalized[lo : lo + _STRIP_ROWS]
            @ normalized[: min(num_left, lo + _STRIP_ROWS)].T
            >= threshold
        )
        is_match = np.tril(is_match, lo - 1) if is_diagonal else is_match
        row_idx = lo + np.flatnonzero(is_match.any(axis=1))
        is_match = is_match[row_idx - lo]
        # Vectors replicated to each other's buckets are compared twice, so count them only in the lower-numbered cell.
        # In that cell, core vectors are matched via the other's ``core_visits``, and non-core vectors via ``visits``.
        for home_cell in np.unique(home_cells[row_idx][home_cells[row_idx] < cells[0]]):
            for mask, src, dst in replicas:
                is_match[
                    np.ix_(
                        (home_cells[row_idx] == home_cell) & mask[row_idx],
                        src[dst == home_cell],
                    )
                ] = False
        col_idx = np.flatnonzero(is_match.any(axis=0))
        is_match = is_match[:, col_idx]
        link_counts[row_idx] += is_match @ copies[col_idx]
        link_counts[col_idx] += copies[row_idx] @ is_match
        # Union each row and column with one match per pass, connecting dense clusters without enumerating all pairs.
        while (
            unmerged := is_match & (uf.root[row_idx, None] != uf.root[col_idx])
        ).any():
            row_mask = unmerged.any(axis=1)
            col_mask = unmerged.any(axis=0)
            uf.unite(row_idx[row_mask], col_idx[unmerged.argmax(axis=1)[row_mask]])
            uf.unite(col_idx[col_mask], row_idx[unmerged.argmax(axis=0)[col_mask]])
    return pa.record_batch(
        {"node": nodes, "root": nodes[uf.root], "links": link_counts}
    ).filter(link_counts > 0)
