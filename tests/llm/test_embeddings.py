import math
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmill.llm import embeddings, queries
from shelfmill.llm.embeddings import find_near_duplicate_vectors
from tests import brute_force
from tests.llm.corpus import SKEW_CONF, keeps_clashes, add_conflicting_columns
from tests.support import collect_multiset

INVALID_VECTORS = [
    None,
    None,
    [],
    [0.0] * 4,
    [0.0] * 4,
    [1.0, None, 1.0, 1.0],
    [math.nan] * 4,
    [1.0, -math.inf, 1.0, 1.0],
]


def table(rows: list[tuple], element_type: pa.DataType) -> pa.Table:
    ids, vectors = zip(*rows)
    return pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(element_type)),
        }
    )


def brute_force_deduplicate(rows: list[tuple], threshold: float) -> Counter:
    vectors = {
        i: np.array(vector)
        for i, (_, vector) in enumerate(rows)
        if vector and None not in vector
    }
    normalized = {
        i: vector / math.hypot(*vector)
        for i, vector in vectors.items()
        if 0 < math.hypot(*vector) < math.inf
    }
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(normalized.items(), 2)
        if len(x) == len(y) and x @ y >= threshold
    ]
    degree = Counter(i for edge in edges for i in edge)
    components = brute_force.components(edges)
    min_ids = {}
    for i, (vec_id, _) in enumerate(rows):
        if vec_id is not None:
            min_ids[components.get(i, i)] = min(
                vec_id, min_ids.get(components.get(i, i), vec_id)
            )
    labelled_rows = (
        (vec_id, degree[i], min_ids.get(components.get(i, i)))
        for i, (vec_id, _) in enumerate(rows)
    )
    return Counter((*row, row[0] == row[2]) for row in labelled_rows)


@pytest.mark.parametrize(
    ("threshold", "pivots", "block_rows"), [(0.95, 40, 7), (0.99, 3, 300)]
)
def test_finds_and_counts_each_similar_pair_once(
    spark, configure, threshold, pivots, block_rows
):
    configure(SKEW_CONF if block_rows < 10 else {})
    rng = np.random.default_rng(0)
    cluster = np.ones(4) + rng.normal(scale=0.05, size=(300, 4))
    vectors = [
        *rng.normal(size=(400, 4)).tolist(),
        *cluster.tolist(),
        *rng.normal(size=(40, 2)).tolist(),
        *INVALID_VECTORS,
    ]
    vectors += [vectors[0]] * 60 + [[1e200] * 4, [1e-200] * 4, [2.0] * 7, [3.0] * 7]
    rows = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors),
        (None, vectors[1]),
        (None, [1.0]),
        (None, None),
    ]
    rows += [rows[2], (rows[3][0], [1.0] * 9)]
    input_df = add_conflicting_columns(
        spark.createDataFrame(table(rows, pa.float64())).repartition(2)
    )
    actual = find_near_duplicate_vectors(
        input_df, threshold, pivots=pivots, block_rows=block_rows
    ).collect()
    assert Counter(
        (row.vec_id, *row[-3:]) for row in actual
    ) == brute_force_deduplicate(rows, threshold)
    assert all(map(keeps_clashes, actual))


@pytest.mark.parametrize(("pivots", "block_rows"), [(3, 8192), (12, 40)])
def test_counts_pairs_between_core_and_other_cell_once(spark, pivots, block_rows):
    angles = np.random.default_rng(0).uniform(0, math.pi / 2, 400)
    rows = [
        (vec_id, [math.cos(angle), math.sin(angle)])
        for vec_id, angle in enumerate(angles)
    ]
    arc_df = spark.createDataFrame(table(rows, pa.float64()))
    result_df = find_near_duplicate_vectors(
        arc_df, 0.95, pivots=pivots, block_rows=block_rows
    )
    assert collect_multiset(result_df.drop("embedding")) == brute_force_deduplicate(
        rows, 0.95
    )


def test_counts_dense_cluster_without_pairwise_comparison(spark, monkeypatch):
    cluster = np.ones(16) + np.random.default_rng(0).normal(scale=0.03, size=(5000, 16))
    monkeypatch.setattr(embeddings, "_join", lambda threshold, tiles: [])
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(table(list(enumerate(cluster.tolist())), pa.float32()))
    )
    assert collect_multiset(result_df.select("n_links", "component_id")) == {
        (4999, 0): 5000
    }


def test_query_matches_reference_sql_in_high_dimensions(spark, tmp_path):
    rng = np.random.default_rng(0)
    near_threshold = np.repeat(rng.normal(size=(150, 64)), 5, axis=0) + rng.normal(
        scale=0.23, size=(750, 64)
    )
    vectors = table(
        list(enumerate([*near_threshold.tolist(), *INVALID_VECTORS])), pa.float32()
    )
    pq.write_table(vectors, tmp_path / "embeddings.parquet")
    with duckdb.connect() as conn:
        expected = (
            conn.register("embeddings", vectors)
            .sql(queries.EMBEDDING_DUPLICATES_SQL)
            .fetchall()
        )
    assert {n_links for _, n_links, *_ in expected} == set(range(5))
    assert collect_multiset(
        queries.embedding_duplicates(spark, str(tmp_path))
    ) == Counter(expected)
