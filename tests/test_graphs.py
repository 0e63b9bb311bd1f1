import random
from collections import Counter

import pytest

from shelfmill.operators.components import connected_components
from shelfmill.operators.trees import measure_subtrees, trace_paths
from shelfmill.settings import HOT_KEY_ROWS
from tests import brute_force
from tests.support import collect_multiset, create_df


@pytest.fixture(scope="module")
def forests() -> list[dict[int, int | None]]:
    """Return random parent maps, plus a deep chain and a long cycle with branches, both with shuffled node IDs."""
    rng = random.Random(0)
    parent_maps = [
        {
            node: rng.choice([None, 0, 999, *range(1, size + 1)])
            for node in range(1, size + 1)
        }
        for size in rng.choices(range(1, 40), k=120)
    ]
    ids = rng.sample(range(1, 900), 70)
    parent_maps.append(dict(zip(ids, [*ids[1:], 0])))
    cyclic_parents = dict(zip(ids, [*ids[1:], ids[20]]))
    for node in range(1000, 1150):
        cyclic_parents[node] = rng.choice(list(cyclic_parents))
    return [*parent_maps, cyclic_parents]


@pytest.fixture
def nodes(spark, forests):
    rows = [
        (tree, node, parents[node], f"n{node}")
        for tree, parents in enumerate(forests)
        for node in parents
    ]
    return create_df(spark, rows, "tree int, node bigint, parent bigint, label string")


def test_paths_match_brute_force_traversal(nodes, forests):
    expected = {}
    for tree, parents in enumerate(forests):
        for node in parents:
            path = brute_force.walk(parents, node)
            path_fields = (
                path[-1],
                parents[path[-1]] == 0,
                [f"n{path_node}" for path_node in reversed(path)],
            )
            expected[tree, node] = (
                (None, None, None) if parents[path[-1]] in parents else path_fields
            )
    actual = trace_paths(nodes).collect()
    assert len(actual) == len(expected)
    assert {row[:2]: row[2:] for row in actual} == expected


def test_detects_long_cycle_among_shallow_trees_without_full_traversal(spark):
    cycle_df = spark.range(1, 100_001).selectExpr(
        "1 AS tree", "id AS node", "id % 100000 + 1 AS parent", "'x' AS label"
    )
    nodes_df = cycle_df.union(
        create_df(
            spark,
            [(2, 1, 0, "root")],
            "tree int, node bigint, parent bigint, label string",
        )
    )
    assert collect_multiset(
        trace_paths(nodes_df).groupBy("rooted", "top").count()
    ) == Counter([(None, None, 100_000), (True, 1, 1)])


def test_subtree_sizes_match_brute_force_traversal(nodes, forests, configure):
    configure({HOT_KEY_ROWS.key: 4})
    expected = Counter()
    for tree, parents in enumerate(forests):
        paths = [brute_force.walk(parents, node) for node in parents]
        for node in parents:
            distances = [path.index(node) for path in paths if node in path]
            expected[
                tree, node, distances.count(1), len(distances) - 1, max(distances)
            ] += 1
    assert collect_multiset(measure_subtrees(nodes)) == expected


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(1000, 2000), 40)
    edges = [
        *zip(path, path[1:]),
        *((3000, leaf) for leaf in range(2900, 2950)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(-100, 100), rng.randrange(-100, 100)) for _ in range(90)
    ] * 2
    components_df = connected_components(create_df(spark, edges, "a bigint, b bigint"))
    assert collect_multiset(components_df) == Counter(
        brute_force.components(edges).items()
    )
