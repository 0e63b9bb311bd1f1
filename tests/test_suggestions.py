"""Typo detection matches a brute-force pairwise comparison without materializing every name's stems."""

import random
from collections import Counter
from itertools import product
from os.path import commonprefix

import pytest

from shelfmill.plans.suggestions import find_typo_candidates
from tests.support import LOW_LIMITS_CONF, collect_multiset, create_df
from tests.workload import recorded

NAMES_SCHEMA = "shop_id bigint, clean_name string"


def is_one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left != right and (
        left[1:] == right[1:] or left[1:] == right or left == right[1:]
    )


def brute_force_typo_candidates(rows: list[tuple], min_length: int) -> Counter:
    shop_counts = Counter(
        name
        for shop, name in set(rows)
        if None not in (shop, name) and len(name) >= min_length
    )
    candidates = Counter()
    for name in shop_counts:
        if corrections := [
            other
            for other in shop_counts
            if shop_counts[other] > shop_counts[name] and is_one_edit_apart(name, other)
        ]:
            best = min(corrections, key=lambda other: (-shop_counts[other], other))
            candidates[name, shop_counts[name], best, shop_counts[best]] += 1
    return candidates


@pytest.mark.parametrize(("limits", "min_length"), [({}, 4), (LOW_LIMITS_CONF, 0)])
def test_typo_candidates_match_brute_force_with_nulls_duplicates_and_edge_cases(
    spark, configure, limits, min_length
):
    """Synthetic names use a three-character alphabet, so most have neighbours of every edit type and near misses."""
    configure(limits)
    rng = random.Random(0)
    names = rng.sample(
        [
            "".join(letters)
            for size in range(2, 7)
            for letters in product("a茶𠀀", repeat=size)
        ],
        250,
    )
    rows = [(shop, name) for name in names for shop in range(rng.randint(1, 4))]
    edge_cases = {
        "": 2,
        "x": 1,
        "y": 3,
        "wxyz": 1,
        "xwyz": 5,
        "xyzw": 5,
        "=" * 300: 2,
        "=" * 301: 1,
        "=" * 299 + "-": 3,
    }
    rows += [
        (shop, name)
        for name, shop_count in edge_cases.items()
        for shop in range(shop_count)
    ]
    rows += (
        rows[::3] + [(None, name) for name in names[::2]] + [(1, None), (None, None)]
    )
    assert collect_multiset(
        find_typo_candidates(create_df(spark, rows, NAMES_SCHEMA), min_length)
    ) == brute_force_typo_candidates(rows, min_length)


def test_stems_of_single_shop_names_are_not_materialized(spark, tmp_path):
    names = spark.range(1000).selectExpr(
        "id AS shop_id", "md5(string(id)) AS clean_name"
    )
    typo_df = create_df(
        spark, [(1, "teapot"), (2, "teapot"), (3, "tepot")], NAMES_SCHEMA
    )
    with recorded(spark, tmp_path) as metrics:
        assert find_typo_candidates(names.union(typo_df), 4).collect() == [
            ("tepot", 1, "teapot", 2)
        ]
    assert metrics.written_rows() < 2 * 1000 and metrics.read_rows() < 8 * 1000


def test_stems_are_not_broadcast_even_when_names_fit_threshold(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "300k"})
    names = spark.range(4000).selectExpr(
        "id AS shop_id", "md5(string(id DIV 2)) AS clean_name"
    )
    with recorded(spark, tmp_path) as metrics:
        assert find_typo_candidates(names, 4).collect() == []
    assert metrics.largest_broadcast() <= 2000
