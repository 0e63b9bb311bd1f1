import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from shelfmill.operators import concatenation
from shelfmill.operators.concatenation import (
    collect_sorted,
    concatenate,
    merge_parts,
    with_text_sample,
)
from shelfmill.operators.ranking import number_rows, top_rows
from shelfmill.operators.skew import SAMPLED, find_hot_keys, skew_join
from shelfmill.settings import HOT_KEY_ROWS, PIECE_BYTES, MAX_VALUE_BYTES
from shelfmill.sources.scratch import materialize
from tests.support import LOW_LIMITS_CONF, collect_multiset, create_df
from tests.workload import recorded


@pytest.fixture(autouse=True)
def tiny_limits(configure):
    configure(
        {
            **LOW_LIMITS_CONF,
            HOT_KEY_ROWS.key: 40,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 10_000,
        }
    )


@pytest.fixture
def rows() -> list[tuple]:
    """Return skewed data: key 1 has most of the rows, and half of those are duplicates of one row."""
    rng = random.Random(0)
    skewed_rows = [
        (
            rng.choice([1] * 10 + [None, *range(10)]),
            rng.choice([None, 1, 2]),
            rng.choice([None, "", *"aB茶𠀀￥"]),
        )
        for _ in range(300)
    ]
    skewed_rows += [(1, 1, "copy")] * 150 + [(20, 1, "")] * 60
    rng.shuffle(skewed_rows)
    return skewed_rows


@pytest.fixture
def table(spark, rows):
    return create_df(spark, rows, "key int, rank int, value string").repartition(8)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_regular_join(spark, table, how):
    lookup = create_df(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (None, "d"), (99, "e")],
        "key bigint, label string",
    )
    assert collect_multiset(skew_join(table, lookup, ["key"], how)) == collect_multiset(
        table.join(lookup, "key", how)
    )


def test_salted_join_distributes_identical_rows_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": 16})
    duplicates_df = spark.range(0, 3200, 1, 32).select(
        (col("id") < 0).cast("bigint").alias("key")
    )
    joined = skew_join(duplicates_df, spark.range(10).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) <= 800


def test_concatenation_respects_sort_order(table, rows):
    expected = Counter()
    for key, row_count in Counter(row[0] for row in rows).items():
        values = [
            value
            for _, value in sorted(
                (rank or 0, value) for k, rank, value in rows if k == key and value
            )
        ]
        expected[key, row_count, len(values), " ".join(values)] += 1
    parts = concatenate(table, "key", "value", ["rank"])
    assert (
        collect_multiset(
            merge_parts(parts, "key", "value", ["row_count", "item_count"])
        )
        == expected
    )


@pytest.mark.parametrize("listable_keys", [1000, 1])
def test_large_value_is_split_into_bounded_numbered_parts(
    table, rows, monkeypatch, listable_keys
):
    monkeypatch.setattr(concatenation, "MAX_HOT_KEYS", listable_keys)
    parts = concatenate(table, "key", "value").collect()
    assert max(len(part.value.encode()) for part in parts) <= 105
    for key, row_count in Counter(row[0] for row in rows).items():
        key_parts = sorted(
            (part for part in parts if part.key == key), key=lambda part: part.part_no
        )
        values = sorted(value for k, _, value in rows if k == key and value)
        assert [(part.part_no, part.parts) for part in key_parts] == [
            (i, len(key_parts)) for i in range(len(key_parts))
        ]
        assert " ".join(part.value for part in key_parts) == " ".join(values)
        assert sum(part.row_count for part in key_parts) == row_count and sum(
            part.item_count for part in key_parts
        ) == len(values)


def test_splits_few_long_values_but_not_many_empty_values(spark, configure):
    configure({HOT_KEY_ROWS.key: 50_000})
    rows = [(1, letter * 150) for letter in "abc"] + [(1, None), (2, "")] * 400
    parts = concatenate(create_df(spark, rows, "key int, value string"), "key", "value")
    assert sorted(
        parts.selectExpr("key", "part_no", "row_count", "length(value)").collect()
    ) == [
        (1, 0, 401, 150),
        (1, 1, 1, 150),
        (1, 2, 1, 150),
        (2, 0, 400, 0),
    ]


def test_oversized_value_error_reports_key(table, configure):
    configure({MAX_VALUE_BYTES.key: 500})
    with pytest.raises(
        ValueError, match="value of key 1 take .* which come from file:"
    ):
        merge_parts(
            concatenate(table, "key", "value"),
            "key",
            "value",
            ["row_count", "item_count"],
        )


@pytest.mark.parametrize("kept", ["true", "key = 99"])
def test_materialized_sample_does_not_change_concatenation(table, kept):
    def collect_concatenated(rows):
        return collect_multiset(
            merge_parts(
                concatenate(rows, "key", "value"),
                "key",
                "value",
                ["row_count", "item_count"],
            )
        )

    filtered_df = table.filter(kept)
    assert collect_concatenated(
        materialize(with_text_sample(filtered_df, "value"), apart=SAMPLED)
    ) == collect_concatenated(filtered_df)


def test_hot_keys_are_detected_and_split_in_two_passes_with_materialized_sample(
    spark, configure, tmp_path_factory
):
    """Key 0 has 10% of the rows, and key -1 has three rows with long values."""
    configure({HOT_KEY_ROWS.key: 2000, PIECE_BYTES.key: 60_000})
    short_values_df = spark.range(50_000).selectExpr(
        "if(id % 10 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )
    df = short_values_df.union(
        spark.range(3).selectExpr("-1", "repeat(string(id), 60000)")
    )
    with recorded(spark, tmp_path_factory.mktemp("storing")) as metrics:
        materialized_df = materialize(with_text_sample(df, "value"), apart=SAMPLED)
    assert metrics.largest_task_memory() == 0
    with recorded(spark, tmp_path_factory.mktemp("reading")) as metrics:
        (hot_row_count,) = find_hot_keys(materialized_df, ["key"]).values()
        parts = (
            concatenate(materialized_df, "key", "value")
            .select("key", "parts", "row_count")
            .collect()
        )
    assert 4000 < hot_row_count < 6000 and {
        part.key for part in parts if part.parts > 1
    } == {-1, 0}
    assert (
        sum(part.row_count for part in parts) == 50_003
        and metrics.read_rows() < 2.5 * 50_000
    )


def test_sorted_lists(table, rows):
    parts = collect_sorted(table, "key", "rank").drop("row_count", "item_count")
    lists = dict(merge_parts(parts, "key", "rank").collect())
    assert lists == {
        key: sorted(rank for k, rank, _ in rows if k == key and rank)
        for key, _, _ in rows
    }


def test_row_numbers_are_contiguous_across_range_partitions(spark):
    numbered = number_rows(
        spark.range(1000).selectExpr("id * 37 % 1000 AS value"), ["value"], "number"
    )
    assert collect_multiset(numbered) == Counter(
        (value, value + 1) for value in range(1000)
    )


def test_smaller_top_n_is_prefix_of_larger_top_n(table):
    counts = table.groupBy("key").count()
    order = [desc("count"), "key"]
    assert (
        top_rows(counts, order, 4).collect()
        == top_rows(counts, order, 100).collect()[:4]
    )
