"""Counting, top-k and row numbering operators that avoid sorting a whole group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from shelfmill.operators.skew import find_hot_keys, is_hot_key
from shelfmill.settings import SHUFFLE_PARTITIONS, TASK_ROWS
from shelfmill.sources.scratch import materialize

# ``monotonically_increasing_id`` stores the row's position within its partition in the low bits.
_POSITION_BITS = 33


def count_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows per key as ``cnt``."""
    return df.groupBy(*keys).agg(count("*").alias("cnt"))


def sum_by(counts: DataFrame, *keys: str) -> DataFrame:
    """Merge partial counts by summing ``cnt`` per key."""
    return counts.groupBy(*keys).agg(F.sum("cnt").alias("cnt"))


def last_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order_by``. Unlike a window, this aggregates hot keys before the shuffle."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by, *other_cols)).alias("last"))
        .select(*keys, "last.*")
    )


def get_latest_version(df: DataFrame, key: str) -> DataFrame:
    """Return all rows with the highest ``version`` for each key."""
    return df.join(
        df.groupBy(key).agg(F.max("version").alias("version")), [key, "version"], "semi"
    )


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null value with the highest count. Ties go to the smallest value."""
    sort_key = struct((-col(count_col)).alias("rarity"), value_col)
    return F.min(when(col(value_col).isNotNull(), sort_key))[value_col]


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their rank in ``place``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their rank in ``place``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit before the
    shuffle, so each task shuffles at most ``n`` rows of a hot group.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def top_per_group_in_parts(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    *,
    split_by: str,
    keys_from: DataFrame,
) -> DataFrame:
    """Like :func:`top_per_group`, but bound the rows per sort regardless of how well the input files compress.

    The partition count is derived from the row count of ``keys_from``, the materialized source table of ``df``.
    Hot groups are salted by the ``split_by`` column, and only the top rows of each salt reach the final ranking.
    """
    spark = df.sparkSession
    num_partitions = max(
        SHUFFLE_PARTITIONS.of(spark), keys_from.count() // TASK_ROWS.of(spark) + 1
    )
    if hot_keys := find_hot_keys(keys_from, keys):
        salt = when(
            is_hot_key(keys, hot_keys), pmod(xxhash64(split_by), lit(num_partitions))
        )
        salted = df.withColumn("_part", salt).repartition(
            num_partitions, *keys, "_part"
        )
        df = top_per_group(salted, [*keys, "_part"], order_by, n).drop("_part", "place")
    return top_per_group(df.repartition(num_partitions, *keys), keys, order_by, n)


def number_rows(df: DataFrame, order_by: Sequence[str], id_col: str) -> DataFrame:
    """Assign global row numbers from 1. Range partitions are sorted in parallel and only their sizes are collected."""
    return number_ranges(df, order_by, id_col).drop("range_no", "range_part")


def number_ranges(df: DataFrame, order_by: Sequence[str], id_col: str) -> DataFrame:
    """Like :func:`number_rows`, but also add ``range_no`` and ``range_part``.

    The pair ascends with the row number, and each part is read by a single task.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(sorted_df.withColumn(id_col, monotonically_increasing_id()))
    range_no = shiftright(id_col, _POSITION_BITS).cast("int")
    range_sizes = dict(indexed.groupBy(range_no).count().collect())
    offsets = accumulate(
        (range_sizes.get(i, 0) for i in range(max(range_sizes, default=0))), initial=1
    )
    range_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        range_no
    ]
    row_no = range_offset + col(id_col).bitwiseAND(2**_POSITION_BITS - 1)
    return indexed.withColumns(
        {
            id_col: row_no,
            "range_no": range_no,
            "range_part": col("_metadata.file_block_start"),
        }
    )
