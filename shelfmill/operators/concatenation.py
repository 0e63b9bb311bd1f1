"""Ordered concatenation of values per key, split into parts of bounded size.

*Parts* are rows of ``(key, part_no, parts, ...)``. A normal key is aggregated once into a single part. A key larger
than ``spark.shelfmill.pieceBytes`` is range-partitioned, so that many tasks each sort and combine a few consecutive
parts. Files and tables are written from the parts, so no task has to hold the full value of such a key.
The exception is :func:`merge_parts`, for callers that need the value in a single row.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    floor,
    greatest,
    lit,
    max_by,
    nullif,
    octet_length,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StringType

from shelfmill.functions.text import join_words
from shelfmill.operators.skew import (
    MAX_HOT_KEYS,
    estimated_bytes,
    find_heavy_keys,
    is_hot_key,
    with_sample_flag,
)
from shelfmill.settings import PIECE_BYTES, SHUFFLE_PARTITIONS, MAX_VALUE_BYTES
from shelfmill.sources.scratch import materialize

# Target number of parts per range partition, unless that would leave shuffle partitions unused.
_PIECES_PER_RANGE = 16


class _PackingStrategy(NamedTuple):
    pack: Callable[[Column], Column]  # combines an array of items into one value
    splice: Callable[
        [Column], Column
    ]  # merges an array of packed values into one value
    item_bytes: Callable[[str], Column]
    value_bytes: Callable[[str], Column]


def _text_bytes(text: str) -> Column:
    return coalesce(octet_length(text), lit(0)) + 1


_TEXT = _PackingStrategy(join_words, join_words, _text_bytes, _text_bytes)
_NUMBERS = _PackingStrategy(
    lambda items: items, flatten, lambda item: lit(8), lambda value: 8 * size(value)
)


def concatenate(
    df: DataFrame, key: str, value: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Concatenate each key's non-empty strings with single spaces, sorted by ``order_by`` and then by value.

    Returns parts ``(key, part_no, parts, row_count, item_count, value)``. Only ``row_count`` includes null and
    empty strings. Join a key's parts with spaces to get its full value; a part can be empty only if it is the key's
    only part. ``df`` is scanned several times, so it should be materialized or cheap to compute.
    """
    return _collect_in_parts(
        df.withColumn(value, nullif(F.col(value), lit(""))), key, value, order_by, _TEXT
    )


def with_text_sample(df: DataFrame, value: str) -> DataFrame:
    """Flag the sample that :func:`concatenate` uses to detect large keys.

    Storing the ``SAMPLED`` rows separately saves a full scan.
    """
    return with_sample_flag(df, _text_bytes(value), PIECE_BYTES.of(df.sparkSession))


def collect_sorted(df: DataFrame, key: str, value: str) -> DataFrame:
    """Like :func:`concatenate`, but collect each key's non-null numbers into an ascending array."""
    return _collect_in_parts(df, key, value, (), _NUMBERS)


def merge_parts(
    parts: DataFrame, key: str, value: str, count_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge parts into one row per key, concatenating ``value`` and summing ``count_cols``.

    All other columns must be equal across a key's parts. A value larger than ``spark.shelfmill.maxValueBytes`` is
    never truncated or split; it raises a ``ValueError`` that names the key.
    """
    strategy = (
        _TEXT if isinstance(parts.schema[value].dataType, StringType) else _NUMBERS
    )
    single = parts.filter("parts = 1").drop("part_no", "parts")
    split = parts.filter("parts > 1")
    largest = (
        split.groupBy(key)
        .agg(F.sum(strategy.value_bytes(value)).alias("size"))
        .orderBy(desc("size"))
        .first()
    )
    if largest is None:
        return single
    if largest["size"] > MAX_VALUE_BYTES.of(parts.sparkSession):
        source_dirs = sorted({path.rpartition("/")[0] for path in split.inputFiles()})
        raise ValueError(
            f"the {value} of {key} {largest[key]!r} take {largest['size']} bytes, more than {MAX_VALUE_BYTES.key} allows"
            f" in one row; use its pieces in the order of part_no instead, which come from {', '.join(source_dirs)}"
        )
    merged = split.groupBy(*single.drop(value, *count_cols).columns).agg(
        strategy.splice(_sorted_values(value, ["part_no"])).alias(value),
        *(F.sum(col).alias(col) for col in count_cols),
    )
    return single.unionByName(merged)


def _collect_in_parts(
    df: DataFrame,
    key: str,
    value: str,
    order_by: Sequence[str],
    strategy: _PackingStrategy,
) -> DataFrame:
    agg_exprs = [
        count("*").alias("row_count"),
        count(value).alias("item_count"),
        strategy.pack(_sorted_values(value, order_by)).alias(value),
    ]

    def aggregate_single_part(input_df: DataFrame) -> DataFrame:
        aggregated = input_df.groupBy(key).agg(*agg_exprs)
        return aggregated.selectExpr(
            key, "0 AS part_no", "1 AS parts", "row_count", "item_count", value
        )

    row_bytes = strategy.item_bytes(value)
    max_bytes = PIECE_BYTES.of(df.sparkSession)
    hot_keys = find_heavy_keys(df, [key], row_bytes, max_bytes)
    df = df.select(key, *order_by, value)
    if not hot_keys:
        return aggregate_single_part(df)

    if len(hot_keys) >= MAX_HOT_KEYS:
        # The list is capped, so unlisted keys may also be too large for one part. Treat every key as hot.
        is_hot = lit(True)
        hot_bytes = df.agg(F.sum(row_bytes)).first()[0]
    else:
        is_hot = is_hot_key([key], hot_keys)
        hot_bytes = sum(hot_keys.values())
    num_parts = hot_bytes // max_bytes + 1
    num_ranges = min(
        num_parts,
        max(SHUFFLE_PARTITIONS.of(df.sparkSession), num_parts // _PIECES_PER_RANGE),
    )
    # Break ties by input partition ID so that duplicate values are also spread across ranges.
    hot_df = df.filter(is_hot).withColumn("_origin", spark_partition_id())
    if 3 * hot_bytes < estimated_bytes(df):
        # Sampling range bounds takes an extra scan. Materializing this subset is cheaper than rescanning the input.
        hot_df = materialize(hot_df)
    partitioned = hot_df.repartitionByRange(
        num_ranges, key, *order_by, value, "_origin"
    )
    partitioned = partitioned.withColumn("_range", spark_partition_id())
    window = (
        Window.partitionBy(key, "_range")
        .orderBy(*order_by, value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    chunked = partitioned.withColumn(
        "_chunk", floor((F.sum(row_bytes).over(window) - row_bytes) / max_bytes)
    )
    hot_parts = _number_chunks(
        materialize(chunked.groupBy(key, "_range", "_chunk").agg(*agg_exprs)),
        key,
        value,
    )
    return aggregate_single_part(df.filter(~is_hot)).union(materialize(hot_parts))


def _number_chunks(chunks: DataFrame, key: str, value: str) -> DataFrame:
    """Assign part numbers per key using only chunk counts. An empty chunk adds its row count to an adjacent part."""
    chunks = chunks.withColumn("_place", struct(key, "_range", "_chunk"))
    key_window = Window.partitionBy(key)
    non_empty_count = count_if(F.col("item_count") > 0)
    part_cols = {
        "part_no": greatest(
            non_empty_count.over(key_window.orderBy("_range", "_chunk")) - 1, lit(0)
        ).cast("int"),
        "parts": greatest(non_empty_count.over(key_window), lit(1)).cast("int"),
    }
    part_metadata = (
        chunks.withColumns(part_cols)
        .groupBy(key, *part_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("item_count").alias("item_count"),
            max_by("_place", "item_count").alias("_place"),
        )
    )
    return part_metadata.join(chunks.select("_place", value), "_place").drop("_place")


def _sorted_values(value: str, order_by: Sequence[str]) -> Column:
    if not order_by:
        return sort_array(collect_list(value))
    return sort_array(
        collect_list(when(F.col(value).isNotNull(), struct(*order_by, value)))
    )[value]
