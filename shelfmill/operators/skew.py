"""Hot key detection and salted joins for skewed data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    rand,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from shelfmill.settings import HOT_KEY_ROWS

# Only the largest keys are treated as hot. Any key beyond this cap accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1024

# Name of the flag column added by :func:`with_sample_flag`.
SAMPLED = "_sampled"

_MAX_SALTS = 2048
_SAMPLED_ROWS_PER_HOT_KEY = 100
_MIN_TASK_BYTES = 128 << 10
_MIN_SPLIT_BYTES = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for materialized data."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give every core a file split. Use before expensive per-row work."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and size_bytes < cores * _MIN_SPLIT_BYTES // 2
        else df
    )


def find_hot_keys(df: DataFrame, keys: Sequence[Column | str]) -> dict[int, int]:
    """Return estimated row counts by key hash for keys with too many rows for a single task."""
    max_rows = HOT_KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / max_rows)
    sample = (
        df.filter(SAMPLED) if SAMPLED in df.columns else df.sample(fraction, seed=0)
    )
    counts = sample.groupBy(xxhash64(*keys)).count()
    hot_keys = (
        counts.filter(col("count") > max_rows * fraction)
        .orderBy(desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return {key_hash: int(count / fraction) for key_hash, count in hot_keys}


def find_heavy_keys(
    df: DataFrame, keys: Sequence[Column | str], size: Column, max_size: int
) -> dict[int, int]:
    """Like :func:`find_hot_keys`, but for keys whose total ``size`` exceeds ``max_size``. Sampling is size-weighted."""
    if SAMPLED in df.columns:
        sample = df.filter(SAMPLED)
        scaled_size = floor(
            size / _sampling_probability(df.sparkSession, size, max_size)
        )
    else:
        interval = max(1, max_size // _SAMPLED_ROWS_PER_HOT_KEY)
        sample = df.filter(rand(0) * interval < size)
        scaled_size = greatest(size, lit(interval))
    key_sizes = sample.groupBy(xxhash64(*keys)).agg(F.sum(scaled_size).alias("size"))
    return dict(
        key_sizes.filter(col("size") > max_size)
        .orderBy(desc("size"))
        .take(MAX_HOT_KEYS)
    )


def with_sample_flag(df: DataFrame, size: Column, max_size: int) -> DataFrame:
    """Flag a small, key-independent sample as ``SAMPLED`` for :func:`find_hot_keys` and :func:`find_heavy_keys`.

    If the sampled rows are stored separately, neither function scans the rest. ``size`` and ``max_size`` must match
    the arguments passed to :func:`find_heavy_keys`. Large rows are oversampled, so :func:`find_hot_keys` overcounts
    them.
    """
    return df.withColumn(
        SAMPLED, rand(0) < _sampling_probability(df.sparkSession, size, max_size)
    )


def is_hot_key(keys: Sequence[Column | str], hashes: Iterable[int]) -> Column:
    """Return a predicate matching rows whose key hash is in ``hashes``, as returned by :func:`find_hot_keys`."""
    return xxhash64(*keys).isin(list(hashes))


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join that handles skewed join keys in ``df``.

    If ``lookup`` is within the session's broadcast threshold, it is broadcast to avoid a shuffle. Otherwise, hot keys
    are salted across many tasks and only their lookup rows are replicated. Detecting hot keys requires a scan of the
    key columns or of a stored sample. If ``df`` is expensive to compute, pass its materialized source table as
    ``keys_from``; this only affects which keys are salted, never the result.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"cannot salt a join of type {how!r}")
    broadcast_threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimated_bytes(lookup) <= broadcast_threshold:
        return df.join(broadcast(lookup), list(keys), how)
    # Cast the join keys to a common type so that equal keys have the same hash on both sides.
    typed_keys = [
        col(f.name).cast(f.dataType)
        for f in df.select(*keys).union(lookup.select(*keys)).schema
    ]
    if not (
        hot_keys := find_hot_keys(df if keys_from is None else keys_from, typed_keys)
    ):
        return df.join(lookup, list(keys), how)

    num_salts = min(
        _MAX_SALTS, 4 * max(hot_keys.values()) // HOT_KEY_ROWS.of(df.sparkSession)
    )
    is_hot = is_hot_key(typed_keys, hot_keys)
    # The salt must be deterministic across task retries, which rules out random numbers and floating-point columns.
    # Including the partition ID spreads duplicate rows across salts.
    hash_cols = [
        name for name, dtype in df.dtypes if dtype in ("int", "bigint", "string")
    ]
    salt = pmod(F.hash(spark_partition_id(), *hash_cols), lit(num_salts))
    exploded_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    salted = df.withColumn("_salt", when(is_hot, salt).otherwise(0))
    return salted.join(
        lookup.withColumn("_salt", exploded_salts), [*keys, "_salt"], how
    ).drop("_salt")


def _sampling_probability(spark: SparkSession, size: Column, max_size: int) -> Column:
    """Return a per-row probability that yields enough samples for a key at either the row limit or the size limit."""
    fraction_of_limit = greatest(lit(1 / HOT_KEY_ROWS.of(spark)), size / max_size)
    return least(lit(1.0), _SAMPLED_ROWS_PER_HOT_KEY * fraction_of_limit)
