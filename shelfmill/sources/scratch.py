"""Intermediate results, stored in the cluster's shared checkpoint folder so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfmill.sources.filesystem import FileSystem

# This process's scratch folders, keyed by Spark application ID and scratch root.
_app_scratch_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is cleaned up when the scope or application ends."""
    return f"{_scope_folder.get() or _get_app_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit so they do not accumulate in long-running applications."""
    scope_path = scratch_path(spark, "scope")
    with FileSystem(spark, scope_path).work_folder(beside=scope_path) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def write_table(df: DataFrame, path: str, apart: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads it back. ``path`` must not already exist.

    ``apart`` names a boolean column to partition by, so filters on it benefit from partition pruning.
    """
    spark = df.sparkSession
    with _enable_shuffle_cleanup(spark):
        if apart is None:
            df.write.parquet(path)
        else:
            # Allowing more concurrent writers than the two a task needs avoids a sort before the write.
            with _override_conf(spark, _MAX_CONCURRENT_WRITERS_KEY, "3"):
                df.write.partitionBy(apart).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, apart: str | None = None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. For ``apart``, see :func:`write_table`.

    Uses Parquet instead of a row-based checkpoint so downstream steps can prune columns
    and Spark can plan joins with accurate size statistics.
    """
    return write_table(df, scratch_path(df.sparkSession, "rows"), apart)


def materialize_with_metrics(
    df: DataFrame, apart: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(m.alias(name) for name, m in metrics.items())), apart
    )
    return materialized_df, observation.get


def _enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete shuffle files as soon as a write finishes instead of waiting for garbage collection."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true")


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def _get_app_scratch_folder(spark: SparkSession) -> str:
    app_id, root = key = spark.sparkContext.applicationId, _get_scratch_root(spark)
    if key not in _app_scratch_folders:
        _app_scratch_folders[key] = FileSystem(spark, root).temporary_folder(
            root, f"shelfmill-{app_id}"
        )
    return _app_scratch_folders[key]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"
