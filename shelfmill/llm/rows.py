"""Helpers for joining operator results back to the input rows while preserving arbitrary input columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from shelfmill.operators.skew import skew_join


def document_key() -> Column:
    """Return a join key that distinguishes documents with a null or duplicate ``doc_id``. The struct is null-safe."""
    return struct(col("doc_id"), xxhash64("text").alias("text_hash"))


def pack_and_join(
    df: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` on its ``key`` column, packing the input columns into ``row`` to avoid name collisions."""
    join_key = key.cast(results.schema["key"].dataType.simpleString())
    return skew_join(
        df.select(join_key.alias("key"), struct("*").alias("row")),
        results,
        ["key"],
        how,
    )


def unpack_rows(packed_df: DataFrame, **columns: Column) -> DataFrame:
    """Restore the input columns from ``row`` and add ``columns``, replacing any with the same name."""
    originals = {
        name.lower(): col("row")[name].alias(name)
        for name in packed_df.schema["row"].dataType.names
    }
    return packed_df.select(
        *(
            originals | {name: column.alias(name) for name, column in columns.items()}
        ).values()
    )
