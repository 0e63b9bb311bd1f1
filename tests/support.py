"""Helpers for building inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfmill.settings import (
    BROADCAST_DICTIONARY_BYTES,
    HOT_KEY_ROWS,
    PIECE_BYTES,
    TILE_ROWS,
    VECTOR_FEATURES,
)
from shelfmill.sources.store import Store
from shelfmill.sources.tables import SCHEMAS

# Lower the thresholds so that a few hundred rows exercise every code path meant for very large datasets.
LOW_LIMITS_CONF = {
    HOT_KEY_ROWS.key: 8,
    PIECE_BYTES.key: 100,
    BROADCAST_DICTIONARY_BYTES.key: 1,
    TILE_ROWS.key: 3,
    VECTOR_FEATURES.key: 9,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.shuffle.partitions": 3,
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_arrow_table(rows: Iterable[tuple], ddl: str) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type])
        for column, data_type in map(str.split, ddl.split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, ddl))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_output_lines(output_dir: Path) -> list[list[str]]:
    """Return the lines of each part file, with the files sorted by name."""
    return [
        path.read_bytes().decode().split("\n")[:-1]
        for path in sorted(output_dir.glob("part-*"))
    ]


def count_written_rows(store: Store) -> int:
    """Count the rows across all data files ever written to the store."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(store.path, "data").rglob("*.parquet")
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return conn.sql(query).to_arrow_table()


def arrow_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the schema and rows match the DuckDB query result, ignoring row order and float rounding error."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        sorted(map(_normalize_row, arrow_to_tuples(table)), key=_non_float_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row!r:.300}, wanted {expected_row!r:.300}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _normalize_row(row: tuple) -> tuple:
    return tuple(
        (
            value.astimezone(timezone.utc).isoformat()
            if isinstance(value, datetime)
            else value
        )
        for value in row
    )


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
