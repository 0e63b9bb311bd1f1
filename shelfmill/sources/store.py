"""Parquet tables with atomic commits for incremental and streaming jobs.

A transaction writes new data folders, then a small commit file that lists the folders of every table. Readers
use the latest commit, so an interrupted job leaves the tables unchanged. Nothing is overwritten.
A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from shelfmill.sources.filesystem import FileSystem

# Number of same-level folders compacted into one at the next level, so a row is rewritten only log(n) times.
MERGE_FAN_IN = 8


@dataclass(frozen=True)
class Table:
    """A table's name and DDL schema.

    ``fold`` merges rows by key, for example by summing them or keeping the latest. Its result must not depend
    on how the rows are batched, because appended rows are merged with existing ones only on read or during
    compaction. The cost of an update is therefore proportional to its own row count.
    """

    name: str
    schema: str
    fold: Callable[[DataFrame], DataFrame] = lambda df: df

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to SQL type, in schema order."""
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.schema)
        }

    def conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


class Snapshot:
    """A view of the tables as of a single commit."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._files = FileSystem(spark, path)
        self.version = self._newest_version()
        commit = (
            json.loads(self._files.read_small_file(self._commit(self.version)))
            if self.version
            else {}
        )
        self.batch: int = commit.get("batch", -1)
        self._parts: dict[str, list[dict]] = commit.get("tables", {})

    def __contains__(self, table: Table) -> bool:
        return table.name in self._parts

    def read(self, table: Table) -> DataFrame:
        return self._scan(table, self._parts.get(table.name, []))

    def unused_folders(self) -> list[str]:
        """List data folders orphaned by earlier commits or interrupted jobs. Delete them only when no job is running."""
        referenced = {
            part["folder"].split("/")[0]
            for parts in self._parts.values()
            for part in parts
        }
        entries = self._files.entries(f"{self._path}/data")
        return [
            self._data(entry.name) for entry in entries if entry.name not in referenced
        ]

    def _scan(self, table: Table, parts: list[dict]) -> DataFrame:
        folders = [self._data(part["folder"]) for part in parts]
        df = self._spark.read.schema(table.schema).parquet(*folders)
        return table.conform(table.fold(df)) if len(parts) > 1 else df

    def _newest_version(self) -> int:
        # Commit versions are contiguous, so exponential search finds the latest without listing them all.
        version, step = 0, 1
        while step:
            if self._files.exists(self._commit(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _commit(self, version: int) -> str:
        return f"{self._path}/commits/{version:010d}.json"

    def _data(self, folder: str) -> str:
        return f"{self._path}/data/{folder}"


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other readers until committed."""

    def append(self, table: Table, df: DataFrame, folded: bool = False) -> DataFrame:
        """Append rows to a table and return them as written. Set ``folded`` if their keys are already unique."""
        df = table.conform(df)
        part = self._write(df if folded else table.conform(table.fold(df)), level=0)
        self._attach(table, part)
        return self._scan(table, [part])

    def append_either(
        self, df: DataFrame, condition: Column, if_true: Table, if_false: Table
    ) -> None:
        """Route each row to one of two tables in a single pass, without applying ``fold``."""
        target_table = when(condition, if_true.name).otherwise(if_false.name)
        tables = (if_true, if_false)
        columns = [
            when(
                target_table.isin([t.name for t in tables if name in t.columns]),
                col(name).cast(dtype),
            ).alias(name)
            for name, dtype in (if_true.columns | if_false.columns).items()
        ]
        folder = uuid.uuid4().hex
        df.select(target_table.alias("table"), *columns).write.partitionBy(
            "table"
        ).parquet(self._data(folder))
        for table in tables:
            if self._files.exists(self._data(f"{folder}/table={table.name}")):
                self._attach(
                    table, {"folder": f"{folder}/table={table.name}", "level": 0}
                )

    def commit(self) -> None:
        """Commit the changes. Fail if another writer has committed since this transaction began."""
        with self._files.publish(self._commit(self.version + 1)) as staging_path:
            self._files.write_small_file(
                staging_path, json.dumps({"batch": self.batch, "tables": self._parts})
            )

    def _write(self, df: DataFrame, level: int) -> dict:
        folder = uuid.uuid4().hex
        df.write.parquet(self._data(folder))
        return {"folder": folder, "level": level}

    def _attach(self, table: Table, part: dict) -> None:
        parts = self._parts.setdefault(table.name, [])
        parts.append(part)
        while (
            len(parts) >= MERGE_FAN_IN
            and parts[-MERGE_FAN_IN]["level"] == parts[-1]["level"]
        ):
            compacted_df = self._scan(table, parts[-MERGE_FAN_IN:])
            parts[-MERGE_FAN_IN:] = [self._write(compacted_df, parts[-1]["level"] + 1)]


@dataclass(frozen=True)
class Store:
    """A folder of tables that belong to one job."""

    spark: SparkSession
    path: str

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.path)

    def read(self, table: Table) -> DataFrame:
        """Return the table's committed rows, or an empty DataFrame if it was never written."""
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        return Transaction(self.spark, self.path)
