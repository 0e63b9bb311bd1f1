from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from shelfmill.operators.ranking import sum_by
from shelfmill.sources import store as store_module
from shelfmill.sources.store import Table
from tests.support import collect_multiset, create_df

COUNTS = Table("counts", "key string, cnt bigint", lambda df: sum_by(df, "key"))
EVEN = Table("even", "id bigint, half bigint")
ODD = Table("odd", "id bigint, note string")


def add(store, *rows):
    txn = store.begin()
    txn.append(COUNTS, create_df(store.spark, rows, COUNTS.schema))
    return txn


def test_writes_are_invisible_until_committed(store):
    add(store, ("a", 1)).commit()
    before = store.read(COUNTS)
    txn = add(store, ("a", 2), ("b", 1))
    assert collect_multiset(txn.read(COUNTS)) == Counter([("a", 3), ("b", 1)])
    assert collect_multiset(store.read(COUNTS)) == Counter([("a", 1)])
    assert len(store.snapshot().unused_folders()) == 1
    txn.commit()
    assert collect_multiset(store.read(COUNTS)) == Counter([("a", 3), ("b", 1)])
    assert collect_multiset(before) == Counter([("a", 1)])
    assert store.snapshot().unused_folders() == []


def test_second_concurrent_commit_fails(store):
    first_txn = add(store, ("a", 1))
    second_txn = add(store, ("b", 1))
    first_txn.commit()
    with pytest.raises(FileExistsError):
        second_txn.commit()
    assert collect_multiset(store.read(COUNTS)) == Counter([("a", 1)])


def test_repeated_appends_trigger_compaction(store, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    for i in range(5):
        add(store, ("all", 1), (str(i), 1)).commit()
    df = store.read(COUNTS)
    assert collect_multiset(df) == Counter(
        [("all", 5), *((str(i), 1) for i in range(5))]
    )
    assert len({path.rsplit("/", 1)[0] for path in df.inputFiles()}) == 2
    assert store.snapshot().version == 5


def test_rows_are_routed_to_two_tables_by_condition(spark, store):
    txn = store.begin()
    df = spark.range(3).selectExpr("id", "int(id / 2) AS half", "'odd' AS note")
    txn.append_either(df, col("id") % 2 == 0, EVEN, ODD)
    txn.append_either(df.filter("id = 0"), lit(True), EVEN, ODD)
    assert collect_multiset(txn.read(EVEN)) == Counter([(0, 0), (0, 0), (2, 1)])
    assert collect_multiset(txn.read(ODD)) == Counter([(1, "odd")])
