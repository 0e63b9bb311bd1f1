"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfmill.settings import HOT_KEY_ROWS
from tests.support import create_df

# Force salting, non-broadcast joins and multiple Arrow batches with only a few hundred rows.
SKEW_CONF = {
    HOT_KEY_ROWS.key: 25,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    "spark.sql.shuffle.partitions": 2,
}

# Intermediate column names used by the operators, which may collide with a caller's columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "node",
    "group",
    "spans",
    "cut",
    "seed",
    "rate",
    "vector",
    "gram",
    "_salt",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "A b",
    "İß É\u00a0é 𠀀🎀\u3000茶\x00\x1c\x85 z",
    "12 34 - !",
    "x",
    None,
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ba de ki lo mu na re si to vu"
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def build_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text)`` rows with edge-case texts, a duplicate row, and null, conflicting and boundary IDs."""
    rng = random.Random(1)
    duplicate_row = (-50, generate_text(rng, 60))
    id_cases = [
        (None, generate_text(rng, 50)),
        duplicate_row,
        duplicate_row,
        (-51, generate_text(rng, 45)),
        (-51, generate_text(rng, 45)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS, -20),
        *id_cases,
        (2**63 - 1, generate_text(rng, 40)),
        (-(2**63), generate_text(rng, 3)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema_suffix: str = ""
) -> DataFrame:
    return add_conflicting_columns(
        create_df(
            spark, rows, f"doc_id bigint, text string{schema_suffix}"
        ).repartition(2)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def keeps_clashes(row) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMNS)
