"""Corpus pipeline: quality filtering, near-duplicate removal, substring deduplication, source mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All but the last
preserve the columns of ``docs``, including any extra ones. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from shelfmill.llm import queries
from shelfmill.llm.mixing import mix_sources
from shelfmill.llm.quality import filter_by_quality
from shelfmill.llm.rows import unpack_rows
from shelfmill.llm.simhash import drop_near_duplicates
from shelfmill.llm.substrings import remove_repeated_spans
from shelfmill.operators.skew import repartition_if_small
from shelfmill.sources.scratch import scratch_path, scratch_scope, write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with rules learned from ``labels``, if there are any. Null text is scored as empty."""
    return filter_by_quality(
        repartition_if_small(docs), queries.train_quality_model(spark, docs, sf_dir)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id per group. Null and blank texts form one group."""
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=4, max_distance=4
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 35-word span and update ``n_chars``. Rows left with empty or null text are kept."""
    deduped = remove_repeated_spans(
        repartition_if_small(docs).select(
            "doc_id", "text", struct("*").dropFields("text").alias("row")
        ),
        35,
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    return unpack_rows(deduped, text=col("text"), n_chars=n_chars).select(
        *(f"`{name}`" for name in docs.columns)
    )


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that sources, including null, are weighted 5, 2, 1 in turn. Copies keep their id."""
    return mix_sources(repartition_if_small(docs), queries.SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``(doc_id, lang, source, token_ids, n_tokens)``. Null or empty text has no tokens."""
    token_ids = queries.load_tokenizer(spark).encode("text").alias("token_ids")
    encoded = repartition_if_small(docs).select("doc_id", "lang", "source", token_ids)
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_by_source),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to shared storage and read by the next."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs
