"""Queries over a directory of Parquet tables: ``documents``, ``labels``, ``pages`` and ``embeddings``."""

import hashlib
import os
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from shelfmill.llm import mixing
from shelfmill.llm.batches import WHITE_SPACE
from shelfmill.llm.bpe import Tokenizer
from shelfmill.llm.embeddings import find_near_duplicate_vectors
from shelfmill.llm.languages import fit_profiles, identify_languages
from shelfmill.llm.licenses import scan_licenses
from shelfmill.llm.quality import fit_quality_model, score_quality
from shelfmill.llm.rule_ensemble import RuleEnsemble
from shelfmill.llm.simhash import find_near_duplicate_texts
from shelfmill.llm.substrings import remove_repeated_spans
from shelfmill.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from shelfmill.operators.skew import repartition_if_small
from shelfmill.sources.scratch import materialize

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

SOURCE_WEIGHTS = partial(mixing.cycled_weights, weights=(5, 2, 1))

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "text", *columns
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``; null for a null ID."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> RuleEnsemble:
    """Train the quality model on two thirds of the labels, holding out the remaining fold for evaluation."""
    return fit_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~in_fold(1, 3))
    )


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    return Tokenizer(
        spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, and whether it was held out from training."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(docs, train_quality_model(spark, docs, data_dir))
    return scored.select(
        "doc_id", in_fold(1, 3).eqNullSafe(True).alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to similarity to the URLs those rules match."""
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each vector's near-duplicate count, its connected component, and whether deduplication keeps it."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    return find_near_duplicate_vectors(vectors, threshold).drop("embedding")


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_count(embedding) = len(embedding)
        AND list_bool_and([isfinite(x) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and their decoded bytes."""
    tokenizer = load_tokenizer(spark, tokenizer_dir)

    @arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def digests(token_ids: pa.Array) -> pa.Array:
        packed = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        decoded = tokenizer.decode_batch(token_ids)
        columns = {
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [hashlib.sha256(ids).hexdigest() for ids in packed],
            "decoded_sha256": [
                hashlib.sha256(text.as_buffer()).hexdigest() for text in decoded
            ],
        }
        return pa.record_batch(columns).to_struct_array()

    digests_df = read_documents(spark, data_dir).select(
        "doc_id", digests(tokenizer.encode("text")).alias("digests")
    )
    return digests_df.select("doc_id", "digests.*")


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Return each document's count of words removed by substring deduplication, and a digest of the remaining text."""
    deduplicated = remove_repeated_spans(read_documents(spark, data_dir), window)
    normalized = regexp_replace(
        coalesce("text", lit("")), rf"[{WHITE_SPACE}]{{2,}}|[\x09-\x0D]", " "
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^{WHITE_SPACE}]+') AS words
    FROM documents
), places AS (
    SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)
        AS passage
    FROM places
), marked AS (
    SELECT *, place + 35 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 34 PRECEDING) AS removed FROM marked
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (row_no) GROUP BY row_no, doc_id
"""


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document by exact or approximate match, with the matching blocks."""
    return scan_licenses(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles fit on three quarters of the corpus; flag the rest as held out."""
    docs = read_documents(spark, data_dir, "lang")
    predictions = identify_languages(docs, fit_profiles(docs.filter(~in_fold(2, 4))))
    return predictions.select(
        "doc_id", in_fold(2, 4).eqNullSafe(True).alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under :data:`SOURCE_WEIGHTS`, with at most three copies of each."""
    sized_docs = materialize(
        mixing.measure(read_documents(spark, data_dir, "source")).drop("text")
    )
    sampled = mixing.sample_copy_counts(
        sized_docs, mixing.plan_mix(sized_docs, SOURCE_WEIGHTS)
    )
    return sampled.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over four-word shingles and its near-duplicate group (Hamming distance <= 4)."""
    return find_near_duplicate_texts(
        read_documents(spark, data_dir), shingle_words=4, max_distance=4
    )
