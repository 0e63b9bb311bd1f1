"""Keyword extraction, search indexes and shop similarity."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.jobs.exports import export_sorted_table
from shelfmill.operators.concatenation import merge_parts
from shelfmill.plans import search
from shelfmill.queries import sql
from shelfmill.queries.catalogue import Catalogue
from shelfmill.sources.scratch import scratch_path


def shop_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` keywords for each shop, ranked by TF-IDF."""
    return search.extract_keywords(Catalogue(spark, data_dir).word_counts(), n)


_TF_IDF_CTE = """scored AS (
    SELECT *, cnt * ln((SELECT count(DISTINCT shop_id) FROM counts) / count(*) OVER (PARTITION BY word)) AS score
    FROM counts
)"""

SHOP_KEYWORDS_SQL = f"""
WITH RECURSIVE {sql.WORD_COUNT_CTES}, {_TF_IDF_CTE}
SELECT shop_id,
    CAST(row_number() OVER (PARTITION BY shop_id ORDER BY round(score, 9) DESC, word) AS INTEGER) AS place,
    word, cnt, score
FROM scored QUALIFY place <= 10
"""


def word_shop_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Write an inverted index from each word to the shops that use it, in shards sorted by word.

    Long posting lists are stored as consecutive parts. The returned DataFrame has each word's complete list.
    """
    index = search.build_inverted_index(Catalogue(spark, data_dir).word_counts())
    parts = export_sorted_table(
        index,
        output or scratch_path(spark, "index"),
        "word",
        shards,
        then_by=["part_no"],
    )
    return merge_parts(parts, "word", "shop_ids", ["shops"])


WORD_SHOP_INDEX_SQL = f"""
WITH RECURSIVE {sql.WORD_COUNT_CTES}
SELECT word, count(*) AS shops, list(shop_id ORDER BY shop_id) AS shop_ids FROM counts GROUP BY word
"""


def top_shops_per_word(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` shops for each word, ranked by BM25, to serve single-word searches."""
    return search.most_relevant_shops(Catalogue(spark, data_dir).word_counts(), n)


TOP_SHOPS_PER_WORD_SQL = f"""
WITH RECURSIVE {sql.WORD_COUNT_CTES},
lengths AS (
    SELECT shop_id, sum(cnt) AS length, count(*) OVER () AS shops, avg(sum(cnt)) OVER () AS mean_length
    FROM counts GROUP BY shop_id
),
scored AS (
    SELECT word, shop_id, ln(1 + (shops - df + 0.5) / (df + 0.5))
        * 2.2 * cnt / (cnt + 1.2 * (0.25 + 0.75 * length / mean_length)) AS score
    FROM (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM counts) JOIN lengths USING (shop_id)
)
SELECT word,
    CAST(row_number() OVER (PARTITION BY word ORDER BY round(score, 9) DESC, shop_id) AS INTEGER) AS place,
    shop_id, score
FROM scored QUALIFY place <= 10
"""


def trade_keywords(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The words that most set each trade's shops apart from the other labelled shops."""
    catalogue = Catalogue(spark, data_dir)
    return search.extract_trade_keywords(
        catalogue.word_counts(), catalogue.table("shop_labels"), n
    )


TRADE_KEYWORDS_SQL = f"""
WITH RECURSIVE {sql.WORD_COUNT_CTES},
shops AS (
    SELECT shop_id, min(trade) AS trade, count(*) OVER () AS n, count(*) OVER (PARTITION BY min(trade)) AS peers
    FROM shop_labels SEMI JOIN counts USING (shop_id) GROUP BY shop_id HAVING count(DISTINCT trade) = 1
),
cells AS (
    SELECT trade, word, n, CAST(count(*) AS HUGEINT) AS a, sum(count(*)) OVER (PARTITION BY word) - a AS b,
        peers - a AS c, n - a - b - c AS d
    FROM counts JOIN shops USING (shop_id) GROUP BY trade, word, n, peers
),
scored AS (
    SELECT *, n * (a * d - b * c) ** 2 / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square
    FROM cells WHERE a * d > b * c
)
SELECT trade,
    CAST(row_number() OVER (PARTITION BY trade ORDER BY round(chi_square, 6) DESC, word) AS INTEGER) AS place,
    word, CAST(a AS BIGINT) AS shops, chi_square
FROM scored QUALIFY place <= 20
"""


def similar_shops(
    spark: SparkSession, data_dir: str, n: int = 5, min_similarity: float = 0.6
) -> DataFrame:
    """Find each shop's approximate nearest neighbours by TF-IDF cosine similarity. Recall is about 99%."""
    return search.find_similar_shops(
        Catalogue(spark, data_dir).word_counts(), n, min_similarity
    )


# Ground truth for measuring the recall of ``similar_shops``: every pair it may return.
CLOSE_SHOP_PAIRS_SQL = f"""
WITH RECURSIVE {sql.WORD_COUNT_CTES}, {_TF_IDF_CTE},
unit AS (
    SELECT shop_id, word, score / sqrt(sum(score * score) OVER (PARTITION BY shop_id)) AS weight
    FROM scored WHERE score > 0
)
SELECT one.shop_id, other.shop_id AS other_shop_id, sum(one.weight * other.weight) AS similarity
FROM unit one JOIN unit other ON one.word = other.word AND one.shop_id <> other.shop_id
GROUP BY ALL HAVING similarity >= 0.6 - 1e-9
"""
