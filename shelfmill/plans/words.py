"""Word statistics. ``phrases`` is a DataFrame with a ``phrase`` column, as returned by ``CleaningConfig.phrases``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    expr,
    get,
    lit,
    log,
    posexplode,
    posexplode_outer,
    sort_array,
    timestamp_seconds,
    when,
)

from shelfmill.functions.dates import SECONDS_PER_DAY, epoch_day
from shelfmill.functions.text import (
    is_han,
    split_phrase,
    script_runs,
    split_on_whitespace,
)
from shelfmill.operators.ranking import count_by
from shelfmill.operators.segmentation import DictionarySegmenter, Segmenter
from shelfmill.operators.skew import skew_join, repartition_if_small
from shelfmill.plans.cleaning import NO_CLEANING, CleaningConfig
from shelfmill.plans.records import shop_lines
from shelfmill.sources.scratch import materialize_with_metrics


def count_text_words(
    lines: DataFrame, cleaning: CleaningConfig = NO_CLEANING
) -> DataFrame:
    """Count the whitespace-separated words in free text and return ``(word, cnt)``."""
    return count_by(
        cleaning.lines(lines).select(
            explode(split_on_whitespace("line_text")).alias("word")
        ),
        "word",
    )


def count_words_and_lines(lines: DataFrame, cleaning: CleaningConfig) -> DataFrame:
    """Count words like :func:`count_text_words`, adding the line count in a row with a null ``word``."""
    words = array_append(split_on_whitespace("line_text"), lit(None).cast("string"))
    return count_by(
        cleaning.lines(lines).select(explode_outer(words).alias("word")), "word"
    )


def segment_names(categories: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Segment each raw ``cat_name`` into ``words`` and ``phrase`` columns. A null name yields null ``words``."""
    phrases = segmenter.segment(repartition_if_small(categories), col("cat_name"))
    words = when(col("cat_name").isNotNull(), split_phrase(col("phrase")))
    return phrases.select(*categories.columns, words.alias("words"), "phrase")


def tokenize_by_script(categories: DataFrame) -> DataFrame:
    """Tokenize each name into one row per run of Han characters, or of other letters, marks and numbers."""
    tokens = categories.select(
        "cat_id", "shop_id", posexplode(script_runs("cat_name")).alias("index", "token")
    )
    return tokens.select(
        "cat_id",
        "shop_id",
        (col("index") + 1).alias("token_no"),
        "token",
        is_han("token").alias("is_han"),
    )


def occurrences(phrases: DataFrame) -> DataFrame:
    """Explode each phrase into one row per ``word``."""
    return phrases.withColumn("word", explode(split_phrase(col("phrase")))).drop(
        "phrase"
    )


def shop_word_counts(phrases: DataFrame) -> DataFrame:
    """Return ``(shop_id, word, cnt)``, a bag-of-words form of the shop documents that has no size limit."""
    return count_by(
        occurrences(phrases.filter("shop_id IS NOT NULL")), "shop_id", "word"
    )


def vocabulary(phrases: DataFrame) -> DataFrame:
    """For each word, count its occurrences, the name rows containing it and the distinct shops using it."""
    sorted_words = phrases.select(
        "shop_id", sort_array(split_phrase(col("phrase"))).alias("words")
    )
    words = sorted_words.select(
        "*", posexplode_outer("words").alias("index", "word")
    ).dropna(subset="word")
    is_first_occurrence = ~col("word").eqNullSafe(get("words", col("index") - 1))
    return words.groupBy("word").agg(
        count("*").alias("occurrences"),
        count_if(is_first_occurrence).alias("name_rows"),
        count_distinct("shop_id").alias("shops"),
    )


def count_dictionary_usage(phrases: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count occurrences and distinct shops per dictionary entry. Only all-Han entries are ``usable``."""
    entries = (
        dictionary.filter("word != ''")
        .select("word")
        .distinct()
        .withColumn("usable", is_han("word"))
    )
    usage = (
        _count_word_usage(occurrences(phrases))
        .toDF("word", "uses", "shops")
        .withColumn("usable", lit(True))
    )
    return entries.join(usage, ["word", "usable"], "left").fillna(0)


def find_new_word_candidates(
    categories: DataFrame,
    cleaning: CleaningConfig,
    segmenter: DictionarySegmenter,
    min_shops: int,
) -> DataFrame:
    """Find out-of-vocabulary spans of two or more Han characters used by at least ``min_shops`` shops."""
    oov_spans = occurrences(cleaning.phrases(categories, segmenter.leftovers())).filter(
        "length(word) > 1"
    )
    return (
        _count_word_usage(oov_spans)
        .filter(col("shops") >= min_shops)
        .withColumnRenamed("word", "candidate")
    )


def find_collocations(
    categories: DataFrame,
    cleaning: CleaningConfig,
    segmenter: Segmenter,
    min_count: int,
) -> DataFrame:
    """Return bigrams that occur at least ``min_count`` times, with their pointwise mutual information (PMI)."""
    phrases = cleaning.phrases(count_by(categories, "cat_name"), segmenter)
    bigram_counts = (
        phrases.select("cnt", split_phrase(col("phrase")).alias("words"))
        .select("*", posexplode_outer("words").alias("index", "right_word"))
        .filter("index > 0")
        .groupBy(get("words", col("index") - 1).alias("left_word"), "right_word")
        .agg(F.sum("cnt").alias("cnt"))
    )
    bigrams, metrics = materialize_with_metrics(bigram_counts, pairs=F.sum("cnt"))
    frequent_bigrams = bigrams.filter(col("cnt") >= min_count)
    for side in ("left", "right"):
        marginal_counts = bigrams.groupBy(f"{side}_word").agg(
            F.sum("cnt").cast("double").alias(f"{side}_total")
        )
        frequent_bigrams = skew_join(
            frequent_bigrams, marginal_counts, [f"{side}_word"], keys_from=bigrams
        )
    pmi = log(
        col("cnt")
        * float(metrics["pairs"] or 0)
        / (col("left_total") * col("right_total"))
    )
    return frequent_bigrams.select("left_word", "right_word", "cnt", pmi.alias("pmi"))


def find_trending_words(
    lines: DataFrame,
    cleaning: CleaningConfig,
    segmenter: Segmenter,
    window_days: int,
    min_shops: int,
) -> DataFrame:
    """Compare each word's shop count in the dumps' last ``window_days`` UTC dates with the preceding window."""
    end_day = (lines.agg(epoch_day(F.max("exported_at"))).first()[0] or 0) + 1
    recent_start, earlier_start = (
        timestamp_seconds(lit((end_day - periods * window_days) * SECONDS_PER_DAY))
        for periods in (1, 2)
    )
    # A literal bound allows predicate pushdown, so older dumps are not read.
    category_names = shop_lines(
        lines.filter(col("exported_at") >= earlier_start)
    ).select(
        "shop_id", "cat_name", (col("exported_at") >= recent_start).alias("recent")
    )
    return (
        occurrences(cleaning.phrases(category_names, segmenter))
        .groupBy("word", "shop_id")
        .agg(F.max("recent").alias("recent"), (~F.min("recent")).alias("earlier"))
        .groupBy("word")
        .agg(
            count_if("recent").alias("recent_shops"),
            count_if("earlier").alias("earlier_shops"),
        )
        .filter(col("recent_shops") >= min_shops)
        .withColumn("growth", expr("(recent_shops + 1) / (earlier_shops + 1)"))
    )


def _count_word_usage(words: DataFrame) -> DataFrame:
    return words.groupBy("word").agg(
        count("*").alias("occurrences"), count_distinct("shop_id").alias("shops")
    )
