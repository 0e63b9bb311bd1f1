"""Learning a segmentation dictionary from unsegmented Han text.

A character n-gram is accepted as a word if it recurs, appears in varied contexts, is not just a common word with
a prefix or suffix, and is actually selected when the text is segmented using all the candidates.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    left,
    lit,
    monotonically_increasing_id,
)

from shelfmill.functions.text import HAN_RUN, find_all
from shelfmill.operators.ranking import count_by
from shelfmill.operators.segmentation import DictionarySegmenter, ScriptSegmenter
from shelfmill.operators.skew import skew_join
from shelfmill.plans.cleaning import CleaningConfig
from shelfmill.plans.words import occurrences
from shelfmill.settings import SHUFFLE_PARTITIONS, TASK_ROWS
from shelfmill.sources.scratch import materialize, materialize_with_metrics

# An n-gram is a word fragment if one neighbouring character accounts for more than this share of its occurrences.
MAX_NEIGHBOUR_SHARE = 0.75

# An n-gram is a spurious compound if its prefix or suffix is a candidate more than this many times as frequent.
MAX_PART_RATIO = 4

# An n-gram must be segmented as a word in at least this share of its occurrences; otherwise it mostly crosses
# word boundaries.
MIN_USE_SHARE = 0.3

_FIRST_PASS_LENGTH = 6

_NGRAM_STATS_SCHEMA = (
    "word string, cnt bigint, same_before bigint, same_after bigint, "
    "before string, after string, one_run bigint, other_run bigint"
)


def learn_dictionary(
    categories: DataFrame, cleaning: CleaningConfig, min_count: int = 2
) -> DataFrame:
    """Learn a ``(word, occurrences, uses)`` dictionary for :class:`DictionarySegmenter`.

    Both counts are over distinct Han runs, so a name does not become a word just because many shops copy it.
    ``uses`` is the number of times the word was selected in the trial segmentation.
    """
    phrases = cleaning.phrases(
        categories.select("cat_name").distinct(), ScriptSegmenter()
    )
    runs = phrases.select(explode(find_all("phrase", HAN_RUN)).alias("run")).distinct()
    runs = runs.withColumn("run_id", monotonically_increasing_id())
    runs, metrics = materialize_with_metrics(runs, characters=F.sum(F.length("run")))
    spark = runs.sparkSession
    num_partitions = max(
        SHUFFLE_PARTITIONS.of(spark),
        (metrics["characters"] or 0) // TASK_ROWS.of(spark) + 1,
    )
    candidates = materialize(
        _drop_compounds(_find_candidate_words(runs, min_count, num_partitions))
    )

    trial_words = occurrences(
        DictionarySegmenter(candidates).segment(runs.select("run"), col("run"))
    )
    use_counts = count_by(trial_words, "word").toDF("word", "uses")
    word_stats = candidates.toDF("word", "occurrences").join(use_counts, "word")
    return word_stats.filter(
        col("uses") >= greatest(lit(min_count), col("occurrences") * MIN_USE_SHARE)
    )


def _find_candidate_words(
    runs: DataFrame, min_count: int, num_partitions: int
) -> DataFrame:
    """Return ``(word, cnt)`` for n-grams of any length that occur in multiple runs and are not fragments.

    Each pass doubles the maximum length, but only checks positions where the previous pass's longest n-grams still
    recurred with varying left context. A longer n-gram at any other position is either unique or a fragment.
    """
    positions = runs.filter("length(run) > 1").selectExpr(
        "*", "explode(sequence(1, length(run) - 1)) AS start"
    )
    candidates = []
    min_len = 2
    max_len = _FIRST_PASS_LENGTH
    while True:
        can_extend = (F.length("word") == max_len) & (col("same_before") < col("cnt"))
        frequent = _compute_neighbour_stats(
            positions, min_len, max_len, num_partitions
        ).filter(col("cnt") >= min_count)
        ngrams, metrics = materialize_with_metrics(
            frequent, growing=count_if(can_extend)
        )
        candidates.append(
            ngrams.filter(
                greatest("same_before", "same_after")
                <= col("cnt") * MAX_NEIGHBOUR_SHARE
            )
        )
        if not metrics["growing"]:
            return reduce(DataFrame.union, candidates).select("word", "cnt")
        prefixes = positions.selectExpr(
            "run_id", "start", f"substring(run, start, {max_len + 1}) AS ahead"
        )
        prefixes = prefixes.filter(f"length(ahead) > {max_len}").withColumn(
            "word", left("ahead", lit(max_len))
        )
        extendable = skew_join(
            prefixes.drop("ahead"),
            materialize(ngrams.filter(can_extend).select("word")),
            ["word"],
            "semi",
        )
        starts = extendable.groupBy("run_id").agg(collect_list("start").alias("starts"))
        positions = materialize(runs.join(starts.hint("merge"), "run_id"))
        positions = positions.selectExpr("run", "run_id", "explode(starts) AS start")
        min_len, max_len = max_len + 1, 2 * max_len


def _compute_neighbour_stats(
    positions: DataFrame, min_len: int, max_len: int, num_partitions: int
) -> DataFrame:
    """Compute each n-gram's ``cnt`` and the counts of its most frequent preceding and following characters.

    Sorting positions by the text that starts there co-locates the occurrences of n-grams of all lengths in one shuffle.
    Only the few n-grams at batch boundaries, which may also occur in other batches, need another shuffle.
    """
    sorted_positions = (
        positions.selectExpr(
            "run_id",
            "if(start = 1, '', substring(run, start - 1, 1)) AS before",
            f"substring(run, start, {max_len + 1}) AS ahead",
        )
        .filter(f"length(ahead) >= {min_len}")
        .repartitionByRange(num_partitions, "ahead", "run_id")
        .sortWithinPartitions("ahead")
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for length in range(min_len, max_len + 1):
                yield from _count_batch_ngrams(batch, length).to_batches()

    batch_stats = materialize(
        sorted_positions.mapInArrow(count_ngrams, _NGRAM_STATS_SCHEMA)
    )
    neighbour_counts = (
        batch_stats.filter("before IS NOT NULL")
        .selectExpr(
            "*", "stack(2, true, before, false, after) AS (in_front, neighbour)"
        )
        .groupBy("word", "in_front", "neighbour")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.min("one_run").alias("one_run"),
            F.max("other_run").alias("other_run"),
        )
    )
    boundary_stats = neighbour_counts.groupBy("word").agg(
        expr("sum(if(in_front, cnt, 0)) AS cnt"),
        expr("max(if(in_front AND neighbour != '', cnt, 0)) AS same_before"),
        expr("max(if(NOT in_front AND neighbour != '', cnt, 0)) AS same_after"),
        expr("min(one_run) < max(other_run) AS shared"),
    )
    interior_stats = batch_stats.filter("before IS NULL").select(
        "word", "cnt", "same_before", "same_after"
    )
    return interior_stats.union(boundary_stats.filter("shared").drop("shared"))


def _count_batch_ngrams(positions: pa.RecordBatch, length: int) -> pa.Table:
    """Count the n-grams of the given length in a batch of sorted positions.

    N-grams confined to this batch get final statistics, provided they occur in multiple runs. N-grams at a batch
    boundary get a partial count for each pair of ``before`` and ``after`` characters.
    """
    suffixes = positions["ahead"]
    words = pc.utf8_slice_codeunits(suffixes, 0, length)
    next_chars = pc.utf8_slice_codeunits(suffixes, length, length + 1)
    ngrams = pa.table(
        {
            "word": words,
            "before": positions["before"],
            "after": next_chars,
            "run_id": positions["run_id"],
        }
    )
    ngrams = ngrams.filter(pc.greater_equal(pc.utf8_length(suffixes), length))
    is_boundary = pc.is_in(ngrams["word"], words.take([0, len(words) - 1]))

    interior = _aggregate_occurrences(ngrams.filter(pc.invert(is_boundary)), "word")
    interior = interior.filter(
        pc.less(interior["one_run"], interior["other_run"])
    ).select(["word", "cnt"])
    recurring = ngrams.filter(pc.is_in(ngrams["word"], interior["word"]))
    for side in ("before", "after"):
        neighbour_counts = _aggregate_occurrences(
            recurring.filter(pc.not_equal(recurring[side], "")), "word", side
        )
        max_counts = neighbour_counts.group_by("word", use_threads=False).aggregate(
            [("cnt", "max")]
        )
        aligned_counts = max_counts["cnt_max"].take(
            pc.index_in(interior["word"], max_counts["word"])
        )
        interior = interior.append_column(f"same_{side}", aligned_counts.fill_null(0))
    boundary = _aggregate_occurrences(
        ngrams.filter(is_boundary), "word", "before", "after"
    )
    return pa.concat_tables(
        [interior, boundary], promote_options="default"
    ).combine_chunks()


def _aggregate_occurrences(ngrams: pa.Table, *keys: str) -> pa.Table:
    aliases = {"count": "cnt", "min": "one_run", "max": "other_run"}
    aggregated = ngrams.group_by(keys, use_threads=False).aggregate(
        [("run_id", agg_func) for agg_func in aliases]
    )
    return aggregated.rename_columns(
        {f"run_id_{agg_func}": alias for agg_func, alias in aliases.items()}
    )


def _drop_compounds(candidates: DataFrame) -> DataFrame:
    affixes = (
        candidates.filter("length(word) > 2")
        .selectExpr("*", "explode(sequence(2, length(word) - 1)) AS length")
        .selectExpr(
            "word",
            "cnt",
            "explode(array(left(word, length), right(word, length))) AS part",
        )
    )
    compounds = skew_join(affixes, candidates.toDF("part", "part_cnt"), ["part"])
    compounds = compounds.filter(col("part_cnt") > col("cnt") * MAX_PART_RATIO)
    return candidates.join(compounds.select("word"), "word", "anti")
