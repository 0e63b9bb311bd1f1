"""Mix sources to target weights by upsampling and downsampling whole documents.

Word counts are summed per source, the weights set each source's target, and its sampling rate is target / size. A
document appears ``floor(rate)`` times, plus once more with probability equal to the fractional part of the rate,
using a Bernoulli draw seeded by its hash. Only aggregates are shuffled; the texts are not, unless there are too
many sources to broadcast.

    sized_docs = measure(docs)
    plan = plan_mix(sized_docs, partial(fixed_weights, weights={"books": 3, "web": 1}))
    mixed = repeat_rows(sample_copy_counts(sized_docs, plan))
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from shelfmill.llm.batches import WHITE_SPACE
from shelfmill.llm.rows import pack_and_join, unpack_rows
from shelfmill.operators.ranking import number_rows
from shelfmill.operators.skew import skew_join
from shelfmill.sources.scratch import materialize

_RANDOM_BITS = 53


def measure(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size``, the word count (0 for null text), and ``ticket``, the per-row sampling hash.

    The hash covers ``doc_id`` and ``text``, so sampling is reproducible and duplicate rows get the same result.
    """
    size = regexp_count(coalesce("text", lit("")), lit(f"[^{WHITE_SPACE}]+"))
    return docs.withColumns(
        {"size": size.cast("bigint"), "ticket": xxhash64(lit(seed), "doc_id", "text")}
    )


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign the weights round-robin to the sources in code point order, nulls last."""
    numbered = number_rows(
        sources.withColumn("nameless", isnull("source")),
        ["nameless", "source"],
        "number",
    )
    weight = lit([float(weight) for weight in weights])[
        ((col("number") - 1) % len(weights)).cast("int")
    ]
    return numbered.select(*sources.columns, weight.alias("weight"))


def fixed_weights(sources: DataFrame, weights: Mapping[str | None, float]) -> DataFrame:
    """Assign weights by source name. Unlisted sources get weight 0 and are excluded from the mix."""
    cases = (
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def plan_mix(
    sized_docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    *,
    share: float = 1.0,
    max_repeats: float = 3,
    seeds: int = 32,
) -> DataFrame:
    """Return ``(source, source_size, weight, target, rate, seed)`` for every source, including the null source.

    ``weight_fn`` adds a ``weight`` column to the sources. The total budget is ``share`` of all words. Each source is
    capped at ``max_repeats`` times its size, and the excess is redistributed by weight. Empty sources get a target of 0.

    A few long documents can push a small source far from its target, so each source is sampled with ``seeds``
    different seeds and uses the one with the smallest error. With a single seed, the draws are fully independent.
    """
    if share < 0 or max_repeats <= 0 or seeds < 1:
        raise ValueError(
            "the share cannot be negative, and repeats and seeds must be positive"
        )
    sizes = materialize(
        sized_docs.select(struct("source").alias("key"), "size", "ticket")
    )
    sources = sizes.groupBy(col("key.source").alias("source")).agg(
        F.sum("size").alias("source_size")
    )
    rates = _with_targets(
        weight_fn(materialize(sources)), share, max_repeats
    ).withColumn("key", struct("source"))

    sampled_sizes = (
        F.sum(col("size") * _sample_copy_count(col("ticket"), lit(seed)))
        for seed in range(seeds)
    )
    errors = array(
        *(F.abs(sampled_size - col("target")) for sampled_size in sampled_sizes)
    )
    by_source = skew_join(sizes, rates, ["key"]).groupBy(
        "source", "source_size", "weight", "target", "rate"
    )
    best_seed = array_position("misses", array_min("misses")).cast("int") - 1
    return materialize(
        by_source.agg(errors.alias("misses"))
        .withColumn("seed", best_seed)
        .drop("misses")
    )


def sample_copy_counts(sized_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's sampled number of ``copies``, along with its source's ``source_size`` and ``target``.

    Sources missing from the plan get zero copies. Existing columns with these names are replaced.
    """
    rates = plan.select(
        struct("source").alias("key"), "source_size", "target", "rate", "seed"
    )
    copies = coalesce(_sample_copy_count(col("row.ticket"), col("seed")), lit(0))
    joined = pack_and_join(sized_docs, struct("source"), rates)
    return unpack_rows(
        joined, source_size=col("source_size"), target=col("target"), copies=copies
    )


def repeat_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy_no``."""
    copy_numbers = when(col("copies") > 0, sequence(lit(1), "copies"))
    return df.withColumn("copy_no", explode(copy_numbers))


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    seed: int = 0,
    **options,
) -> DataFrame:
    """Plan and sample a mix of ``(doc_id, text, source)`` rows, keeping the input columns; see :func:`plan_mix`."""
    sized_docs = measure(
        docs.select("doc_id", "text", "source", struct("*").alias("document")), seed
    )
    plan = plan_mix(sized_docs, weight_fn, **options)
    return repeat_rows(
        sample_copy_counts(sized_docs.select("source", "ticket", "document"), plan)
    ).select("document.*")


def _sample_copy_count(row_hash: Column, seed: Column) -> Column:
    uniform_draw = shiftrightunsigned(
        xxhash64(row_hash, seed), 64 - _RANDOM_BITS
    ) / float(2**_RANDOM_BITS)
    return floor("rate") + (uniform_draw < col("rate") - floor("rate")).cast("bigint")


def _with_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` and ``rate`` by water-filling: uncapped sources split the remaining word budget by weight."""
    size = col("source_size")
    weight = col("weight")
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = size * max_repeats <= weight * words_per_weight
        total, min_weight, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.min(coalesce(weight, lit(-1))),
            count_if(is_capped),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38, 15)"))),
        ).first()
        if (min_weight or 0) < 0:
            raise ValueError("a weight cannot be null or negative")
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(
            words_per_weight,
            (share * total - max_repeats * capped_size) / float(uncapped_weight),
        )
        prev_n_capped = n_capped
    rate = (
        when(size == 0, 0.0)
        .when(is_capped, float(max_repeats))
        .otherwise(weight * words_per_weight / size)
    )
    return sources.withColumns(
        {
            "target": least(size * float(max_repeats), weight * words_per_weight),
            "rate": rate,
        }
    )
