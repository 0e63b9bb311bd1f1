"""Rule-based URL filtering that falls back to two character-level language models, entirely in Spark SQL.

One Markov model is trained on accepted URLs and one on rejected URLs. Each interpolates all context lengths with
Witten-Bell smoothing and prunes rare contexts, giving a variable-order model. A URL's ``log_ratio`` is the
difference between its per-character log-likelihoods, and is calibrated into a probability on held-out examples.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    rint,
    sequence,
    sort_array,
    struct,
    tanh,
    translate,
    try_divide,
    when,
    xxhash64,
)

from shelfmill.llm.rows import pack_and_join, unpack_rows
from shelfmill.operators.skew import skew_join
from shelfmill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_MODELS = ("accepted", "rejected")
_UNSEEN_CHARACTER_PROBABILITY = 1 / 256
_FOLDS = 5
_MIN_VARIANCE = 1e-4

# Log-likelihoods are summed in fixed point (integer millionths), so summation order cannot change a verdict.
_FIXED_POINT_SCALE = 1e6


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains (ASCII case-insensitive) and a ``path`` prefix."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    order: int
    tails: DataFrame  # (tail, accepted, rejected): per-model count of each n-gram (context plus next character)
    contexts: DataFrame  # (context, <model>_total, <model>_kinds): total and distinct counts of the next character
    threshold: float = 0.0
    slope: float = 1.0


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` matching ``url`` with its ``verdict`` (both null if none matches).

    The longest matching rule takes precedence; ties go to the first one listed.
    """
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {sorted(unknown)}")
    dotted_host = concat(lit("."), "host")
    names, verdicts = [], []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        matches = dotted_host.endswith(_lower_ascii(lit(f".{rule.host}"))) & col(
            "path"
        ).startswith(rule.path)
        names.append(when(matches, rule.host + rule.path))
        verdicts.append(when(matches, rule.verdict))
    null_string = lit(None).cast("string")
    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return parsed.withColumns(
        {
            "rule": coalesce(*names, null_string),
            "verdict": coalesce(*verdicts, null_string),
        }
    )


def fit_url_model(
    examples: DataFrame, order: int = 4, min_context: int = 3
) -> UrlModel:
    """Fit a model on ``(url, verdict)`` examples, dropping duplicates and rows with nulls.

    One fifth of the URLs, selected by hash, is held out for calibration: the threshold is the midpoint of the two
    classes' mean log ratios, or 0 if the held-out set lacks a class. A context is kept if it has at most ``order``
    characters and occurs at least ``min_context`` times. Counts remain in DataFrames.
    """
    labeled = materialize(examples.select("url", "verdict").dropna().distinct())
    is_held_out = pmod(xxhash64("url"), lit(_FOLDS)) == 0
    ngrams = labeled.filter(~is_held_out).select(
        "verdict", explode(_extract_ngrams(order)).alias("gram")
    )
    counts = ngrams.groupBy("gram").agg(
        count_if(col("verdict") == ALLOW).alias("accepted"),
        count_if(col("verdict") == BLOCK).alias("rejected"),
    )
    suffixes = materialize(
        _explode_suffixes(counts)
        .groupBy("context", "tail")
        .agg(*(F.sum(m).alias(m) for m in _MODELS))
    )
    contexts = suffixes.groupBy("context").agg(
        *(F.sum(m).alias(f"{m}_total") for m in _MODELS),
        *(count_if(col(m) > 0).alias(f"{m}_kinds") for m in _MODELS),
    )
    frequent = contexts.filter(
        col("accepted_total") + col("rejected_total") >= min_context
    )
    return _calibrate_model(
        UrlModel(order, suffixes.drop("context"), materialize(frequent)),
        labeled.filter(is_held_out),
    )


def with_log_ratios(model: UrlModel, urls: DataFrame) -> DataFrame:
    """Add ``log_ratio`` for each non-null ``url``, in nats per character. Higher values favour acceptance."""
    indexed = materialize(
        urls.select(
            "url", struct("*").alias("row"), monotonically_increasing_id().alias("no")
        )
    )
    ngrams = indexed.select("no", explode(_extract_ngrams(model.order)).alias("gram"))
    ratios = _compute_ngram_log_ratios(
        model, materialize(ngrams.select("gram").distinct())
    )
    grouped = skew_join(ngrams, ratios, ["gram"], "left").groupBy("no")
    means = grouped.agg(
        (coalesce(F.sum("ratio"), lit(0)) / count("*") / _FIXED_POINT_SCALE).alias(
            "log_ratio"
        )
    )
    return unpack_rows(indexed.join(means, "no"), log_ratio=col("log_ratio"))


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``allow_probability`` to every row.

    If no rule matches, a URL is allowed when its probability is at least 0.5. If ``model`` is omitted, one is fitted
    on the pages that match a rule; if there are none, all URLs are allowed. Null URLs are scored as empty strings,
    long URLs are not truncated, and duplicate rows get the same result. Existing columns with the output names are
    overwritten; all others are preserved.
    """
    labeled = apply_rules(pages, rules)
    model = model or fit_url_model(labeled)
    url = coalesce("url", lit(""))
    scores = materialize(
        with_log_ratios(
            model, pages.select(url.alias("url")).distinct()
        ).withColumnRenamed("url", "key")
    )
    margin = col("log_ratio") - model.threshold
    return unpack_rows(
        pack_and_join(labeled, url, scores),
        verdict=coalesce("row.verdict", when(margin >= 0, ALLOW).otherwise(BLOCK)),
        log_ratio=col("log_ratio"),
        allow_probability=(1 + tanh(model.slope * margin / 2)) / 2,
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_ngrams(order: int) -> Column:
    """Extract each character of ``url`` and the end marker with its ``order`` preceding characters, in one pass."""
    padded = concat(lit(_START * order), "url", lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{order + 1}}}))."), 1)


def _explode_suffixes(ngrams: DataFrame) -> DataFrame:
    """Explode each ``gram`` into suffixes (``tail``) with ``length`` and ``context`` (all but the last character)."""
    lengths = ngrams.withColumn("length", explode(sequence(lit(1), length("gram"))))
    return lengths.selectExpr(
        "*",
        "right(gram, length) AS tail",
        "left(right(gram, length), length - 1) AS context",
    )


def _compute_ngram_log_ratios(model: UrlModel, ngrams: DataFrame) -> DataFrame:
    """Return ``(gram, ratio)``: the two models' difference in log-probability for each n-gram's last character."""
    suffixes = _explode_suffixes(ngrams)
    matched = skew_join(
        skew_join(suffixes, model.contexts, ["context"]),
        model.tails,
        ["tail"],
        "left",
        keys_from=suffixes,
    )
    count_cols = [name for m in _MODELS for name in (m, f"{m}_total", f"{m}_kinds")]
    ngram_stats = matched.groupBy("gram").agg(
        sort_array(collect_list(struct("length", *count_cols))).alias("levels")
    )

    def compute_probability(model_name: str) -> Column:
        def interpolate(lower_order: Column, stats: Column) -> Column:
            num_distinct = stats[f"{model_name}_kinds"]
            smoothed = try_divide(
                coalesce(stats[model_name], lit(0)) + num_distinct * lower_order,
                stats[f"{model_name}_total"] + num_distinct,
            )
            return coalesce(smoothed, lower_order)

        return aggregate("levels", lit(_UNSEEN_CHARACTER_PROBABILITY), interpolate)

    ratio = rint(
        log(compute_probability("accepted") / compute_probability("rejected"))
        * _FIXED_POINT_SCALE
    )
    return materialize(ngram_stats.select("gram", ratio.cast("bigint").alias("ratio")))


def _calibrate_model(model: UrlModel, examples: DataFrame) -> UrlModel:
    """Fit a Gaussian to each class's log ratios with a shared variance, which makes the log-odds linear."""
    ratio = col("log_ratio").cast("decimal(12, 6)")
    moments = (
        with_log_ratios(model, examples)
        .groupBy("verdict")
        .agg(avg(ratio), avg(ratio * ratio))
        .collect()
    )
    means = {verdict: float(mean) for verdict, mean, _ in moments}
    if len(means) < 2 or means[ALLOW] <= means[BLOCK]:
        return model
    variance = max(
        sum(float(mean_square - mean * mean) for _, mean, mean_square in moments) / 2,
        _MIN_VARIANCE,
    )
    return replace(
        model,
        threshold=(means[ALLOW] + means[BLOCK]) / 2,
        slope=(means[ALLOW] - means[BLOCK]) / variance,
    )
