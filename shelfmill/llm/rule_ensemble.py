"""A sparse ensemble of interpretable rules (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees are used only to generate candidate rules: every path from a root is a conjunction of threshold
conditions. A lasso logistic regression then fits the rule weights, setting most to zero. The remaining rules compile
into a single column expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.2
_MIN_LEAF_ROWS = 2
_NEWTON_STEPS = 25
_COORDINATE_DESCENT_SWEEPS = 30


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a struct column or a mapping of arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of label 1 as the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return a column expression for the probability of label 1, given a struct with one field per feature."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rules(
    features: np.ndarray,
    names: Sequence[str],
    labels: np.ndarray,
    *,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 0.05,
) -> RuleEnsemble:
    """Fit a rule ensemble to a bounded sample: a feature matrix with one column per name, and 0/1 labels.

    The L1 penalty on the summed log loss is ``penalty * sqrt(n_rows)``, so it scales with sampling noise.
    With a single class or no rows, the model has no rules and the intercept is the smoothed log-odds of label 1.
    """
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(prior, {})
    columns = dict(zip(names, np.ascontiguousarray(features.T)))
    # Rules that match the same rows are indistinguishable, so deduplicate them and keep the shortest.
    candidates = sorted(
        _generate_boosted_rules(columns, labels, prior, trees, depth),
        key=len,
        reverse=True,
    )
    rules = list(
        {
            np.packbits(_evaluate_rule(rule, columns)).tobytes(): rule
            for rule in candidates
        }.values()
    )[::-1]
    design = np.column_stack(
        [np.ones(len(labels), bool), *(_evaluate_rule(rule, columns) for rule in rules)]
    )
    intercept, *weights = _fit_lasso_logistic(
        design, labels, prior, penalty * len(labels) ** 0.5
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _generate_boosted_rules(
    columns: dict[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
) -> Iterator[Rule]:
    """Yield the paths of gradient-boosted trees as rules. Each tree samples half of the features for diversity."""
    rng = np.random.default_rng(0)
    log_odds = np.full(len(labels), prior)
    for _ in range(trees):
        probs = _sigmoid(log_odds)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_subset = rng.permutation(list(columns))[
            : (len(columns) + 2) // 2
        ].tolist()
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            split = len(path) < depth and _find_best_split(
                {name: columns[name][rows] for name in feature_subset}, residuals[rows]
            )
            if not split:
                log_odds[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for condition in (split, split._replace(above=False)):
                # A new condition on the same feature and direction makes the earlier one redundant.
                rule = (
                    *(earlier for earlier in path if earlier[:2] != condition[:2]),
                    condition,
                )
                nodes.append(((*path, condition), rows[condition.holds(columns)[rows]]))
                yield rule


def _find_best_split(
    columns: dict[str, np.ndarray], residuals: np.ndarray
) -> Condition | None:
    """Return the split that most reduces squared error, if any, with its threshold midway between adjacent values."""
    n_rows = len(residuals)
    best_split = None
    best_gain = 1e-9
    if n_rows < 2 * _MIN_LEAF_ROWS:
        return None
    n_left = np.arange(1, n_rows)
    for name, values in columns.items():
        order = np.argsort(values, kind="stable")
        sorted_values = values[order]
        gains = (
            np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2
            * n_rows
            / (n_left * (n_rows - n_left))
        )
        gains[
            (sorted_values[1:] == sorted_values[:-1])
            | (np.minimum(n_left, n_rows - n_left) < _MIN_LEAF_ROWS)
        ] = 0
        if gains[idx := gains.argmax()] > best_gain:
            best_split = Condition(
                name, True, float(sorted_values[idx : idx + 2].mean())
            )
            best_gain = gains[idx]
    return best_split


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> np.ndarray:
    """Fit by proximal Newton steps, each solved by coordinate descent. Column 0 is the unpenalized intercept."""
    _, unique_idx, inverse = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design = design[unique_idx].astype(float)
    row_counts = np.bincount(inverse.ravel())
    positive_counts = np.bincount(inverse.ravel(), labels)
    penalties = np.append(0, np.full(design.shape[1] - 1, penalty))

    def objective(weights: np.ndarray) -> float:
        log_odds = design @ weights
        return (
            row_counts @ np.logaddexp(0, log_odds)
            - positive_counts @ log_odds
            + penalties @ np.abs(weights)
        )

    weights = np.append(prior, np.zeros(design.shape[1] - 1))
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (row_counts * probs - positive_counts)
        hessian = (
            design.T * (row_counts * np.maximum(probs * (1 - probs), 1e-6))
        ) @ design
        new_weights = weights.copy()
        for _ in range(_COORDINATE_DESCENT_SWEEPS):
            for j in np.flatnonzero(
                (new_weights != 0) | (np.abs(gradient) > penalties)
            ):
                rho = hessian[j, j] * new_weights[j] - gradient[j]
                soft_thresholded = (
                    np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
                )
                gradient += hessian[j] * (soft_thresholded - new_weights[j])
                new_weights[j] = soft_thresholded
        prev_loss = objective(weights)
        while objective(new_weights) > prev_loss + 1e-9:
            new_weights = (weights + new_weights) / 2
        weights = new_weights
        if prev_loss - objective(weights) < 1e-5 * prev_loss:
            break
    return weights
