"""An interpretable text quality classifier based on a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Gradient-boosted trees are trained on statistics of labelled texts, and the path to each node becomes a rule.
L1-regularised logistic regression selects a small set of rules, which are compiled into one column expression.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainkpi.llm.columns import unique_column_name
from chainkpi.llm.text_statistics import STATISTICS, text_statistics

_THRESHOLDS_PER_FEATURE = 63
_LEARNING_RATE = 0.3
_LASSO_STEPS = 1_500


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        value = features[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of good quality are the `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        terms = [
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> RuleEnsemble:
    """Train on the ``quality`` (0 or 1) in `labels`, using at most `max_examples` documents sampled by id hash.

    Other label values and null ids are ignored, conflicting labels for an id are averaged, and duplicate rows
    count once. With no training examples, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with_stats = labelled.select(
        "doc_id", "quality", text_statistics(F.col("text")).alias("statistics")
    )
    examples = with_stats.select("doc_id", "quality", "statistics.*").distinct()
    table = (
        examples.orderBy(F.xxhash64(*examples.columns)).limit(max_examples).toArrow()
    )
    return fit_rule_ensemble(
        {name: table[name].to_numpy() for name in STATISTICS},
        table["quality"].to_numpy(),
    )


def score(
    documents: DataFrame, model: RuleEnsemble, threshold: float = 0.3
) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full text, and ``predicted``: 1 if it is at least `threshold`, else 0.

    A null text is scored as an empty one, whose statistics are all 0. Rows are scored independently on their
    text alone, so null and duplicate ids have no effect. No shuffle is needed.
    """
    stats_col = unique_column_name(documents, "statistics")
    with_stats = documents.withColumn(stats_col, text_statistics(F.col("text")))
    scored = with_stats.withColumn("score", model.probability(F.col(stats_col))).drop(
        stats_col
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    targets: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble to in-memory examples. A larger L1 `penalty` selects fewer rules."""
    prior = math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
    candidates = (
        list(_extract_tree_rules(features, targets, prior, num_trees, max_depth))
        if len(np.unique(targets)) > 1
        else []
    )
    # Deduplicate rules that match the same examples, keeping the shortest as it is the least likely to overfit.
    rules_by_mask = {
        np.packbits(_evaluate_rule(rule, features)).tobytes(): rule
        for rule in sorted(candidates, key=len)[::-1]
    }
    if not rules_by_mask:
        return RuleEnsemble(prior, {})
    rules = list(rules_by_mask.values())
    intercept, weights = _fit_l1_logistic_regression(
        np.column_stack([_evaluate_rule(rule, features) for rule in rules]),
        targets,
        penalty,
    )
    ranked_indices = np.argsort(-np.abs(weights), kind="stable")[
        : np.count_nonzero(weights)
    ]
    return RuleEnsemble(
        intercept, {rules[i]: float(weights[i]) for i in ranked_indices}
    )


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _extract_tree_rules(
    features: dict[str, np.ndarray],
    targets: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Train gradient-boosted trees with row and feature subsampling, and yield the path to each non-root node."""
    rng = np.random.default_rng(0)
    quantile_levels = np.linspace(0, 1, _THRESHOLDS_PER_FEATURE)
    bins = {
        name: np.searchsorted(_candidate_thresholds(values, quantile_levels), values)
        for name, values in features.items()
    }
    log_odds = np.full(len(targets), prior)
    for _ in range(num_trees):
        probabilities = _sigmoid(log_odds)
        residuals = targets - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_bins = {
            name: bins[name]
            for name in rng.permutation(list(bins))[: len(bins) // 2 + 1].tolist()
        }
        stack = [((), np.flatnonzero(rng.random(len(targets)) < 0.7))]
        while stack:
            path, rows = stack.pop()
            split = len(path) < max_depth and _find_best_split(
                sampled_bins, rows, residuals[rows], hessians[rows]
            )
            if not split:
                in_leaf = _evaluate_rule(path, features) if path else slice(None)
                log_odds[in_leaf] += (
                    _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            name, is_above = split
            values = features[name][rows]
            threshold = float(values[~is_above].max() + values[is_above].min()) / 2
            for above in (False, True):
                stack.append(
                    (
                        (*path, Condition(name, above, threshold)),
                        rows[is_above == above],
                    )
                )
                yield stack[-1][0]


def _candidate_thresholds(
    values: np.ndarray, quantile_levels: np.ndarray
) -> np.ndarray:
    """Combine quantiles, which cover dense ranges, with evenly spaced thresholds, which cover sparse ones."""
    return np.union1d(
        np.quantile(values, quantile_levels),
        values.min() + quantile_levels * np.ptp(values),
    )


def _find_best_split(
    bins: dict[str, np.ndarray],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[str, np.ndarray] | None:
    """Return the best split's feature and a mask of the `rows` above it, or None if the gain is too small."""
    best_split = None
    best_gain = residuals.sum() ** 2 / (hessians.sum() + 1) + 0.5
    for name, bin_indices in bins.items():
        node_bins = bin_indices[rows]
        cum_residuals, cum_hessians = (
            np.cumsum(np.bincount(node_bins, values, 1))
            for values in (residuals, hessians)
        )
        gains = cum_residuals**2 / (cum_hessians + 1) + (
            cum_residuals[-1] - cum_residuals
        ) ** 2 / (cum_hessians[-1] - cum_hessians + 1)
        if gains.max() > best_gain:
            best_split = (name, node_bins > gains.argmax())
            best_gain = gains.max()
    return best_split


def _fit_l1_logistic_regression(
    rule_matrix: np.ndarray, targets: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit L1-regularised logistic regression by accelerated proximal gradient descent. The intercept is unpenalised."""
    packed = np.packbits(rule_matrix, axis=1)
    _, unique_indices, inverse = np.unique(
        packed.view(f"V{packed.shape[1]}").ravel(),
        return_index=True,
        return_inverse=True,
    )
    frequencies = np.bincount(inverse) / len(targets)
    positive_frequencies = np.bincount(inverse, targets) / len(targets)
    means = frequencies @ rule_matrix[unique_indices]
    design = np.column_stack(
        [np.ones(len(unique_indices)), rule_matrix[unique_indices] - means]
    )
    step_size = 4 / np.linalg.eigvalsh(design.T @ (design * frequencies[:, None]))[-1]
    shrinkage = np.append(0, np.full(len(means), step_size * penalty))
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_STEPS):
        updated = lookahead + step_size * (
            (positive_frequencies - frequencies * _sigmoid(design @ lookahead)) @ design
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return float(weights[0] - means @ weights[1:]), weights[1:]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
