"""A sparse rule ensemble (RuleFit), fitted in NumPy and evaluated as a Spark column expression.

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of threshold conditions.
Lasso logistic regression then selects a small subset (Friedman and Popescu, "Predictive learning via rule
ensembles", 2008).
"""

import functools
import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from tillhouse.llm.training import sigmoid

FeatureValues = Mapping[str, np.ndarray]

_ROWS_PER_TREE = 4_000
_SHRINKAGE = 0.3
_MAX_SWEEPS = 300


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate on one feature: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def narrowed(self, condition: Condition) -> "Rule":
        """Return a rule with `condition` added, replacing the looser one with the same feature and direction, if any."""
        others = [
            c
            for c in self.conditions
            if (c.statistic, c.above) != (condition.statistic, condition.above)
        ]
        return Rule(tuple(sorted([*others, condition])))

    def holds(self, features: FeatureValues | Column) -> np.ndarray | Column:
        """Evaluate the rule on named feature arrays, or build the equivalent expression over a struct column."""
        predicates = [
            (
                features[c.statistic] > c.threshold
                if c.above
                else features[c.statistic] <= c.threshold
            )
            for c in self.conditions
        ]
        return functools.reduce(operator.and_, predicates)

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log-odds of label 1 are `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        features: FeatureValues,
        labels: np.ndarray,
        *,
        trees: int = 60,
        depth: int = 3,
        penalty: float = 1.0,
        seed: int = 0,
    ) -> "RuleEnsemble":
        """Fit to 0/1 labels. A rule is selected only if it corrects about `penalty` rows' worth of residual error.

        If no feature separates the classes, the model has no rules and predicts the smoothed positive rate.
        """
        prior = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
        candidates = (
            list(_generate_boosted_rules(features, labels, prior, trees, depth, seed))
            if len(np.unique(labels)) == 2
            else []
        )
        if not candidates:
            return cls(prior, {})
        # Deduplicate rules that match the same rows, keeping the shortest.
        candidates.sort(key=lambda rule: -len(rule.conditions))
        rules = list(
            {
                np.packbits(rule.holds(features)).tobytes(): rule for rule in candidates
            }.values()
        )
        intercept, weights = lasso_logistic(
            np.column_stack([rule.holds(features) for rule in rules]), labels, penalty
        )
        return cls(
            intercept,
            {rule: float(weight) for rule, weight in zip(rules, weights) if weight},
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as an expression over a struct column of features."""
        terms = [
            when(rule.holds(features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        by_weight = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return "\n".join(
            [
                f"{self.intercept:+.2f} always",
                *(f"{weight:+.2f} if {rule}" for rule, weight in by_weight),
            ]
        )


def lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and boolean-feature weights that minimise total log-loss plus `penalty` times |weights|.

    Uses coordinate descent with clipped Newton steps. Rows with identical features are aggregated first.
    """
    packed = np.packbits(features, axis=1)
    _, unique_rows, group_ids = np.unique(
        packed, axis=0, return_index=True, return_inverse=True
    )
    counts = np.bincount(group_ids.ravel())
    positives = np.bincount(group_ids.ravel(), labels)
    design = np.column_stack([np.ones(len(unique_rows)), features[unique_rows]])
    rows_by_feature = [np.flatnonzero(column) for column in design.T]
    penalties = np.append(0, np.full(features.shape[1], penalty))

    weights = np.zeros(design.shape[1])
    logits = np.zeros(len(unique_rows))
    for _ in range(_MAX_SWEEPS):
        grad = (positives - counts * sigmoid(logits)) @ design
        kkt_violations = np.where(
            weights == 0,
            np.abs(grad) - penalties,
            np.abs(grad - penalties * np.sign(weights)),
        )
        unconverged = np.flatnonzero(kkt_violations > 0.01 * penalty)
        if not len(unconverged):
            break
        for feature in unconverged[
            np.argsort(-kkt_violations[unconverged], kind="stable")
        ]:
            rows = rows_by_feature[feature]
            probs = sigmoid(logits[rows])
            hessian = counts[rows] @ (probs * (1 - probs)) + 1e-9
            unpenalised = (
                weights[feature]
                + (positives[rows].sum() - counts[rows] @ probs) / hessian
            )
            soft_thresholded = math.copysign(
                max(abs(unpenalised) - penalties[feature] / hessian, 0), unpenalised
            )
            step = min(max(soft_thresholded - weights[feature], -1), 1)
            weights[feature] += step
            logits[rows] += step
    return float(weights[0]), weights[1:]


def _generate_boosted_rules(
    features: FeatureValues,
    labels: np.ndarray,
    prior: float,
    trees: int,
    depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Yield a rule per non-root node of gradient-boosted trees, each fitted on a row sample and half the features."""
    rng = np.random.default_rng(seed)
    logits = np.full(len(labels), prior)
    for _ in range(trees):
        probs = sigmoid(logits)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        feature_names = rng.permutation(sorted(features))[
            : math.ceil(len(features) / 2)
        ].tolist()
        nodes = [
            (
                Rule(),
                rng.permutation(len(labels))[
                    : min(_ROWS_PER_TREE, math.ceil(0.8 * len(labels)))
                ],
                depth,
            )
        ]
        while nodes:
            rule, rows, remaining_depth = nodes.pop()
            split = (
                _find_best_split(features, feature_names, rows, residuals, hessians)
                if remaining_depth
                else None
            )
            if split:
                for above in (False, True):
                    child = rule.narrowed(Condition(split[0], above, split[1]))
                    nodes.append(
                        (
                            child,
                            rows[(features[split[0]][rows] > split[1]) == above],
                            remaining_depth - 1,
                        )
                    )
                    yield child
            elif rule.conditions:
                logits[rule.holds(features)] += (
                    _SHRINKAGE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )


def _find_best_split(
    features: FeatureValues,
    feature_names: Sequence[str],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[str, float] | None:
    """Return the feature and threshold with the highest gain. Thresholds are midpoints between adjacent values."""
    best_split, best_gain = None, 1e-3
    for name in feature_names:
        sorted_rows = rows[np.argsort(features[name][rows], kind="stable")]
        sorted_vals = features[name][sorted_rows]
        cum_resid = np.cumsum(residuals[sorted_rows])
        cum_hess = np.cumsum(hessians[sorted_rows])
        gains = cum_resid**2 / (cum_hess + 1) + (cum_resid[-1] - cum_resid) ** 2 / (
            cum_hess[-1] - cum_hess + 1
        )
        gains = np.where(
            np.diff(sorted_vals, append=sorted_vals[-1]) > 0, gains - gains[-1], 0
        )
        idx = gains.argmax()
        if gains[idx] > best_gain:
            midpoint = min(
                (sorted_vals[idx] + sorted_vals[idx + 1]) / 2,
                np.nextafter(sorted_vals[idx + 1], -np.inf),
            )
            best_split = (name, float(midpoint))
            best_gain = gains[idx]
    return best_split


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns pairwise to keep the expression tree shallow, even with many terms."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
