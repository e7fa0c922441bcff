"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995).

Each rule is grown one condition at a time on two thirds of the rows, then pruned to the length that scores
best on the remaining third. The rows it covers are removed before the next rule is learned.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", np.ndarray, Column)

_PRUNING_FOLDS = 3
_MIN_COVERED = 2


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def test(self, features: Mapping[str, Values]) -> Values:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        return (
            features[self.feature] > self.threshold
            if self.above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions and the label it predicts."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def test(self, features: Mapping[str, Values]) -> Values:
        """Return whether each row satisfies all conditions."""
        return reduce(and_, (condition.test(features) for condition in self.conditions))

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """A classifier that predicts the label of the first matching rule, or ``default`` if none matches."""

    rules: tuple[Rule, ...]
    default: bool

    def verdict(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted label as a single CASE WHEN expression."""
        return self._first_match(
            features, [rule.verdict for rule in self.rules], F.lit(self.default)
        )

    def reason(self, features: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule, or null if the default applies."""
        return self._first_match(
            features, [str(rule) for rule in self.rules], F.lit(None).cast("string")
        )

    def _first_match(
        self,
        features: Mapping[str, Column],
        outcomes: Sequence[bool | str],
        otherwise: Column,
    ) -> Column:
        case_expr = F.when(F.lit(False), otherwise)
        for rule, outcome in zip(self.rules, outcomes, strict=True):
            case_expr = case_expr.when(rule.test(features), outcome)
        return case_expr.otherwise(otherwise)

    def __str__(self) -> str:
        """Render the decision list as a SQL expression over columns named after the features."""
        branches = "".join(
            f"  WHEN {rule} THEN {rule.verdict}\n" for rule in self.rules
        )
        return (
            f"CASE\n{branches}  ELSE {self.default}\nEND"
            if branches
            else str(self.default)
        )


def learn_decision_list(
    features: Mapping[str, np.ndarray], labels: np.ndarray
) -> DecisionList:
    """Learn rules for the minority class until a new rule no longer improves on the default.

    Rows must be in random order and features must not contain NaN. Empty input gives a default of true.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_target, rules = labels != default, []
    while rule := _learn_next_rule(features, is_target, not default):
        rules.append(rule)
        uncovered = ~rule.test(features)
        features = _select_rows(features, uncovered)
        is_target = is_target[uncovered]
    return DecisionList(tuple(rules), default)


def _select_rows(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _learn_next_rule(
    features: Mapping[str, np.ndarray], is_target: np.ndarray, verdict: bool
) -> Rule | None:
    """Try each fold as the pruning set and return the first significant rule, or None."""
    rank_in_class = np.where(is_target, np.cumsum(is_target), np.cumsum(~is_target))
    for fold in range(_PRUNING_FOLDS):
        prune_mask = rank_in_class % _PRUNING_FOLDS == fold
        unpruned = _grow_rule(
            _select_rows(features, ~prune_mask), is_target[~prune_mask]
        )
        if conditions := _prune_rule(
            unpruned, _select_rows(features, prune_mask), is_target[prune_mask]
        ):
            rule = Rule(conditions, verdict)
            covered = is_target[rule.test(features)]
            # The margin over the other class must exceed what a rule with this coverage would get by chance.
            if 2 * covered.sum() - len(covered) >= max(
                _MIN_COVERED, 2 * np.sqrt(len(covered))
            ):
                return rule
    return None


def _grow_rule(
    features: Mapping[str, np.ndarray], is_target: np.ndarray
) -> list[Condition]:
    conditions = []
    while is_target.any() and not is_target.all():
        gain, condition = max(
            (
                _find_best_split(name, values, is_target)
                for name, values in features.items()
            ),
            key=_get_split_gain,
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.test(features)
        features, is_target = _select_rows(features, covered), is_target[covered]
    return conditions


def _get_split_gain(cut: tuple[float, Condition | None]) -> float:
    return cut[0]


def _find_best_split(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL information gain for a feature and the condition that achieves it."""
    order = np.argsort(values)
    values = values[order]
    target_cumsum = np.cumsum(is_target[order])
    splits = np.flatnonzero(values[:-1] < values[1:])
    if not len(splits):
        return 0.0, None
    hits = np.stack([target_cumsum[splits], target_cumsum[-1] - target_cumsum[splits]])
    coverage = np.stack([splits + 1, len(values) - splits - 1])
    gains = np.where(
        hits >= _MIN_COVERED,
        hits * np.log2(np.maximum(hits, 1) / coverage / is_target.mean()),
        0.0,
    )
    above, best = np.unravel_index(gains.argmax(), gains.shape)
    threshold = _round_between(
        float(values[splits[best]]), float(values[splits[best] + 1])
    )
    return float(gains[above, best]), Condition(feature, bool(above), threshold)


def _round_between(low: float, high: float) -> float:
    """Return the shortest decimal near the midpoint of ``low`` and ``high``, to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (round(midpoint, digits) for digits in range(17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) < (high - low) / 8 and value < high
        ),
        low,
    )


def _prune_rule(
    conditions: Sequence[Condition],
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
) -> tuple[Condition, ...]:
    """Return the shortest prefix with the lowest pruning-set error, dropping conditions implied by later ones."""
    covered = np.ones(len(is_target), bool)
    margins = [0]
    for condition in conditions:
        covered &= condition.test(features)
        margins.append(2 * is_target[covered].sum() - covered.sum())
    tightest = {
        (condition.feature, condition.above): condition
        for condition in conditions[: np.argmax(margins)]
    }
    return tuple(tightest.values())
