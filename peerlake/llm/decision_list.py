"""Learn decision lists by sequential covering and compile them to Spark ``CASE WHEN`` expressions.

Each rule is grown one threshold at a time on two thirds of the rows not covered by earlier rules,
then pruned to the length that performs best on the held-out third (Fürnkranz and Widmer,
"Incremental Reduced Error Pruning", 1994).
"""

from collections.abc import Mapping
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition. ``statistics`` maps names to pandas or Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


class Rule(NamedTuple):
    conditions: tuple[Condition, ...]

    def holds(self, statistics):
        return reduce(
            and_, (condition.holds(statistics) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_matching_rule(rules: list[Rule], statistics: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` that returns the first matching rule's text, or null if none match."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(
    samples: pd.DataFrame,
    statistics: list[str],
    min_support: int = 2,
    min_precision: float = 0.7,
) -> list[Rule]:
    """Learn ordered rules that predict a true ``target``, using ``weight`` as the sample weight.

    Training stops at the first rule that covers fewer than ``min_support`` positive samples, or
    whose precision is below ``min_precision`` on either all covered samples or the held-out ones.
    """
    rules = []
    while samples["target"].any():
        is_holdout = samples.groupby("target").cumcount() % 3 == 2
        if not (conditions := _grow_rule(samples[~is_holdout], statistics)):
            break
        rule = _prune_rule(conditions, samples[is_holdout])
        covered = rule.holds(samples)
        precision = min(
            _weighted_precision(samples[covered]),
            _weighted_precision(samples[covered & is_holdout]),
        )
        if samples["target"][covered].sum() < min_support or precision < min_precision:
            break
        rules.append(rule)
        samples = samples[~covered]
    return rules


def _weighted_precision(samples: pd.DataFrame) -> float:
    return (
        np.average(samples["target"], weights=samples["weight"])
        if len(samples)
        else 1.0
    )


def _grow_rule(samples: pd.DataFrame, statistics: list[str]) -> list[Condition]:
    conditions = []
    while not samples["target"].all():
        splits = [
            split for name in statistics for split in _find_best_splits(samples, name)
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        samples = samples[condition.holds(samples)]
    return conditions


def _find_best_splits(
    samples: pd.DataFrame, statistic: str
) -> list[tuple[float, float, Condition]]:
    """Return (information gain, relative margin, condition) for the best split per direction."""
    values, value_indices = np.unique(samples[statistic], return_inverse=True)
    if len(values) < 2:
        return []
    cum_positive = np.bincount(
        value_indices, samples["weight"] * samples["target"]
    ).cumsum()
    cum_total = np.bincount(value_indices, samples["weight"]).cumsum()
    splits = []
    for above in (False, True):
        positive, total = (
            sums[-1] - sums[:-1] if above else sums[:-1]
            for sums in (cum_positive, cum_total)
        )
        gains = positive * np.log2(
            (positive + 1e-12) / total * cum_total[-1] / cum_positive[-1]
        )
        low, high = values[gains.argmax() :][:2]
        condition = Condition(statistic, above, float(low + high) / 2)
        splits.append((round(gains.max(), 6), (high - low) / np.ptp(values), condition))
    return splits


def _prune_rule(conditions: list[Condition], holdout: pd.DataFrame) -> Rule:
    """Return the shortest prefix of ``conditions`` that minimises weighted error on ``holdout``."""
    signed_weights = holdout["weight"].where(holdout["target"], -holdout["weight"])
    candidates = (
        Rule(tuple(conditions[: size + 1])) for size in range(len(conditions))
    )
    return max(candidates, key=lambda rule: signed_weights[rule.holds(holdout)].sum())
