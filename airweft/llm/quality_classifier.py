"""Score document quality with a small ensemble of weighted rules over text statistics.

Rules are learned from a bounded sample of labelled rows and compiled into one column expression.
Scores depend only on the text. Every row is scored, including those with a null or duplicate
``doc_id``. Null texts are treated as empty, long texts are not truncated, and other columns are
ignored. If the training data lacks either class, no rules are learned and every row is scored with
the smoothed positive rate.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from airweft.llm.labelled import seeded_sample
from airweft.llm.rule_fit import (
    Condition,
    Rule,
    generate_candidate_rules,
    evaluate_rule,
    fit_lasso_logistic,
)
from airweft.llm.statistics import RATIO_METRICS, ratio_metric
from airweft.models.shipping import to_matrix

FEATURES = ("n_words", *RATIO_METRICS)


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model: the log-odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Return the probability of label 1 as a column over ``compute_text_statistics`` output."""
        terms = [lit(self.intercept)] + [
            when(
                reduce(operator.and_, map(_condition_to_column, rule)), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum(terms)))

    def describe(self) -> list[str]:
        """Return one line per rule, sorted by descending absolute weight."""
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.2f} if {' and '.join(map(_format_condition, rule))}"
            for rule, weight in rules
        ]


def fit_rule_ensemble(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    max_rows: int = 20_000,
    trees: int = 40,
    depth: int = 3,
    penalty: float = 1e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``max_rows`` labelled rows of ``compute_text_statistics`` output.

    Candidate rules are the decision paths of ``trees`` boosted trees. Each rule's L1 penalty is
    ``penalty`` times its number of conditions, which favors the shorter of two equivalent rules.
    """
    examples_df = statistics_df.join(labels_df, "doc_id").select(
        "doc_id", "label", *(_feature_column(name).alias(name) for name in FEATURES)
    )
    sample = seeded_sample(examples_df, max_rows, seed).toArrow().sort_by("draw")
    features = to_matrix(sample[name] for name in FEATURES)
    targets = sample["label"].to_numpy()
    num_positive = np.count_nonzero(targets)
    num_negative = np.count_nonzero(targets == 0)
    rules = (
        generate_candidate_rules(features, targets, trees, depth, seed)
        if num_positive and num_negative
        else []
    )
    if not rules:
        return RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)), {})
    rule_matches = np.column_stack([evaluate_rule(rule, features) for rule in rules])
    intercept, weights = fit_lasso_logistic(
        rule_matches, targets, penalty * np.array(list(map(len, rules)))
    )
    return RuleEnsemble(
        intercept, {rule: w for rule, w in zip(rules, weights.tolist()) if w}
    )


def _feature_column(name: str) -> Column:
    return ratio_metric(name) if name in RATIO_METRICS else col(name)


def _condition_to_column(condition: Condition) -> Column:
    value = _feature_column(FEATURES[condition.feature])
    return (
        value > condition.threshold if condition.above else value <= condition.threshold
    )


def _format_condition(condition: Condition) -> str:
    comparison = ">" if condition.above else "<="
    return f"{FEATURES[condition.feature]} {comparison} {condition.threshold:.4g}"


def _balanced_sum(terms: list[Column]) -> Column:
    """Sum columns as a balanced tree to keep the expression shallow enough for Spark's analyzer."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
