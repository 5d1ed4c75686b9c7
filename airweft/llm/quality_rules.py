"""Quality filters with cutoffs calibrated to bound the false rejection rate on good documents.

Labelled texts are split in two by text hash, so duplicates land in the same split and count once.
The proposal split yields a grid of increasingly strict cutoff levels. On the calibration split,
each stratum advances through the levels as long as an exact binomial test shows that the combined
rules reject few enough of its good documents. Fixed-sequence testing needs no correction across
levels, and a Bonferroni correction covers the strata. This is the Learn-then-Test procedure
(Angelopoulos et al., 2021). All labelled rows are used, aggregated into histograms.

Every row gets a verdict, including those with a null or duplicate ``doc_id``. Null and empty texts
fail the base rules, long texts are not truncated, a value equal to its cutoff passes, and null is
treated as a regular stratum. Strata with too few good labels for the guarantee use only the base
rules. Other columns are ignored, and empty input produces an empty result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    ceil,
    col,
    expr,
    get,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from airweft.llm.statistics import ratio_metric, compute_text_statistics
from airweft.llm.tables import join_lookup
from airweft.session import materialize

BASE_COUNTS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
FAILS_BASE_RULES = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
GRID_RESOLUTION = 500
NUM_CUTOFF_LEVELS = 20
CERTIFICATE_SCHEMA = (
    "stratum string, rung int, n_good long, n_rejected long, p_value double"
)

CutoffGrid = dict[str, list[int]]


@dataclass(frozen=True)
class RiskControlConfig:
    """With probability ``confidence``, no stratum rejects more than ``max_false_rejection`` of its
    good texts that pass the base rules. ``rules`` names ratio metrics for which higher is worse.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    rules: Sequence[str] = (
        "symbol_share",
        "capital_share",
        "digit_share",
        "exclamation_share",
        "doubled_word_share",
        "repeat_word_share",
        "dup_line_share",
    )

    def __post_init__(self):
        if not (
            0 < self.max_false_rejection < 1 and 0 < self.confidence < 1 and self.rules
        ):
            raise ValueError(
                "Give at least one rule, and a risk and confidence between 0 and 1."
            )


@dataclass(frozen=True)
class ScreeningResult:
    """Per-row ``verdicts``, and per-stratum ``certificates`` with the calibrated ``cutoffs``."""

    verdicts: DataFrame
    certificates: DataFrame


def screen_documents(
    docs_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    control: RiskControlConfig = RiskControlConfig(),
) -> ScreeningResult:
    """Calibrate cutoffs for each value of the ``stratum`` column and apply them.

    ``labels`` has ``doc_id`` and ``label``, which is 1 for good documents. The verdicts contain
    ``doc_id``, the ``BASE_COUNTS``, ``base_failed``, ``kept`` and the calibrated ``failed_rules``.
    """
    extra_columns = col(stratum).cast("string").alias("stratum"), xxhash64(
        "text"
    ).alias("text_hash")
    metrics_df = materialize(
        compute_text_statistics(docs_df, *extra_columns)
    ).withColumns(
        {"base_failed": expr(FAILS_BASE_RULES)}
        | {rule: ceil(ratio_metric(rule) * GRID_RESOLUTION) for rule in control.rules}
    )
    labelled_df = metrics_df.filter("NOT base_failed").join(labels, "doc_id")
    labelled_df = labelled_df.select(
        "stratum", "text_hash", "label", *control.rules
    ).distinct()
    in_proposal_split = pmod("text_hash", lit(2)) == 0
    grid = _propose_ladder(labelled_df.filter(in_proposal_split), control.rules)
    certificates_df = _certify_cutoffs(
        labelled_df.filter(~in_proposal_split).filter("label = 1"), grid, control
    )

    failed_rules = [
        when(_first_rejecting_level(rule, grid) <= col("rung"), rule) for rule in grid
    ]
    verdicts_df = join_lookup(
        metrics_df, certificates_df.select("stratum", "rung"), "stratum"
    )
    verdicts_df = verdicts_df.withColumn(
        "failed_rules", array_compact(array(*failed_rules))
    ).selectExpr(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        "NOT base_failed AND size(failed_rules) = 0 AS kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )
    cutoffs = [
        (get(lit(values), "rung") / GRID_RESOLUTION).alias(rule)
        for rule, values in grid.items()
    ]
    return ScreeningResult(
        verdicts_df, certificates_df.withColumn("cutoffs", struct(*cutoffs))
    )


def binomial_cdf(successes: int, trials: int, probability: float) -> float:
    """Return P(X <= ``successes``), summing every term that is representable as a double."""
    mean = trials * probability
    half_width = 40 * math.sqrt(trials * probability) + 400
    k_min = max(0, min(successes, int(mean - half_width)))
    counts = np.arange(k_min, min(successes, int(mean + half_width)))
    log_odds = math.log(probability) - math.log1p(-probability)
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(k_min + 1)
        - math.lgamma(trials - k_min + 1)
    )
    log_first_term = (
        log_coefficient + k_min * log_odds + trials * math.log1p(-probability)
    )
    log_ratios = np.log((trials - counts) / (counts + 1)) + log_odds
    return min(
        1.0, float(np.exp(np.cumsum(np.append(log_first_term, log_ratios))).sum())
    )


def _propose_ladder(labelled_df: DataFrame, rules: Sequence[str]) -> CutoffGrid:
    """Return each rule's cutoff at every level, in grid units. Level 0 rejects nothing."""
    grouped = labelled_df.unpivot("label", list(rules), "rule", "step").groupBy(
        "rule", "label", "step"
    )
    histograms = {rule: np.zeros((2, GRID_RESOLUTION + 1), np.int64) for rule in rules}
    for rule, label, bin_index, count in grouped.count().collect():
        histograms[rule][label, bin_index] = count
    return {rule: _candidate_cutoffs(*histograms[rule]) for rule in rules}


def _candidate_cutoffs(bad: np.ndarray, good: np.ndarray) -> list[int]:
    """Return cutoffs evenly spaced by rows rejected, ending at the one with the fewest errors."""
    errors = np.cumsum(bad) + good.sum() - np.cumsum(good)
    best = np.flatnonzero(errors == errors.min())
    strictest = (
        GRID_RESOLUTION if best[-1] == GRID_RESOLUTION else int(best[len(best) // 2])
    )
    rejected = (bad + good).sum() - np.cumsum(bad + good)
    rejection_limits = (
        rejected[strictest] * np.arange(1, NUM_CUTOFF_LEVELS) // NUM_CUTOFF_LEVELS
    )
    intermediate = [
        max(strictest, int(np.argmax(rejected <= limit))) for limit in rejection_limits
    ]
    return [GRID_RESOLUTION, *intermediate, strictest]


def _first_rejecting_level(rule: str, grid: CutoffGrid) -> Column:
    """Return the lowest level at which a rule rejects a row, or one past the last if it never does."""
    cutoffs = ", ".join(map(str, grid[rule]))
    return expr(f"size(filter(array({cutoffs}), cutoff -> {rule} <= cutoff))")


def _certify_cutoffs(
    good: DataFrame, grid: CutoffGrid, control: RiskControlConfig
) -> DataFrame:
    """Return each stratum's last level (``rung``) before a test fails, with its counts and p-value."""
    first_rejecting_level = array_min(
        array(*(_first_rejecting_level(rule, grid) for rule in grid))
    )
    counts_df = materialize(
        good.groupBy("stratum", first_rejecting_level.alias("rejected_from")).count()
    )
    significance = (1 - control.confidence) / max(
        1, counts_df.select("stratum").distinct().count()
    )

    def select_level(stratum: pa.Table) -> pa.Table:
        first_levels = stratum["rejected_from"].to_numpy()
        rejected = np.bincount(
            first_levels, stratum["count"].to_numpy(), NUM_CUTOFF_LEVELS + 2
        ).cumsum()
        rejected = rejected.astype(np.int64).tolist()
        level = 0
        level_p_value = None
        while level < NUM_CUTOFF_LEVELS:
            p_value = binomial_cdf(
                rejected[level + 1], rejected[-1], control.max_false_rejection
            )
            if p_value > significance:
                break
            level, level_p_value = level + 1, p_value
        return pa.table(
            {
                "stratum": stratum["stratum"][:1],
                "rung": pa.array([level], pa.int32()),
                "n_good": [rejected[-1]],
                "n_rejected": [rejected[level]],
                "p_value": pa.array([level_p_value], pa.float64()),
            }
        )

    return materialize(
        counts_df.groupBy("stratum").applyInArrow(select_level, CERTIFICATE_SCHEMA)
    )
