"""Data quality and exploratory profiling: nulls, duplicates, distributions and correlations."""

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from airweft.functions.scalars import array, double, struct, text
from airweft.operators.frames import (
    with_expressions,
    project,
    explode_structs,
    aggregate_by,
)
from airweft.operators.quantiles import site_quantiles, with_site_quantiles
from airweft.operators.series import with_site_aggregates
from airweft.schemas import COVARIATES, MEASURE_COLUMNS

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5000
# Prevents floating-point error from pushing a value across an IQR fence or bin edge.
_TOLERANCE = double(1e-9)
_SUMMARY_COLUMNS = (
    "n_values",
    "mean_value",
    "std_dev",
    "min_value",
    *QUARTILES,
    "max_value",
)


def null_profile(
    df: DataFrame,
    measures: Sequence[str] = MEASURE_COLUMNS,
    by: Sequence[str] = ("site_id",),
    only_gaps: bool = False,
) -> DataFrame:
    """Count null and non-null values per group and measure."""
    counts_df = _aggregate_per_measure(
        df,
        by,
        measures,
        lambda name: {
            "n_missing": f"count(*) - count({name})",
            "n_valid": f"count({name})",
        },
    )
    profile_df = with_expressions(
        counts_df, missing_percent="try_divide(100D * n_missing, n_missing + n_valid)"
    )
    return profile_df.filter("n_missing > 0") if only_gaps else profile_df


def coverage(df: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Return the row count and the first and last timestamp per group."""
    return aggregate_by(
        df, by, n_rows="count(*)", first_ts="min(ts)", last_ts="max(ts)"
    )


def duplicate_counts(
    df: DataFrame, key_columns: Sequence[str] | None = None
) -> DataFrame:
    """Count total rows and exact duplicate rows per site.

    If a subset of columns determines all the others, pass it as ``key_columns`` to avoid reading
    and shuffling the rest.
    """
    distinct_df = aggregate_by(df, key_columns or df.columns, _copies="count(*)")
    return aggregate_by(
        distinct_df, ["site_id"], n_rows="sum(_copies)", n_duplicates="sum(_copies - 1)"
    )


def describe(df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per site and measure."""
    moments_df = aggregate_by(
        df,
        ["site_id"],
        **{name: struct(**_summary_aggregates(name)) for name in measures},
    )
    wide_df = moments_df.join(
        site_quantiles(df, measures, list(QUARTILES.values())), "site_id"
    )
    long_df = explode_structs(
        wide_df,
        ["site_id"],
        (
            struct(measure=text(name), moments=name, quartiles=f"{name}_quantiles")
            for name in measures
        ),
    )
    summary_df = project(
        long_df, "site_id", "measure", "moments.*", **_quartile_columns("quartiles")
    )
    return summary_df.selectExpr("site_id", "measure", *_SUMMARY_COLUMNS)


def describe_approx(
    df: DataFrame, column: str, by: Sequence[str] = ("site_id",)
) -> DataFrame:
    """Compute the ``describe`` statistics for one column in one pass, with approximate quartiles.

    Quantile sketches are built and merged map-side, so large groups do not cause skew.
    """
    quartiles_expr = (
        f"percentile_approx({column}, {array(QUARTILES.values())}, {SKETCH_ACCURACY})"
    )
    non_null_df = df.filter(f"{column} IS NOT NULL")
    summary_df = aggregate_by(
        non_null_df, by, **_summary_aggregates(column), quartiles=quartiles_expr
    )
    return with_expressions(summary_df, **_quartile_columns("quartiles")).selectExpr(
        *by, *_SUMMARY_COLUMNS
    )


def iqr_profile(df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS) -> DataFrame:
    """Compute exact quartiles, box plot whiskers and outlier counts per site and measure."""
    measure_structs = (
        struct(
            place=i, value=name, q1=f"{name}_quantiles[0]", q3=f"{name}_quantiles[1]"
        )
        for i, name in enumerate(measures)
    )
    values_df = explode_structs(
        with_site_quantiles(df, measures, [0.25, 0.75]), ["site_id"], measure_structs
    )
    is_low_outlier, is_high_outlier = _outlier_conditions("value", "q1", "q3")
    stats_df = aggregate_by(
        values_df.filter("value IS NOT NULL"),
        ["site_id", "place"],
        q1="max(q1)",
        q3="max(q3)",
        iqr="max(q3) - max(q1)",
        whisker_low=f"min(if({is_low_outlier}, NULL, value))",
        whisker_high=f"max(if({is_high_outlier}, NULL, value))",
        n_low=f"count_if({is_low_outlier})",
        n_high=f"count_if({is_high_outlier})",
    )
    named_df = with_expressions(stats_df, place=f"{array(map(text, measures))}[place]")
    return named_df.withColumnRenamed("place", "measure")


def pooled_iqr_approx(
    df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Compute approximate global quartiles per measure and exact outlier counts based on them.

    The quartiles are collected in a separate job first, because recomputing a sketch may give
    different values.
    """
    quartile_exprs = {
        name: f"percentile_approx({name}, array(0.25, 0.75), {SKETCH_ACCURACY})"
        for name in measures
    }
    quartiles = aggregate_by(df, [], **quartile_exprs).first()

    def build_aggregates(name: str) -> dict[str, str]:
        q1, q3 = map(double, quartiles[name] or (0, 0))
        is_low_outlier, is_high_outlier = _outlier_conditions(name, q1, q3)
        return {
            "n_values": f"count({name})",
            "q1": q1,
            "q3": q3,
            "iqr": f"{q3} - {q1}",
            "n_low": f"count_if({is_low_outlier})",
            "n_high": f"count_if({is_high_outlier})",
        }

    return _aggregate_per_measure(df, [], measures, build_aggregates).filter(
        "n_values > 0"
    )


def histogram(df: DataFrame, column: str, bins: int = 60) -> DataFrame:
    """Compute a histogram per site, with equal-width bins from its minimum to its maximum.

    Empty bins are included, and the last bin includes its upper edge. If all values are equal, the
    bins span a range of width one centered on that value.
    """
    values_df = project(
        df.filter(f"{column} IS NOT NULL"), "site_id", "ts", value=column
    )
    padding_expr = "if(lowest = highest, 0.5D, 0D)"
    bounds_df = with_expressions(
        with_site_aggregates(values_df, lowest="min(value)", highest="max(value)"),
        low=f"lowest - {padding_expr}",
        high=f"highest + {padding_expr}",
    )
    bin_index_expr = (
        f"floor(try_divide({bins} * (value - low), high - low) + {_TOLERANCE})"
    )
    group_columns = ["site_id", "low", "high"]
    counts_df = aggregate_by(
        with_expressions(bounds_df, bin=f"int(least({bin_index_expr}, {bins - 1}))"),
        [*group_columns, "bin"],
        n="count(*)",
    )
    all_bins_df = with_expressions(
        aggregate_by(
            counts_df,
            group_columns,
            counts="map_from_entries(collect_list(struct(bin, n)))",
        ),
        bin_number=f"explode(sequence(0, {bins - 1}))",
    )
    return project(
        all_bins_df,
        "site_id",
        "bin_number",
        bin_low=f"low + bin_number * (high - low) / {bins}",
        bin_high=f"low + (bin_number + 1) * (high - low) / {bins}",
        n_values="coalesce(try_element_at(counts, bin_number), 0)",
    )


def seasonal_profile(df: DataFrame, column: str) -> DataFrame:
    """Compute a column's count and mean per site, by hour of day and separately by month."""
    period_structs = (
        struct(period=text(period), period_value=f"{period}(ts)")
        for period in ("hour", "month")
    )
    return aggregate_by(
        explode_structs(df, ["site_id", column], period_structs),
        ["site_id", "period", "period_value"],
        n_values=f"count({column})",
        mean_value=f"avg({column})",
    )


def correlation_matrix(
    df: DataFrame, measures: Sequence[str] = ("ground_pm25", *COVARIATES)
) -> DataFrame:
    """Compute the Pearson correlation per site and measure pair, over rows where both are non-null.

    The result is null if either measure is constant. This is checked by comparing min and max,
    because a variance merged from several tasks may not be exactly zero.
    """
    pairs = list(combinations(measures, 2))
    pair_structs = (
        struct(pair=i, x=f"if({b} IS NULL, NULL, {a})", y=f"if({a} IS NULL, NULL, {b})")
        for i, (a, b) in enumerate(pairs)
    )
    pearson_expr = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    correlations_df = aggregate_by(
        explode_structs(df, ["site_id"], pair_structs),
        ["site_id", "pair"],
        n_pairs="count(x)",
        correlation=f"if(min(x) < max(x) AND min(y) < max(y), {pearson_expr}, NULL)",
    )
    return project(
        correlations_df,
        "site_id",
        measure_a=f"{array(text(a) for a, _ in pairs)}[pair]",
        measure_b=f"{array(text(b) for _, b in pairs)}[pair]",
        n_pairs="n_pairs",
        correlation="correlation",
    )


def _aggregate_per_measure(
    df: DataFrame,
    by: Sequence[str],
    measures: Sequence[str],
    build_aggregates: Callable[[str], dict[str, str]],
) -> DataFrame:
    """Aggregate all measures in one pass, then unpivot to one row per group and measure."""
    entries_expr = array(
        struct(measure=text(name), **build_aggregates(name)) for name in measures
    )
    return aggregate_by(df, by, _entries=entries_expr).selectExpr(
        *by, "inline(_entries)"
    )


def _summary_aggregates(column: str) -> dict[str, str]:
    return {
        "n_values": f"count({column})",
        "mean_value": f"avg({column})",
        "std_dev": f"stddev_samp({column})",
        "min_value": f"min({column})",
        "max_value": f"max({column})",
    }


def _quartile_columns(array_column: str) -> dict[str, str]:
    return {name: f"{array_column}[{i}]" for i, name in enumerate(QUARTILES)}


def _outlier_conditions(value: str, q1: str, q3: str) -> tuple[str, str]:
    """Return SQL predicates for a value below the lower IQR fence and above the upper one."""
    margin = f"1.5D * ({q3} - {q1})"
    return (
        f"({value} < {q1} - {margin} - {_TOLERANCE})",
        f"({value} > {q3} + {margin} + {_TOLERANCE})",
    )
