"""Per-site time series operations that stay exact and parallel under data skew.

All operators use the window partitioning defined by ``layout``, so chained calls share one shuffle
and one sort. Long series are split into blocks; the small amount of state needed across block
boundaries is aggregated to one row per block and joined back.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from airweft.operators.frames import with_expressions, keep_last, project, aggregate_by
from airweft.operators.layout import Layout, get_layout, compute_layout
from airweft.schemas import KEY_COLUMNS

# Broadcast size threshold for tables with a few rows per site.
MAX_BROADCAST_SETTING = "spark.airweft.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 128 << 20

# Conservative estimates of broadcast hash table memory usage.
_BYTES_PER_KEY, _BYTES_PER_NUMBER = 48, 16

_FULL_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_CUMULATIVE_FRAME = "ROWS UNBOUNDED PRECEDING"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_BLOCK_WINDOW = "PARTITION BY site_id ORDER BY _block"


def as_series(df: DataFrame, order: str | None = None) -> DataFrame:
    """Deduplicate by site and timestamp, partitioning and sorting for this module's operators.

    Keeps the row with the highest ``order``; without ``order``, duplicates are assumed identical.
    Heavily duplicated input is deduplicated map-side before the shuffle.
    """
    layout = compute_layout(df)
    if layout.crowded:
        df = (
            keep_last(df, KEY_COLUMNS, order)
            if order
            else df.dropDuplicates(list(KEY_COLUMNS))
        )
        layout = compute_layout(df)
    tiebreakers = [order] if order else []
    sorted_df = (
        layout.mark(df)
        .repartition(*map(expr, layout.pieces))
        .sortWithinPartitions(*map(expr, [*layout.pieces, "ts", *tiebreakers]))
    )
    with_next_ts = with_expressions(
        sorted_df,
        _next_ts=f"lead(ts) OVER ({', '.join([layout.window, *tiebreakers])})",
    )
    return with_next_ts.filter("NOT _next_ts <=> ts").drop("_next_ts")


def fill_gaps(df: DataFrame, columns: Sequence[str], default: str = "0D") -> DataFrame:
    """Forward-fill, then backward-fill nulls per site, falling back to ``default``.

    Only leading nulls remain after the forward fill, and they take the first non-null value of the
    series. A single sort order therefore covers both directions.
    """
    layout = get_layout(df)
    df = layout.mark(df)
    over_cumulative = f"OVER ({layout.window} {_CUMULATIVE_FRAME})"
    over_full = f"OVER ({layout.window} {_FULL_FRAME})"
    filled_df = with_expressions(
        df,
        **{name: f"last({name}, true) {over_cumulative}" for name in columns},
        **{f"_first_{name}": f"first({name}, true) {over_full}" for name in columns},
    )
    if layout.long_sites:
        filled_df = with_expressions(
            _with_block_context(filled_df, df, layout, *_block_fill_exprs(columns)),
            **{name: f"coalesce({name}, _carried_{name})" for name in columns},
        )
    fallback_exprs = {
        name: f"coalesce({name}, _first_{name}, {default})" for name in columns
    }
    return with_expressions(filled_df, **fallback_exprs).selectExpr(*df.columns)


class Shift(NamedTuple):
    """A column shifted by a row offset: positive for a lead, negative for a lag."""

    column: str
    rows: int

    @property
    def name(self) -> str:
        """Name of the temporary column holding the shifted value."""
        return (
            f"_{self.column}_{'after' if self.rows > 0 else 'before'}_{abs(self.rows)}"
        )


@dataclass(frozen=True)
class RowWindow:
    """A SQL expression over neighbouring rows, with the shifts it depends on."""

    sql: str
    shifts: tuple[Shift, ...] = ()

    def otherwise(self, fallback: str) -> "RowWindow":
        """Return a copy that replaces null results with ``fallback``."""
        return replace(self, sql=f"coalesce({self.sql}, {fallback})")


# The 1-based row number within a series, and the row count of that series.
POSITION = RowWindow("_position")
LENGTH = RowWindow("_length")


def lead(column: str, offset: int) -> RowWindow:
    """Return the value ``offset`` rows after the current row, regardless of time gaps."""
    shift = Shift(column, offset)
    return RowWindow(shift.name, (shift,)) if offset else RowWindow(column)


def lag(column: str, offset: int = 1) -> RowWindow:
    """Return the value ``offset`` rows before the current row, regardless of time gaps."""
    return lead(column, -offset)


def change_rate(column: str, delay: int = 1) -> RowWindow:
    """Return the first difference of ``column``, lagged by ``delay`` rows."""
    later = lag(column, delay)
    earlier = lag(column, delay + 1)
    return RowWindow(f"({later.sql} - {earlier.sql})", later.shifts + earlier.shifts)


def rolling_mean(column: str, min_lag: int, max_lag: int) -> RowWindow:
    """Return the mean of lags ``min_lag`` through ``max_lag``, or null if any of them is null."""
    terms = [lag(column, offset) for offset in range(max_lag, min_lag - 1, -1)]
    shifts = tuple(shift for term in terms for shift in term.shifts)
    return RowWindow(
        f"(({' + '.join(term.sql for term in terms)}) / {len(terms)})", shifts
    )


def with_row_windows(df: DataFrame, /, **windows: RowWindow) -> DataFrame:
    """Add one column per named row window, evaluated over each site's time series."""
    layout = get_layout(df)
    shifts = sorted({shift for window in windows.values() for shift in window.shifts})
    df = layout.mark(df)
    shifted_df = with_expressions(
        df,
        **{
            shift.name: f"lead({shift.column}, {shift.rows}) OVER ({layout.window})"
            for shift in shifts
        },
        _position=f"bigint(row_number() OVER ({layout.window}))",
        _length=f"count(*) OVER ({layout.window} {_FULL_FRAME})",
    )
    if layout.long_sites:
        shifted_df = with_expressions(
            _with_block_context(shifted_df, df, layout, *_block_boundary_exprs(shifts)),
            **{shift.name: _cross_block_shift_expr(shift) for shift in shifts},
            _position="_position + coalesce(_rows_before, 0)",
            _length="coalesce(_rows_in_all, _length)",
        )
    result_df = with_expressions(
        shifted_df, **{name: window.sql for name, window in windows.items()}
    )
    return result_df.selectExpr(*dict.fromkeys([*df.columns, *windows]))


def with_site_aggregates(df: DataFrame, /, **aggregates: str) -> DataFrame:
    """Add one column per named aggregate expression, computed per site."""
    layout = get_layout(df)
    df = layout.mark(df)
    if layout.long_sites:
        return join_per_site(
            df, aggregate_by(df, ["site_id"], **aggregates), len(aggregates)
        )
    window_exprs = {
        name: f"{agg_expr} OVER (PARTITION BY site_id)"
        for name, agg_expr in aggregates.items()
    }
    return with_expressions(df, **window_exprs)


def join_per_site(
    df: DataFrame,
    lookup_df: DataFrame,
    numbers_per_site: int | None = None,
    on: Sequence[str] = ("site_id",),
    how: str = "inner",
) -> DataFrame:
    """Join time series to a lookup table with a few rows per site.

    ``numbers_per_site`` is an upper bound on the table's numeric values per site. If it is given
    and the size estimated from the site count is small enough, the table is broadcast. Otherwise
    a shuffle join is used, salting the join key for long series.
    """
    layout = get_layout(df)
    if numbers_per_site and fits_broadcast(
        df.sparkSession, layout.n_sites, numbers_per_site
    ):
        return df.join(broadcast(lookup_df), list(on), how)
    if not layout.long_sites:
        return df.join(lookup_df, list(on), how)
    n_salts_expr = f"if({layout.is_long}, {int(layout.most_blocks)}, 1)"
    salted_df = with_expressions(df, _salt=f"pmod(hash(ts), {n_salts_expr})")
    replicated_df = with_expressions(
        lookup_df, _salt=f"explode(sequence(0, {n_salts_expr} - 1))"
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def fits_broadcast(spark: SparkSession, n_sites: int, numbers_per_site: int) -> bool:
    """Return whether a per-site table's estimated size is within the broadcast threshold."""
    max_bytes = int(
        spark.conf.get(MAX_BROADCAST_SETTING, str(DEFAULT_MAX_BROADCAST_BYTES))
    )
    return (
        n_sites * (_BYTES_PER_KEY + _BYTES_PER_NUMBER * numbers_per_site) <= max_bytes
    )


def _with_block_context(
    target_df: DataFrame,
    source_df: DataFrame,
    layout: Layout,
    aggregates: dict[str, str],
    windows: dict[str, str],
) -> DataFrame:
    """Aggregate ``source_df`` by block, apply windows across blocks, and join to ``target_df``."""
    long_series_df = with_expressions(
        source_df.filter(layout.is_long), _block=layout.block
    )
    blocks_df = aggregate_by(long_series_df, ["site_id", "_block"], **aggregates)
    context_df = project(blocks_df, "site_id", "_block", **windows)
    return with_expressions(target_df, _block=layout.block).join(
        context_df, ["site_id", "_block"], "left"
    )


def _block_fill_exprs(columns: Sequence[str]) -> tuple[dict[str, str], dict[str, str]]:
    """Build expressions for each block's first and last non-null values and its fill value."""
    aggregates, windows = {}, {}
    for name in columns:
        ts_if_not_null = f"if({name} IS NULL, NULL, ts)"
        aggregates[f"_first_{name}"] = f"min_by({name}, {ts_if_not_null})"
        aggregates[f"_last_{name}"] = f"max_by({name}, {ts_if_not_null})"
        windows[f"_carried_{name}"] = f"""
            coalesce(last(_last_{name}, true) OVER ({_BLOCK_WINDOW} {_PRECEDING_FRAME}),
                     first(_first_{name}, true) OVER ({_BLOCK_WINDOW} {_FULL_FRAME}))"""
    return aggregates, windows


def _block_boundary_exprs(
    shifts: Sequence[Shift],
) -> tuple[dict[str, str], dict[str, str]]:
    """Build the per-block aggregates and cross-block window expressions needed for ``shifts``.

    The windows yield the preceding and total row counts, and arrays of the values just outside each
    block boundary, nearest first. Blocks are never empty, so n blocks contain at least n rows.
    """
    aggregates = {"_rows": "count(*)"}
    windows = {
        "_rows_before": f"sum(_rows) OVER ({_BLOCK_WINDOW} {_PRECEDING_FRAME})",
        "_rows_in_all": f"sum(_rows) OVER ({_BLOCK_WINDOW} {_FULL_FRAME})",
    }
    for shift in sorted(shifts, key=lambda shift: abs(shift.rows)):
        boundary_col = _boundary_column_name(shift)
        offset = abs(shift.rows)
        is_lead = shift.rows > 0
        values = f"sort_array(collect_list(struct(ts, {shift.column} AS value)), {is_lead}).value"
        aggregates[boundary_col] = f"slice({values}, 1, {offset})"
        frame = (
            "1 FOLLOWING AND {} FOLLOWING"
            if is_lead
            else "{} PRECEDING AND 1 PRECEDING"
        )
        blocks = f"collect_list({boundary_col}) OVER ({_BLOCK_WINDOW} ROWS BETWEEN {frame.format(offset)})"
        windows[boundary_col] = (
            f"slice(flatten({blocks if is_lead else f'reverse({blocks})'}), 1, {offset})"
        )
    return aggregates, windows


def _boundary_column_name(shift: Shift) -> str:
    return f"_{shift.column}_{'after' if shift.rows > 0 else 'before'}_block"


def _cross_block_shift_expr(shift: Shift) -> str:
    """Build SQL for a shifted value, using neighbouring blocks if the offset crosses a boundary."""
    rows_to_boundary = "_length - _position" if shift.rows > 0 else "_position - 1"
    rows_past_boundary = f"int({abs(shift.rows)} - ({rows_to_boundary}))"
    return f"if({rows_past_boundary} > 0, get({_boundary_column_name(shift)}, {rows_past_boundary} - 1), {shift.name})"
