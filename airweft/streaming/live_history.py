"""The unimputed history table into which the feature and forecast streams upsert live rows."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from airweft.functions.times import add_hours
from airweft.operators.cleaning import conform_schema
from airweft.operators.frames import (
    with_expressions,
    keep_last,
    project,
    aggregate_by,
    union_all,
)
from airweft.operators.layout import compute_layout
from airweft.operators.series import lag, with_row_windows
from airweft.schemas import FILLED_MEASURE_COLUMNS, HISTORY_SCHEMA, KEY_COLUMNS
from airweft.session import checkpoint, run_concurrently
from airweft.sinks.keyed_table import KeyedTable
from airweft.streaming.scopes import SinceScope, build_since_scope

_LOOKBACK_HOURS = 24
_TRACKED_MEASURES = (*FILLED_MEASURE_COLUMNS, "aqi")
_STATE_COLUMNS = (
    "first_ts",
    "last_but_one_ts",
    *(
        f"{name}_{suffix}"
        for name in _TRACKED_MEASURES
        for suffix in ("last", "at", "ever")
    ),
)
_STATE_SCHEMA = (
    "site_id BIGINT, first_ts TIMESTAMP_NTZ, last_but_one_ts TIMESTAMP_NTZ"
    + "".join(
        f", {name}_last DOUBLE, {name}_at TIMESTAMP_NTZ, {name}_ever BOOLEAN"
        for name in _TRACKED_MEASURES
    )
)


def get_history_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the history table in ``table_dir``.

    Each key keeps its highest ``arrival_id``, so late, duplicate and replayed rows are safe.
    """
    schema = f"{HISTORY_SCHEMA}, arrival_id BIGINT"
    return KeyedTable(spark, table_dir, schema, KEY_COLUMNS, precedence="arrival_id")


def get_or_create_history_table(
    spark: SparkSession, table_dir: str, initial_df: DataFrame | None
) -> KeyedTable:
    """Return the history table, seeding a new one from ``initial_df``, which must have unique keys."""
    history_table = get_history_table(spark, table_dir)
    if initial_df is not None and not history_table.exists():
        replace(history_table, rebalance=False).upsert(
            with_expressions(initial_df, arrival_id="bigint(NULL)")
        )
    if not _get_site_state_table(history_table).exists():
        _get_site_state_table(history_table).upsert(
            _merge_site_states(_compute_site_states(history_table.read()))
        )
    return history_table


@dataclass(frozen=True)
class HistoryChange:
    """The sites and history rows affected by one micro-batch.

    ``affected`` covers every row of ``sites`` whose features may have changed. ``history`` holds
    those rows plus enough lookback rows to compute their features exactly.
    """

    sites: DataFrame
    history: DataFrame
    affected: SinceScope


def upsert_live_rows(
    history_table: KeyedTable, batch_df: DataFrame, margin_hours: int = 0
) -> HistoryChange:
    """Upsert a micro-batch of live rows into the history and determine the affected time ranges.

    A site's range starts at its earliest new row or, with ``margin_hours``, that many hours before
    the earlier of that row and its last AQI. Only this range and a one-day lookback are read,
    extended to the site's last two rows after a gap. A measure missing from these rows comes from
    the site's state, which records its last value or that it has always been null. The full series
    is read only if that is insufficient, such as when a first value backfills all earlier rows.
    """
    state_table = _get_site_state_table(history_table)
    changed_sites_df = aggregate_by(batch_df, ["site_id"], _changed="min(ts)")
    site_state_df = with_expressions(
        changed_sites_df.join(state_table.read(), "site_id", "left"),
        first_ts="least(first_ts, _changed)",
        _pivot="least(_changed, aqi_at)" if margin_hours else "_changed",
    )
    site_state_df = with_expressions(
        site_state_df,
        _start=add_hours("_pivot", -margin_hours),
        _lead_in=f"least({add_hours('_pivot', -margin_hours - _LOOKBACK_HOURS)}, last_but_one_ts)",
    )
    _, site_state_df = run_concurrently(
        history_table.spark,
        [
            lambda: history_table.upsert(
                keep_last(conform_schema(batch_df), KEY_COLUMNS, "arrival_id")
            ),
            lambda: checkpoint(site_state_df),
        ],
    )
    scope = build_since_scope(site_state_df, "_lead_in")
    scoped_history_df = checkpoint(history_table.read_series(scope))
    sites_df = checkpoint(
        _add_settled_flag(
            site_state_df, scoped_history_df, scope, needs_last_aqi=margin_hours > 0
        )
    )
    history_df = union_all(
        [scoped_history_df, checkpoint(_get_lookback_rows(history_table, sites_df))]
    )
    history_df = compute_layout(history_df).mark(history_df)

    prior_state_df = sites_df.select(
        "site_id", "first_ts", *(f"{name}_ever" for name in _TRACKED_MEASURES)
    )
    _, affected_scope = run_concurrently(
        history_table.spark,
        [
            lambda: state_table.upsert(
                _merge_site_states(
                    union_all([_compute_site_states(history_df), prior_state_df])
                )
            ),
            lambda: build_since_scope(sites_df, "if(_settled, _start, first_ts)"),
        ],
    )
    return HistoryChange(sites_df.select("site_id"), history_df, affected_scope)


def _get_site_state_table(history_table: KeyedTable) -> KeyedTable:
    """Return the per-site state table.

    It stores each site's first and second-to-last timestamps and, per measure, the last value, its
    timestamp and whether the measure was ever non-null.
    """
    return KeyedTable(
        history_table.spark, f"{history_table.folder}/sites", _STATE_SCHEMA, ["site_id"]
    )


def _compute_site_states(history_df: DataFrame) -> DataFrame:
    """Compute partial site states from rows with unique keys. Only the key columns are sorted."""
    measure_exprs = (
        expr
        for name in _TRACKED_MEASURES
        for expr in (name, f"if({name} IS NULL, NULL, ts)", f"{name} IS NOT NULL")
    )
    row_states_df = project(
        history_df,
        "site_id",
        **dict(zip(_STATE_COLUMNS, ("ts", "NULL", *measure_exprs))),
    )
    lagged_df = with_row_windows(history_df.select(*KEY_COLUMNS), _previous=lag("ts"))
    return union_all(
        [
            row_states_df,
            aggregate_by(lagged_df, ["site_id"], last_but_one_ts="max(_previous)"),
        ]
    )


def _merge_site_states(states_df: DataFrame) -> DataFrame:
    measure_aggs = (
        aggregate
        for name in _TRACKED_MEASURES
        for aggregate in (
            f"max_by({name}_last, {name}_at)",
            f"max({name}_at)",
            f"any({name}_ever)",
        )
    )
    timestamp_aggs = "min(first_ts)", "max(last_but_one_ts)"
    return aggregate_by(
        states_df,
        ["site_id"],
        **dict(zip(_STATE_COLUMNS, (*timestamp_aggs, *measure_aggs))),
    )


def _add_settled_flag(
    site_state_df: DataFrame,
    scoped_history_df: DataFrame,
    scope: SinceScope,
    needs_last_aqi: bool,
) -> DataFrame:
    """Add ``_settled``: whether a site's scoped history and state suffice to compute its features."""
    bounds_df = scope.join_side(site_state_df.select("site_id", "_start", "_pivot"))
    coverage_df = aggregate_by(
        scoped_history_df.join(bounds_df, "site_id"),
        ["site_id"],
        _rows_before="count_if(ts < _start)",
        _aqi_follows="any(ts >= _pivot AND aqi IS NOT NULL)",
        **{
            f"_first_{name}": f"min(if({name} IS NULL, NULL, ts))"
            for name in FILLED_MEASURE_COLUMNS
        },
    )
    conditions = ["_rows_before >= 2"] + [
        f"(_first_{name} < _start OR {name}_at < _lead_in"
        f" OR _first_{name} IS NULL AND NOT {name}_ever)"
        for name in FILLED_MEASURE_COLUMNS
    ]
    if needs_last_aqi:
        conditions.append("(_aqi_follows OR NOT aqi_ever)")
    is_settled = f"coalesce({' AND '.join(conditions)}, false)"
    return project(
        site_state_df.join(coverage_df, "site_id"),
        *site_state_df.columns,
        _settled=is_settled,
    )


def _get_lookback_rows(history_table: KeyedTable, sites_df: DataFrame) -> DataFrame:
    """Return forward-fill seeds for ``_settled`` sites and all rows before ``_lead_in`` for the rest."""
    seed_df = _get_forward_fill_seed_rows(sites_df.filter("_settled"))
    full_scan_sites_df = sites_df.filter("NOT _settled AND first_ts < _lead_in")
    full_scope = build_since_scope(full_scan_sites_df, "first_ts")
    if not full_scope.n_sites:
        return seed_df
    upper_bounds_df = full_scope.join_side(
        full_scan_sites_df.select("site_id", "_lead_in")
    )

    def filter_earlier_rows(stored_df: DataFrame) -> DataFrame:
        return (
            full_scope(stored_df)
            .join(upper_bounds_df, "site_id")
            .filter("ts < _lead_in")
            .drop("_lead_in")
        )

    return union_all([history_table.read(filter_earlier_rows), seed_df])


def _get_forward_fill_seed_rows(sites_df: DataFrame) -> DataFrame:
    """Return the last known values that precede ``_lead_in`` as rows at their original timestamps."""
    timestamps_expr = f"array_distinct(array({', '.join(f'{name}_at' for name in _TRACKED_MEASURES)}))"
    return project(
        with_expressions(sites_df, ts=f"explode({timestamps_expr})").filter(
            "ts < _lead_in"
        ),
        *KEY_COLUMNS,
        **{
            name: f"if({name}_at = ts, {name}_last, NULL)" for name in _TRACKED_MEASURES
        },
    )
