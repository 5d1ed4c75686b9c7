"""Incrementally update PM2.5 features from sub-hourly sensor readings and hourly live rows.

Readings are summed in one-hour event-time windows, which stay in the state store until the
watermark passes them. Spark then ignores late data for those windows, so the same query also emits
the raw readings: if a batch has readings for an hour but no window aggregate, those readings are
late. They are added to the stored total instead, so no reading is ever dropped.

Features use row-based windows, so recomputing a changed row needs the preceding 24 rows, regardless
of time gaps. Each site therefore stores lookback markers (``marks``): row timestamps spaced at
least that many rows apart.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from airweft.functions.times import EPOCH, floor_hour, add_hours, seconds_between
from airweft.operators.cleaning import conform_schema
from airweft.operators.features import pm25_features
from airweft.operators.frames import (
    MIN_ID_LITERAL,
    with_expressions,
    project,
    aggregate_by,
    union_all,
)
from airweft.operators.layout import compute_layout
from airweft.operators.resampling import filter_valid_readings
from airweft.operators.series import POSITION, rolling_mean, with_row_windows
from airweft.schemas import (
    CALENDAR_FEATURES,
    HISTORY_SCHEMA,
    KEY_COLUMNS,
    KEY_SCHEMA,
    MEASURE_COLUMNS,
    PM25_FEATURES,
    PM25_MAX_LOOKBACK,
)
from airweft.session import checkpoint, run_concurrently
from airweft.sinks.keyed_table import KeyedTable
from airweft.sinks.months import month_partition_expr
from airweft.streaming.file_stream import FileStream
from airweft.streaming.hourly_means import bind_to_checkpoint, get_hourly_means_table
from airweft.streaming.scopes import build_since_scope

DEFAULT_WATERMARK_DELAY = "2 hours"
# Number of recent markers retained per site. Older markers are pruned to the first of each month.
_NUM_RECENT_MARKERS = 8
_FEATURE_SCHEMA = f"{KEY_SCHEMA}, n_readings BIGINT, " + ", ".join(
    f"{name} {'INT' if name in CALENDAR_FEATURES else 'DOUBLE'}"
    for name in ("ground_pm25", *PM25_FEATURES)
)


@dataclass(frozen=True)
class SensorTables:
    """Tables the stream maintains in ``folder``. Hourly rows, grouped by site, skip rebalancing."""

    spark: SparkSession
    folder: str

    @property
    def means(self) -> KeyedTable:
        """Hourly means of the sensor readings, including hours missing from the history."""
        return replace(
            get_hourly_means_table(self.spark, f"{self.folder}/means"), rebalance=False
        )

    @property
    def history(self) -> KeyedTable:
        """Historical and live rows, not imputed. PM2.5 is the sensor mean if ``n_readings > 0``."""
        schema = f"{HISTORY_SCHEMA}, arrival_id BIGINT, n_readings BIGINT"
        return KeyedTable(
            self.spark, f"{self.folder}/history", schema, KEY_COLUMNS, rebalance=False
        )

    @property
    def features(self) -> KeyedTable:
        """The PM2.5 label and features for each history row where all of them are available."""
        features_dir = f"{self.folder}/features"
        return KeyedTable(
            self.spark, features_dir, _FEATURE_SCHEMA, KEY_COLUMNS, rebalance=False
        )

    @property
    def marks(self) -> KeyedTable:
        """Lookback markers per site, in ascending order, starting at the site's first row."""
        schema = "site_id BIGINT, marks ARRAY<TIMESTAMP_NTZ>"
        return KeyedTable(self.spark, f"{self.folder}/marks", schema, ["site_id"])

    def open(self, initial_history: DataFrame | None) -> None:
        """Initialize any missing tables. ``initial_history`` must have unique keys."""
        if initial_history is not None and not self.history.exists():
            self.history.upsert(
                with_expressions(
                    initial_history, arrival_id="bigint(NULL)", n_readings="0L"
                )
            )
        if not (self.features.exists() and self.marks.exists()):
            history_df = self.history.read_series()
            markers_df = with_expressions(
                _collect_new_markers(history_df), marks=_prune_markers_expr("_new")
            )
            run_concurrently(
                self.spark,
                [
                    lambda: self.features.upsert(
                        pm25_features(history_df, keep=["n_readings"])
                    ),
                    lambda: self.marks.upsert(markers_df),
                ],
            )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of ``union_input_streams``. Idempotent after any failure."""
        updates_df = checkpoint(_aggregate_batch_by_hour(batch_df))
        if updates_df.isEmpty():
            return
        sites_df = checkpoint(compute_lookback_starts(updates_df, self.marks.read()))
        read_scope = build_since_scope(sites_df, "_lead_in")
        stored_versions = self.history.versions(read_scope), self.means.versions(
            read_scope
        )
        merged_df = checkpoint(
            _merge_batch_with_stored(*stored_versions, updates_df, batch_id)
        )
        history_df = merged_df.filter("_in_history")

        def update_features() -> None:
            write_scope = build_since_scope(sites_df, "_changed")
            touched_ratio = rolling_mean("_touches", 0, PM25_MAX_LOOKBACK)
            flagged_df = with_row_windows(
                with_expressions(history_df, _touches="int(_is_touched)"),
                _stale=touched_ratio,
            )
            features_df = pm25_features(
                flagged_df, keep=["n_readings", "_stale"]
            ).filter("_stale > 0")
            recomputed_df = checkpoint(write_scope.trim(features_df))
            stale_keys_df = write_scope.trim(
                flagged_df.filter("_stale > 0").select(*KEY_COLUMNS)
            )
            self.features.upsert(
                recomputed_df,
                stale_keys_df.join(recomputed_df, list(KEY_COLUMNS), "left_anti"),
            )

        older_markers_expr = "filter(coalesce(marks, array()), mark -> mark < _lead_in)"
        markers_df = with_expressions(
            sites_df.join(_collect_new_markers(history_df), "site_id"),
            _all=f"concat({older_markers_expr}, _new)",
        )
        run_concurrently(
            self.spark,
            [
                update_features,
                lambda: self.means.upsert(merged_df.filter(f"last_batch = {batch_id}")),
                lambda: self.history.upsert(
                    merged_df.filter("_in_history AND _is_touched")
                ),
                lambda: self.marks.upsert(
                    with_expressions(markers_df, marks=_prune_markers_expr("_all"))
                ),
            ],
        )


def start_sensor_feature_stream(
    spark: SparkSession,
    stream: FileStream,
    live_dir: str,
    table_dir: str,
    initial_history: DataFrame | None = None,
    watermark_delay: str = DEFAULT_WATERMARK_DELAY,
) -> StreamingQuery:
    """Start the streaming query that updates the ``SensorTables`` in ``table_dir``.

    Readings land in the stream's source, and live rows in ``live_dir``. An hourly window stays in
    state until event time is ``watermark_delay`` past its end; the delay does not affect results.
    """
    tables = SensorTables(spark, table_dir)
    process_batch = bind_to_checkpoint(tables.means, stream, tables.apply)
    tables.open(initial_history)
    readings_df = stream.read(spark, "sensor_readings")
    live_df = replace(stream, source_dir=live_dir).read(spark, "live_rows")
    return stream.start(
        union_input_streams(readings_df, live_df, watermark_delay),
        process_batch,
        mode="update",
    )


def union_input_streams(
    readings_df: DataFrame, live_df: DataFrame, watermark_delay: str
) -> DataFrame:
    """Union running window totals, individual readings and live rows into one stream."""
    valid_df = project(
        filter_valid_readings(readings_df), *KEY_COLUMNS, _reading="ground_pm25"
    )
    # A watermark needs an absolute timestamp, which must not depend on the session time zone.
    event_time_df = with_expressions(
        valid_df, _measured=f"timestamp_seconds({seconds_between(EPOCH, 'ts')})"
    )
    windowed_df = aggregate_by(
        event_time_df.withWatermark("_measured", watermark_delay),
        ["site_id", window("_measured", "1 hour")],
        _window_readings="count(*)",
        _window_total="sum(_reading)",
    )
    window_start = add_hours(EPOCH, "unix_seconds(window.start) div 3600")
    return union_all(
        [
            with_expressions(windowed_df, ts=window_start).drop("window"),
            with_expressions(valid_df, ts=floor_hour("ts")),
            conform_schema(live_df).drop("arrived_at"),
        ]
    )


def compute_lookback_starts(updates_df: DataFrame, markers_df: DataFrame) -> DataFrame:
    """Return each site's earliest updated hour (``_changed``) and lookback start (``_lead_in``).

    The lookback starts at the second-to-last marker at or before the change, falling back to the
    start of the series.
    """
    changed_df = aggregate_by(updates_df, ["site_id"], _changed="min(ts)").join(
        markers_df, "site_id", "left"
    )
    lookback_marker = "try_element_at(filter(marks, mark -> mark <= _changed), -2)"
    return with_expressions(
        changed_df,
        _lead_in=f"coalesce({lookback_marker}, least(get(marks, 0), _changed))",
    )


def _aggregate_batch_by_hour(batch_df: DataFrame) -> DataFrame:
    """Return the window total, this batch's reading total and the latest live row per site-hour."""
    return aggregate_by(
        batch_df,
        KEY_COLUMNS,
        _window_readings="max(_window_readings)",
        _window_total="max(_window_total)",
        _batch_readings="count(_reading)",
        _batch_total="sum(_reading)",
        **{
            name: f"max_by({name}, arrival_id)"
            for name in ("arrival_id", *MEASURE_COLUMNS)
        },
    )


def _merge_batch_with_stored(
    history_df: DataFrame, means_df: DataFrame, updates_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return every hour in scope with the batch applied, including the columns of both tables.

    These tables have no deletes, and all stored versions merge with the batch in a single shuffle.
    """
    history_cols = (*MEASURE_COLUMNS, "arrival_id")
    means_cols = ("n_readings", "pm25_total", "last_batch")
    batch_cols = [
        name for name in updates_df.columns if name not in (*KEY_COLUMNS, *history_cols)
    ]
    versions_df = union_all(
        [
            project(
                history_df,
                *KEY_COLUMNS,
                *history_cols,
                _order=f"coalesce(arrival_id, {MIN_ID_LITERAL})",
            ),
            means_df.select(*KEY_COLUMNS, *means_cols, "_write"),
            with_expressions(updates_df, _order="arrival_id"),
        ]
    )
    layout = compute_layout(versions_df)
    hourly_df = aggregate_by(
        layout.mark(versions_df).repartition(*map(expr, layout.pieces)),
        KEY_COLUMNS,
        **{name: f"max_by({name}, _order)" for name in history_cols},
        **{name: f"max_by({name}, _write)" for name in means_cols},
        **{name: f"max({name})" for name in batch_cols},
        _in_history="count(_order) > 0",
        _is_touched="count(_batch_readings) > 0",
    )

    # Each hour records the last batch applied to it, so a replayed batch is not double-counted.
    is_late = f"_batch_readings > 0 AND NOT last_batch <=> {batch_id}"
    total_exprs = {
        name: f"coalesce(_window_{suffix}, if({is_late}, nvl({name}, 0) + _batch_{suffix}, {name}), 0)"
        for name, suffix in (("n_readings", "readings"), ("pm25_total", "total"))
    }
    totals_df = with_expressions(
        hourly_df,
        **total_exprs,
        last_batch=f"if(_batch_readings > 0, {batch_id}L, last_batch)",
    )
    return with_expressions(
        totals_df,
        ground_pm25="if(n_readings > 0, pm25_total / n_readings, ground_pm25)",
    )


def _collect_new_markers(history_df: DataFrame) -> DataFrame:
    numbered_df = with_row_windows(history_df.select(*KEY_COLUMNS), _row=POSITION)
    markers_df = numbered_df.filter(f"_row % {PM25_MAX_LOOKBACK} = 1")
    return aggregate_by(markers_df, ["site_id"], _new="sort_array(collect_list(ts))")


def _prune_markers_expr(markers_col: str) -> str:
    is_first_in_month = f"NOT {month_partition_expr('mark')} <=> {month_partition_expr(f'get({markers_col}, n - 1)')}"
    return f"filter({markers_col}, (mark, n) -> n >= size({markers_col}) - {_NUM_RECENT_MARKERS} OR {is_first_in_month})"
