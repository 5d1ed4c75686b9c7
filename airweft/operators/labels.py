"""Label hourly rows with their future AQI and split them into training and test sets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airweft.functions.scalars import struct
from airweft.functions.times import add_hours
from airweft.operators.clock import lookup_at_offsets
from airweft.operators.frames import with_expressions, explode_structs
from airweft.operators.series import LENGTH, POSITION, lead, with_row_windows
from airweft.schemas import HORIZONS, KEY_COLUMNS

SEED = 42
_SPLIT_BUCKETS = 1_000_000


def horizon_targets(rows: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Label each row that has an AQI, once per horizon, with the AQI that many rows later.

    The offset is in rows, not hours, so a gap puts ``target_ts`` further ahead than the horizon.
    ``position`` is the row number within a site and horizon, and ``n_labelled`` is the number of
    labelled rows in that group.
    """
    lead_exprs = {
        f"_{name}_{hours}": lead(name, hours)
        for hours in horizons
        for name in ("ts", "aqi")
    }
    wide_df = with_row_windows(
        rows.filter("aqi IS NOT NULL"), position=POSITION, _n_rows=LENGTH, **lead_exprs
    )
    label_structs = (
        struct(
            horizon_hours=hours,
            target_ts=f"_ts_{hours}",
            target_aqi=f"_aqi_{hours}",
            n_labelled=f"_n_rows - {hours}",
        )
        for hours in horizons
    )
    return explode_structs(wide_df, [*rows.columns, "position"], label_structs).filter(
        "target_ts IS NOT NULL"
    )


def clock_targets(rows: DataFrame, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """Return one row per hour and horizon where the AQI exactly that many hours later is known.

    The output has the key, ``aqi`` and the label, and needs a single aggregation. ``rows`` may
    contain duplicates.
    """
    wide_df = lookup_at_offsets(
        rows, "aqi", {f"_aqi_{hours}": -hours for hours in horizons}
    )
    label_structs = (
        struct(
            horizon_hours=hours,
            target_ts=add_hours("ts", hours),
            target_aqi=f"_aqi_{hours}",
        )
        for hours in horizons
    )
    return explode_structs(wide_df, [*KEY_COLUMNS, "aqi"], label_structs).filter(
        "aqi IS NOT NULL AND target_aqi IS NOT NULL"
    )


def split_chronological(rows: DataFrame, train_percent: int = 85) -> DataFrame:
    """Add ``is_test``: false for the earliest ``train_percent`` of each series, true for the rest.

    The output of ``horizon_targets`` is split per site and horizon, any other table per site.
    """
    numbered_df = rows
    if "n_labelled" not in rows.columns:
        numbered_df = with_row_windows(rows, position=POSITION, n_labelled=LENGTH)
    split_df = with_expressions(
        numbered_df, is_test=f"position > n_labelled * {train_percent} div 100"
    )
    return split_df.drop("position", "n_labelled")


def split_random(
    rows: DataFrame, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for a pseudorandom fraction of the rows.

    Rows are assigned by hashing their key, so the split is deterministic regardless of row order,
    partitioning or task retries.
    """
    key_columns = [
        name for name in (*KEY_COLUMNS, "horizon_hours") if name in rows.columns
    ]
    bucket_expr = f"pmod(xxhash64({seed}, {', '.join(key_columns)}), {_SPLIT_BUCKETS})"
    return with_expressions(
        rows, is_test=f"{bucket_expr} < {round(test_share * _SPLIT_BUCKETS)}"
    )
