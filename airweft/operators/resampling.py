"""Resample irregular sensor readings to hourly means."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airweft.functions.scalars import finite_or_null
from airweft.functions.times import floor_hour, add_hours, seconds_between
from airweft.operators.frames import project, aggregate_by
from airweft.schemas import KEY_COLUMNS

_HOURS_PER_CHUNK = 1024


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a timestamp and finite value, including zeros, negatives and duplicates."""
    return readings.filter(
        f"ts IS NOT NULL AND {finite_or_null('ground_pm25')} IS NOT NULL"
    )


def hourly_totals(readings: DataFrame, by: Sequence[str] = ("site_id",)) -> DataFrame:
    """Return the count (``n_readings``) and sum (``pm25_total``) of valid readings per group and hour.

    Unlike means, totals can be re-aggregated, so the largest table is reduced before any join.
    """
    bucketed_df = project(
        filter_valid_readings(readings), *by, "ground_pm25", ts=floor_hour("ts")
    )
    return aggregate_by(
        bucketed_df, [*by, "ts"], n_readings="count(*)", pm25_total="sum(ground_pm25)"
    )


def merge_totals(totals: DataFrame) -> DataFrame:
    """Sum partial totals, such as per-sensor totals, into one row per site and hour."""
    return aggregate_by(
        totals, KEY_COLUMNS, n_readings="sum(n_readings)", pm25_total="sum(pm25_total)"
    )


def totals_to_means(totals: DataFrame) -> DataFrame:
    """Convert hourly totals per site to ``n_readings`` and the mean ``ground_pm25``."""
    return project(
        totals, *KEY_COLUMNS, "n_readings", ground_pm25="pm25_total / n_readings"
    )


def hourly_means(readings: DataFrame) -> DataFrame:
    """Average each site's readings across its sensors, for every hour that has readings."""
    return totals_to_means(hourly_totals(readings))


def resample_hourly(readings: DataFrame) -> DataFrame:
    """Return hourly means on a continuous hourly grid from each site's first to its last mean."""
    means = hourly_means(readings)
    observed_ts_expr = "if(ground_pm25 IS NULL, NULL, ts)"
    ranges_df = aggregate_by(
        means,
        ["site_id"],
        first_ts=f"min({observed_ts_expr})",
        last_ts=f"max({observed_ts_expr})",
    )
    return (
        _explode_hours(ranges_df)
        .join(means, list(KEY_COLUMNS), "left")
        .fillna({"n_readings": 0})
    )


def attach_ground(history: DataFrame, means: DataFrame) -> DataFrame:
    """Left join sensor means to the history; ``pm25`` is the sensor mean, else the modeled value."""
    joined_df = history.selectExpr(*KEY_COLUMNS, "modeled_pm25").join(
        means, list(KEY_COLUMNS), "left"
    )
    return project(
        joined_df,
        *KEY_COLUMNS,
        n_readings="coalesce(n_readings, 0)",
        sensor_pm25="ground_pm25",
        modeled_pm25="modeled_pm25",
        pm25="coalesce(ground_pm25, modeled_pm25)",
        pm25_origin="""CASE WHEN ground_pm25 IS NOT NULL THEN 'sensor'
                            WHEN modeled_pm25 IS NOT NULL THEN 'modeled' ELSE 'none' END""",
    )


def _explode_hours(ranges_df: DataFrame) -> DataFrame:
    """Explode time ranges into one row per hour.

    Ranges are split into chunks so an outlier timestamp cannot create a huge array in one task.
    """
    last_hour_expr = f"({seconds_between('first_ts', 'last_ts')} div 3600)"
    chunks_df = project(
        ranges_df,
        "site_id",
        "first_ts",
        last_hour=last_hour_expr,
        start=f"explode(sequence(0L, {last_hour_expr}, {_HOURS_PER_CHUNK}L))",
    ).repartition("site_id", "start")
    chunk_offsets_expr = (
        f"sequence(start, least(start + {_HOURS_PER_CHUNK - 1}, last_hour))"
    )
    offsets_df = project(
        chunks_df, "site_id", "first_ts", hours=f"explode({chunk_offsets_expr})"
    )
    return project(offsets_df, "site_id", ts=add_hours("first_ts", "hours"))
