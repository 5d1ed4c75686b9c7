"""Air quality indices, categories, alerts, and per-site status and trends."""

from pyspark.sql import DataFrame

from airweft.functions import aqi
from airweft.functions.scalars import round_half_even
from airweft.operators.clock import last_hours, latest_rows
from airweft.operators.frames import with_expressions, project, aggregate_by
from airweft.schemas import KEY_COLUMNS

# A station that reports zero is treated as offline.
_CURRENT_PM25 = "coalesce(nullif(ground_pm25, 0D), modeled_pm25)"
_DISPLAY_MEASURES = ("ozone", "no2", "so2", "co", "temperature", "humidity", "pressure")


def with_pollutant_indices(
    df: DataFrame,
    pm25: str = "ground_pm25",
    pm10: str = "modeled_pm10",
    truncate: bool = False,
) -> DataFrame:
    """Add ``pm25_index``, ``pm10_index`` and the larger of the two as ``composite_aqi``."""
    sub_indices_df = with_expressions(
        df,
        pm25_index=aqi.sub_index(pm25, aqi.PM25_BANDS, truncate),
        pm10_index=aqi.sub_index(pm10, aqi.PM10_BANDS, truncate),
    )
    return with_expressions(
        sub_indices_df, composite_aqi="greatest(pm25_index, pm10_index)"
    )


def categorize(df: DataFrame, column: str = "aqi") -> DataFrame:
    """Add the ``category`` of an AQI column and its health ``guidance``."""
    return with_expressions(
        df, category=aqi.category(column), guidance=aqi.guidance(column)
    )


def with_alert(df: DataFrame, column: str = "aqi") -> DataFrame:
    """Add alert ``severity`` and ``message`` columns; both are null below the alert threshold."""
    return with_expressions(
        df, severity=aqi.severity(column), message=aqi.alert_message(column)
    )


def alerts(df: DataFrame, column: str = "aqi") -> DataFrame:
    """Filter to rows with an unhealthy AQI and add ``category``, ``severity`` and ``message``."""
    unhealthy_df = df.filter(aqi.raises_alert(column))
    return with_alert(
        with_expressions(unhealthy_df, category=aqi.category(column)), column
    )


def latest_snapshot(filled_df: DataFrame) -> DataFrame:
    """Return each site's latest row with an AQI from gap-filled history, formatted for display.

    PM2.5 is a subset of PM10, so PM10 is clamped to at least the displayed PM2.5.
    """
    display_exprs = {
        "pm25": _CURRENT_PM25,
        "pm10": f"greatest(modeled_pm10, {_CURRENT_PM25})",
        **{name: name for name in _DISPLAY_MEASURES},
    }
    return project(
        latest_rows(filled_df.filter("aqi IS NOT NULL")),
        *KEY_COLUMNS,
        "aqi",
        category=aqi.category("aqi"),
        severity=aqi.severity("aqi"),
        **{name: round_half_even(expr, 1) for name, expr in display_exprs.items()},
    )


def current_status(filled_df: DataFrame) -> DataFrame:
    """Return each site's latest AQI from gap-filled history, with unrounded PM2.5 and any alert."""
    latest_df = latest_rows(filled_df.filter("aqi IS NOT NULL"))
    return with_alert(
        project(
            latest_df,
            *KEY_COLUMNS,
            "aqi",
            pm25=_CURRENT_PM25,
            category=aqi.category("aqi"),
        )
    )


def trend_points(history_df: DataFrame) -> DataFrame:
    """Return the AQI for each site's last 24 hours (bounds inclusive), rounded to one decimal.

    ``history_df`` may contain exact duplicates.
    """
    last_day_df = last_hours(
        history_df.filter("aqi IS NOT NULL").selectExpr(*KEY_COLUMNS, "aqi"), 24
    )
    return project(last_day_df.distinct(), *KEY_COLUMNS, aqi=round_half_even("aqi", 1))


def trend_stats(history_df: DataFrame) -> DataFrame:
    """Compute each site's latest AQI and 24-hour statistics from AQI values rounded to integers.

    Sites with no AQI are retained, with zero for the count, average, minimum and maximum.
    """
    points_df = with_expressions(
        trend_points(history_df), aqi="try_cast(rint(aqi) AS BIGINT)"
    )
    stats_df = aggregate_by(
        points_df,
        ["site_id"],
        latest_ts="max(ts)",
        latest_aqi="max_by(aqi, ts)",
        first_aqi="min_by(aqi, ts)",
        n_points="count(*)",
        avg_aqi="sum(CAST(aqi AS DECIMAL(20))) div count(*)",
        min_aqi="min(aqi)",
        max_aqi="max(aqi)",
    )
    pct_change_expr = (
        "100D * (double(latest_aqi) - first_aqi) / if(first_aqi = 0, 1, first_aqi)"
    )
    return project(
        history_df.select("site_id").distinct().join(stats_df, "site_id", "left"),
        "site_id",
        "latest_ts",
        "latest_aqi",
        category=aqi.category("latest_aqi"),
        **{
            name: f"coalesce({name}, 0)"
            for name in ("n_points", "avg_aqi", "min_aqi", "max_aqi")
        },
        change_percent=f"if(n_points > 1, {pct_change_expr}, NULL)",
    )
