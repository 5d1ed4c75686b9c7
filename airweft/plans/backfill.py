"""Backfill each site's hourly history from archive API responses in the landing zone."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from airweft.functions.aqi import mean_pm25_index
from airweft.operators.alignment import align_sources
from airweft.operators.features import with_calendar
from airweft.operators.frames import project, aggregate_by, union_all
from airweft.operators.proximity import locations_near_sites
from airweft.operators.resampling import hourly_totals, totals_to_means, merge_totals
from airweft.operators.series import change_rate, lag, with_row_windows
from airweft.schemas import CALENDAR_FEATURES, COVARIATES, KEY_COLUMNS, MEASURE_COLUMNS
from airweft.session import checkpoint, run_concurrently, materialize
from airweft.sinks.files import export_csv
from airweft.sources.hourly_replies import HOURLY_FEEDS
from airweft.sources.landing import Landing
from airweft.sources.quality import find_issues, report_issues
from airweft.sources.sensor_pages import (
    BACKFILL_START,
    PAGE_TABLES,
    decode_locations,
    decode_measurements,
    get_sensors_by_parameter,
    find_invalid_pages,
)

log = logging.getLogger(__name__)

_BASIC_CALENDAR_COLUMNS = ("hour", "day_of_week", "month")


def label_provider_aqi(hours: DataFrame) -> DataFrame:
    """Use the provider's AQI as the label and add its change from the site's previous row."""
    with_change_rate = with_row_windows(
        hours, aqi_change_rate=change_rate("aqi", delay=0)
    )
    return with_calendar(with_change_rate).selectExpr(
        *KEY_COLUMNS, *MEASURE_COLUMNS, *CALENDAR_FEATURES, "aqi_change_rate"
    )


def label_ground_aqi(hours: DataFrame) -> DataFrame:
    """Use the AQI of measured PM2.5 as the label, so that no modeled value leaks into it."""
    measure_cols = [
        name for name in MEASURE_COLUMNS if name not in ("nitric_oxide", "aqi")
    ]
    return project(
        with_calendar(hours),
        *KEY_COLUMNS,
        *measure_cols,
        *_BASIC_CALENDAR_COLUMNS,
        aqi=mean_pm25_index("ground_pm25"),
    )


def label_ground_pm25(hours: DataFrame) -> DataFrame:
    """Use measured PM2.5 as the label and add its lags. ``aqi_change_rate`` is the PM2.5 change."""
    return with_row_windows(
        with_calendar(hours).selectExpr(
            *KEY_COLUMNS, *COVARIATES, "ground_pm25", *_BASIC_CALENDAR_COLUMNS
        ),
        aqi_change_rate=change_rate("ground_pm25", delay=0).otherwise("0D"),
        pm25_lag_1=lag("ground_pm25", 1),
        pm25_lag_24=lag("ground_pm25", 24),
    )


# Maps each label type to its labelling function and label column.
LABELS: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] = {
    "provider_aqi": (label_provider_aqi, "aqi"),
    "ground_aqi": (label_ground_aqi, "aqi"),
    "ground_pm25": (label_ground_pm25, "ground_pm25"),
}


@dataclass(frozen=True)
class BackfillResult:
    """The written history and data quality issues, with completeness metrics."""

    history: DataFrame
    issues: DataFrame
    n_rows: int
    n_missing_ground: int
    n_missing_labels: int


def run_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    label: str = "provider_aqi",
    start_date: date = BACKFILL_START,
) -> BackfillResult:
    """Build the history and overwrite ``backfill`` and ``issues`` in ``output_dir``, both as CSV.

    Only hours present in the archive responses are included. From ``start_date`` on, measured PM2.5
    is the mean of all PM2.5 sensor readings at the site's ten nearest locations within 25 km.
    """
    label_fn, label_column = LABELS[label]
    landing = Landing(spark, input_dir)
    readings_df = decode_measurements(
        landing.table("measurement_pages").distinct(), start_date
    )
    aligned_df, sensors_df, totals_df, response_issues_df = run_concurrently(
        spark,
        [
            lambda: materialize(archived_hours(landing)),
            lambda: checkpoint(site_sensors(landing)),
            lambda: materialize(hourly_totals(readings_df, by=["sensor_id"])),
            lambda: checkpoint(_invalid_response_issues(landing, start_date)),
        ],
    )
    ground_df = totals_to_means(merge_totals(totals_df.join(sensors_df, "sensor_id")))
    observation = Observation()
    labelled_df = label_fn(
        aligned_df.join(ground_df, list(KEY_COLUMNS), "left")
    ).observe(
        observation,
        expr("count(*) AS n_rows"),
        expr("count_if(ground_pm25 IS NULL) AS n_missing_ground"),
        expr(f"count_if({label_column} IS NULL) AS n_missing_labels"),
    )
    issues_df = response_issues_df.unionByName(
        _missing_measurement_issues(landing, aligned_df, sensors_df, totals_df)
    )
    history_df, issues_df = run_concurrently(
        spark,
        [
            lambda: export_csv(labelled_df, f"{output_dir}/backfill"),
            lambda: export_csv(issues_df, f"{output_dir}/issues"),
        ],
    )
    report_issues(issues_df)
    result = BackfillResult(history_df, issues_df, **observation.get)
    log.info(
        "Backfilled %d rows: %d (%.1f%%) lack a ground reading, %d (%.1f%%) a label",
        result.n_rows,
        result.n_missing_ground,
        100 * result.n_missing_ground / max(result.n_rows, 1),
        result.n_missing_labels,
        100 * result.n_missing_labels / max(result.n_rows, 1),
    )
    return result


def archived_hours(landing: Landing) -> DataFrame:
    """Return archived weather and air quality data aligned on hourly UTC timestamps."""
    return align_sources(
        *(feed.decode(feed.replies(landing, "archive")) for feed in HOURLY_FEEDS)
    )


def site_sensors(landing: Landing) -> DataFrame:
    """Return distinct (site, sensor) pairs for PM2.5 sensors at each site's nearest locations."""
    locations_df = decode_locations(landing.table("location_pages"))
    nearby_df = locations_near_sites(landing.table("sites"), locations_df)
    return (
        nearby_df.join(get_sensors_by_parameter(locations_df), "location_id")
        .select("site_id", "sensor_id")
        .distinct()
    )


def _invalid_response_issues(landing: Landing, start_date: date) -> DataFrame:
    feed_issues = [
        feed.unusable(feed.replies(landing, "archive")) for feed in HOURLY_FEEDS
    ]
    page_issues = [
        find_invalid_pages(landing.table(name), name, start_date)
        for name in PAGE_TABLES
    ]
    return union_all([*feed_issues, *page_issues])


def _missing_measurement_issues(
    landing: Landing, aligned_df: DataFrame, sensors_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    active_sensors_df = project(totals_df, "sensor_id", reports="true").distinct()
    site_id_dfs = [df.select("site_id") for df in (landing.table("sites"), aligned_df)]
    sensor_counts_df = aggregate_by(
        union_all(
            [*site_id_dfs, sensors_df.join(active_sensors_df, "sensor_id", "left")]
        ),
        ["site_id"],
        n_sensors="count(sensor_id)",
        n_reporting="count(reports)",
    )
    issue_expr = """CASE WHEN n_sensors = 0 THEN 'no PM2.5 sensor nearby'
                      WHEN n_reporting = 0 THEN 'no readings from its sensors' END"""
    return find_issues(sensor_counts_df, "sites", "site_id", issue_expr)
