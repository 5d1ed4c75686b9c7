"""Filters that prune a table scan to the rows a micro-batch can affect."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from airweft.operators.frames import union_all
from airweft.operators.series import fits_broadcast
from airweft.schemas import KEY_COLUMNS
from airweft.sinks.keyed_table import ScopeFilter
from airweft.sinks.months import filter_time_range

# Maximum number of site IDs in an IN predicate, which lets a scan skip other sites' row groups.
# Above this, almost every row group matches and query planning takes longer than the scan.
MAX_LISTED_SITES = 1000
# Maximum number of sites that share one scan even if they start in different months.
MAX_FILTER_SITES = 200


@dataclass(frozen=True)
class SinceScope:
    """Selects the rows of ``n_sites`` sites at or after each site's ``since`` in ``starts``.

    ``earliest`` holds up to ``MAX_LISTED_SITES + 1`` of the earliest starts, in ascending order.
    """

    starts: DataFrame
    earliest: list[Row]
    n_sites: int

    def __call__(self, stored_df: DataFrame) -> DataFrame:
        """Filter a file scan to the rows in scope, using predicate pushdown.

        The time range is sliced by the months in which sites start. Each slice is scanned once,
        with literal bounds and only for the sites that start before it ends. Late corrections
        therefore do not force a scan of older monthly partitions for all other sites.
        """
        scans, slice_end = [], None
        for slice_start, n_started in reversed(
            _compute_time_slices([site.since for site in self.earliest])
        ):
            scans.append(filter_time_range(stored_df, slice_start, slice_end))
            if n_started <= MAX_LISTED_SITES:
                site_ids = ", ".join(
                    f"{site.site_id}L" for site in self.earliest[:n_started]
                )
                scans[-1] = scans[-1].filter(f"site_id IN ({site_ids})")
            slice_end = slice_start - timedelta.resolution
        return self.trim(union_all(scans or [stored_df.limit(0)]))

    def trim(self, df: DataFrame) -> DataFrame:
        """Filter to the rows in scope with a single join, to avoid recomputing ``df`` per slice."""
        starts_df = self.join_side(self.starts)
        return df.join(starts_df, "site_id").filter("ts >= since").drop("since")

    def join_side(self, per_site_df: DataFrame) -> DataFrame:
        """Add a broadcast hint if the input, one row of numbers or timestamps per site, is small."""
        can_broadcast = fits_broadcast(
            per_site_df.sparkSession, self.n_sites, len(per_site_df.columns) - 1
        )
        return broadcast(per_site_df) if can_broadcast else per_site_df


def build_since_scope(per_site_df: DataFrame, start: str) -> SinceScope:
    """Build a scope that selects each site's rows at or after the SQL expression ``start``."""
    starts = per_site_df.selectExpr("site_id", f"{start} AS since")
    earliest_starts = starts.orderBy("since").take(MAX_LISTED_SITES + 1)
    n_sites = (
        len(earliest_starts)
        if len(earliest_starts) <= MAX_LISTED_SITES
        else starts.count()
    )
    return SinceScope(starts, earliest_starts, n_sites)


def build_hours_scope(batch_df: DataFrame) -> ScopeFilter:
    """Build a scope that selects the site and hour keys present in a micro-batch."""
    since_scope = build_since_scope(
        batch_df.groupBy("site_id").agg(F.min("ts").alias("ts")), "ts"
    )
    return lambda df: since_scope(df).join(
        batch_df.select(*KEY_COLUMNS), list(KEY_COLUMNS), "left_semi"
    )


def _compute_time_slices(starts: list[datetime]) -> list[tuple[datetime, int]]:
    """Return each slice's start time and cumulative site count, given ascending ``starts``."""
    slices, n_started = [], 0
    for _, month_starts in groupby(starts, lambda ts: (ts.year, ts.month)):
        slice_start, *other_starts = month_starts
        n_started += 1 + len(other_starts)
        if slices and n_started <= MAX_FILTER_SITES:
            slice_start, _ = slices.pop()
        slices.append((slice_start, n_started))
    return slices
