"""Skew detection that determines how each site's time series is partitioned across tasks.

A window partitioned by site sends all of a site's rows to one task. That is the cheapest plan for
typical series, but does not scale when one site holds a large share of the table. A small job that
reads only the key columns therefore counts the sites and their rows, and series that are too long
are split into time blocks.

The layout is cached in the column metadata of ``site_id``, so a chain of operators computes it
only once. It affects the query plan but never the results. ``as_series`` always recomputes it, so
call that after adding rows to a table.
"""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from airweft.functions.scalars import double
from airweft.functions.times import EPOCH, floor_hour, seconds_between
from airweft.operators.frames import with_expressions, aggregate_by

# Maximum number of rows in a series before it is split into blocks.
MAX_ROWS_SETTING = "spark.airweft.maxSeriesRows"
DEFAULT_MAX_ROWS = 200_000

_MIN_ROWS_TO_SPLIT = 20_000
_BLOCKS_PER_LIMIT = 8
_MAX_LISTED_SITES = 1000
_METADATA_KEY = "airweft_layout"


@dataclass(frozen=True)
class Layout:
    """Partitioning plan: the site count, which series are too long, and how to split them.

    ``crowded`` is true if a long series has far more rows than hours, e.g. due to duplicates.
    """

    n_sites: int
    long_sites: list[int]
    block_seconds: float = 1.0
    most_blocks: int = 1
    crowded: bool = False

    @property
    def is_long(self) -> str:
        """SQL predicate matching rows of long series, or all rows if there are too many to list."""
        if len(self.long_sites) > _MAX_LISTED_SITES:
            return "true"
        return f"(site_id IN ({', '.join(str(int(site_id)) for site_id in self.long_sites)}))"

    @property
    def block(self) -> str:
        """SQL expression for the time-ordered block index in a long series; 0 for other series."""
        return f"if({self.is_long}, floor(bigint(ts - {EPOCH}) / {double(self.block_seconds)}), 0L)"

    @property
    def pieces(self) -> list[str]:
        """Partition key expressions, identifying a whole series or one block of a long series."""
        return ["site_id", self.block] if self.long_sites else ["site_id"]

    @property
    def window(self) -> str:
        """SQL window specification over one partition, ordered by ``ts``."""
        return f"PARTITION BY {', '.join(self.pieces)} ORDER BY ts"

    def mark(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with this layout stored in the ``site_id`` column metadata."""
        metadata = {_METADATA_KEY: {_application_id(df): asdict(self)}}
        if df.schema["site_id"].metadata == metadata:
            return df
        return df.withMetadata("site_id", metadata)

    def shortened(self) -> "Layout":
        """Return a copy with no long sites, for data covering only a short range of each series."""
        return replace(self, long_sites=[])


def get_layout(df: DataFrame) -> Layout:
    """Return the layout cached in the metadata of ``df``, or compute it if there is none.

    Parquet preserves metadata as a table grows, so a cached layout is only valid within the Spark
    application that computed it.
    """
    cached_layout = (
        df.schema["site_id"].metadata.get(_METADATA_KEY, {}).get(_application_id(df))
    )
    return Layout(**cached_layout) if cached_layout else compute_layout(df)


def with_layout(df: DataFrame) -> DataFrame:
    """Return ``df`` with its layout cached in the column metadata."""
    return get_layout(df).mark(df)


def site_sizes(df: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Return ``n_rows``, the time span in ``seconds`` and any ``extra_aggregates`` per site."""
    span_expr = f"coalesce(double({seconds_between('min(ts)', 'max(ts)')}), 0D)"
    return aggregate_by(
        df, ["site_id"], n_rows="count(*)", seconds=span_expr, **extra_aggregates
    )


def compute_layout(df: DataFrame, sizes_df: DataFrame | None = None) -> Layout:
    """Count the sites and detect long series, ignoring any cached layout.

    Pass precomputed ``site_sizes`` as ``sizes_df`` to save a scan.
    """
    sizes_df = site_sizes(df) if sizes_df is None else sizes_df
    stats_df = aggregate_by(
        sizes_df, [], n_sites="count(*)", total="sum(n_rows)", most="max(n_rows)"
    )
    stats = stats_df.first()
    threshold = _skew_row_threshold(df.sparkSession, stats.total or 0)
    if (stats.most or 0) <= threshold:
        return Layout(stats.n_sites, [])
    # An outlier timestamp can inflate the span arbitrarily, but adds only one distinct hour.
    sizes_df = site_sizes(df, n_hours=f"approx_count_distinct({floor_hour('ts')})")
    long_sites_df = with_expressions(
        sizes_df.filter(f"n_rows > {threshold}"),
        seconds_per_row="least(seconds, 3600D * n_hours) / n_rows",
    )
    densest_sites = long_sites_df.orderBy("seconds_per_row").take(_MAX_LISTED_SITES + 1)
    seconds_per_row = min(3600.0, densest_sites[0].seconds_per_row)
    rows_per_block = max(1, threshold // _BLOCKS_PER_LIMIT)
    return Layout(
        stats.n_sites,
        long_sites=sorted(site.site_id for site in densest_sites),
        block_seconds=max(1.0, seconds_per_row * rows_per_block),
        most_blocks=stats.most // rows_per_block,
        crowded=seconds_per_row < 1800,
    )


def _skew_row_threshold(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a series exceeds the set limit or causes a straggler."""
    max_rows = int(spark.conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS)))
    half_rows_per_core = total_rows // (2 * spark.sparkContext.defaultParallelism)
    return min(max_rows, max(half_rows_per_core, _MIN_ROWS_TO_SPLIT))


def _application_id(df: DataFrame) -> str:
    return df.sparkSession.sparkContext.applicationId
