"""Nearest-neighbour search for monitoring locations around each site, using grid equi-joins.

The grid consists of cubic cells in Earth-centred Cartesian coordinates, so the date line and the
poles need no special handling. Each cell is twice as wide as the search radius, so eight cells
cover a site's search area. To avoid join skew, dense cells are subdivided recursively. A site only
probes the subcells that can still contain one of its nearest locations, so the result stays exact.
"""

from collections.abc import Iterator
from itertools import product

from pyspark.sql import DataFrame

from airweft.functions.geo import (
    to_cartesian,
    haversine_distance_m,
    is_valid_coordinate,
)
from airweft.functions.scalars import array, double, struct
from airweft.operators.frames import with_expressions, project, aggregate_by, union_all
from airweft.session import checkpoint

_AXES = ("x", "y", "z")
_SUBCELLS_PER_EDGE = 4
_MIN_CELL_WIDTH_M = 0.01
# Well above the floating-point error of a position, so pruning never drops a true neighbour.
_TOLERANCE_M = 0.001


def locations_near_sites(
    sites: DataFrame,
    locations: DataFrame,
    radius_m: float = 25_000,
    limit: int = 10,
    crowded_above: int = 500,
) -> DataFrame:
    """Return up to ``limit`` locations within ``radius_m`` per site, ranked by distance, then id.

    Sites and locations with invalid coordinates are excluded. ``crowded_above`` is the location
    count above which a cell is subdivided; it affects performance but never the result.
    """
    position_expr = struct(**to_cartesian("latitude", "longitude"))
    has_valid_coordinates = is_valid_coordinate("latitude", "longitude")
    origins_df = project(
        sites.filter(has_valid_coordinates),
        "site_id",
        site_latitude="latitude",
        site_longitude="longitude",
        origin=position_expr,
    )
    targets_df = project(
        locations.filter(has_valid_coordinates),
        "location_id",
        "location_name",
        "latitude",
        "longitude",
        target=position_expr,
    )
    candidate_dfs = _candidate_pairs(
        origins_df, checkpoint(targets_df), radius_m, limit, max(crowded_above, limit)
    )
    distances_df = project(
        union_all(candidate_dfs),
        "site_id",
        "location_id",
        "location_name",
        distance_m=haversine_distance_m(
            "site_latitude", "site_longitude", "latitude", "longitude"
        ),
    )
    ranked_df = with_expressions(
        distances_df.filter(f"distance_m <= {double(radius_m)}"),
        distance_rank="row_number() OVER (PARTITION BY site_id ORDER BY distance_m, location_id)",
    )
    return ranked_df.filter(f"distance_rank <= {limit}")


def _candidate_pairs(
    origins_df: DataFrame,
    targets_df: DataFrame,
    radius_m: float,
    limit: int,
    crowded_above: int,
) -> Iterator[DataFrame]:
    """Yield, per grid level, the site-location pairs from cells that are not subdivided further."""
    search_radius_m = radius_m + _TOLERANCE_M
    cell_width = 2 * search_radius_m
    corners = product((0, 1), repeat=len(_AXES))
    covering_cells_expr = array(
        _grid_cell_expr("origin", cell_width, shift=-search_radius_m, corner=corner)
        for corner in corners
    )
    probes_df = with_expressions(origins_df, cube=f"explode({covering_cells_expr})")
    while True:
        targets_df = with_expressions(
            targets_df, cube=_grid_cell_expr("target", cell_width)
        )
        counts_df = aggregate_by(targets_df, ["cube"], n_locations="count(*)")
        dense_cells_df = counts_df.filter(f"n_locations > {crowded_above}")
        if cell_width < _MIN_CELL_WIDTH_M or dense_cells_df.isEmpty():
            yield probes_df.join(targets_df, "cube")
            return
        dense_cells_df = checkpoint(dense_cells_df)
        yield probes_df.join(
            targets_df.join(dense_cells_df, "cube", "left_anti"), "cube"
        )
        targets_df = checkpoint(
            _limit_per_coordinate(
                targets_df.join(dense_cells_df, "cube", "left_semi"), limit
            )
        )
        cell_width /= _SUBCELLS_PER_EDGE
        probes_df = checkpoint(
            _prune_subcells(probes_df, targets_df, cell_width, search_radius_m, limit)
        )


def _grid_cell_expr(
    point: str,
    cell_width: float,
    shift: float = 0.0,
    corner: tuple[int, ...] = (0, 0, 0),
) -> str:
    return struct(
        **{
            axis: f"floor(({point}.{axis} + {double(shift)}) / {double(cell_width)}) + {offset}"
            for axis, offset in zip(_AXES, corner)
        }
    )


def _limit_per_coordinate(targets_df: DataFrame, limit: int) -> DataFrame:
    """Keep the ``limit`` lowest ids per coordinate; ties break by id, so no others can qualify."""
    rank_expr = (
        "row_number() OVER (PARTITION BY latitude, longitude ORDER BY location_id)"
    )
    return (
        with_expressions(targets_df, _place=rank_expr)
        .filter(f"_place <= {limit}")
        .drop("_place")
    )


def _prune_subcells(
    probes_df: DataFrame,
    targets_df: DataFrame,
    cell_width: float,
    search_radius_m: float,
    limit: int,
) -> DataFrame:
    """Expand probes to subcells, pruning those that cannot contain a nearest location.

    A subcell is pruned if it is outside the search radius, or if another subcell with at least
    ``limit`` locations lies entirely closer to the site.
    """
    subcells_df = aggregate_by(
        with_expressions(targets_df, part=_grid_cell_expr("target", cell_width)),
        ["cube", "part"],
        n_locations="count(*)",
        low=struct(**{axis: f"min(target.{axis})" for axis in _AXES}),
        high=struct(**{axis: f"max(target.{axis})" for axis in _AXES}),
    )

    def euclidean_norm(axis_template: str) -> str:
        return f"sqrt({' + '.join(f'pow({axis_template.format(axis)}, 2)' for axis in _AXES)})"

    min_distance_expr = euclidean_norm(
        "greatest(low.{0} - origin.{0}, origin.{0} - high.{0}, 0D)"
    )
    max_distance_expr = euclidean_norm(
        "greatest(high.{0} - origin.{0}, origin.{0} - low.{0})"
    )
    upper_bound_expr = f"min(if(n_locations >= {limit}, {max_distance_expr}, NULL)) OVER (PARTITION BY site_id)"
    bounded_df = with_expressions(
        probes_df.join(subcells_df, "cube"), enough_within=upper_bound_expr
    )
    candidates_df = bounded_df.filter(
        f"{min_distance_expr} <= least(enough_within + {double(_TOLERANCE_M)}, {double(search_radius_m)})"
    )
    return with_expressions(candidates_df, cube="part").selectExpr(*probes_df.columns)
