"""Tests that the grid-based nearest-neighbour search matches a brute-force search."""

import numpy as np
import pytest

from airweft.operators.proximity import locations_near_sites
from tests.support import create_df, records

LOCATION_SCHEMA = (
    "location_id BIGINT, location_name STRING, latitude DOUBLE, longitude DOUBLE"
)
# (centre, standard deviation) in degrees for a city, the antimeridian and the North Pole.
CLUSTERS = [
    ((48.2, 16.4), (0.02, 0.02)),
    ((-5, 180), (0.3, 0.3)),
    ((89.9, 0), (0.1, 120)),
]


def make_random_points(rng, n_per_cluster: int, widen: float = 1) -> np.ndarray:
    points = np.vstack(
        [
            rng.normal(centre, np.multiply(sd, widen), (n_per_cluster, 2))
            for centre, sd in CLUSTERS
        ]
    )
    return np.column_stack(
        [points[:, 0].clip(max=90), (points[:, 1] + 180) % 360 - 180]
    )


def to_unit_vectors(points: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(points).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
    )


@pytest.mark.parametrize("crowded_above", [12, 10_000])
def test_nearest_locations_match_brute_force(spark, crowded_above):
    rng = np.random.default_rng(3)
    sites = make_random_points(rng, 25, widen=3)
    locations = make_random_points(rng, 300)
    locations = np.vstack([locations, np.repeat(sites[:1], 40, axis=0)])
    expected = []
    for site_id, site_vector in enumerate(to_unit_vectors(sites)):
        distances_m = (
            2
            * 6_371_000
            * np.arcsin(
                np.linalg.norm(to_unit_vectors(locations) - site_vector, axis=1) / 2
            )
        )
        nearest = np.argsort(distances_m.round(6), kind="stable")[:10]
        expected += [
            (site_id, distances_m[i]) for i in nearest if distances_m[i] <= 25_000
        ]

    def create_points_df(points, id_column, schema):
        rows = [
            {id_column: i, "latitude": lat, "longitude": lon}
            for i, (lat, lon) in enumerate(points)
        ]
        return create_df(spark, rows, schema)

    nearby_df = locations_near_sites(
        create_points_df(sites, "site_id", "sites"),
        create_points_df(locations, "location_id", LOCATION_SCHEMA),
        crowded_above=crowded_above,
    )
    result = records(nearby_df, "site_id", "distance_rank")
    actual = [(row["site_id"], row["distance_m"]) for row in result]
    np.testing.assert_allclose(actual, expected, atol=1e-5)
    assert [row["location_id"] for row in result[:10]] == [*range(900, 910)]
    assert len({(row["site_id"], row["location_id"]) for row in result}) == len(result)
