"""Geospatial expressions for a spherical Earth. Angles are in degrees, distances in metres."""

EARTH_RADIUS_M = 6_371_000


def is_valid_coordinate(latitude: str, longitude: str) -> str:
    """Return whether the coordinates are in range; false or null if missing or out of range."""
    return f"({latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180)"


def haversine_distance_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> str:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = f"pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2)"
    lon_term = f"pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({latitude_a})) * cos(radians({latitude_b})) * {lon_term}"
    return f"(2 * {EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1D))))"


def to_cartesian(latitude: str, longitude: str) -> dict[str, str]:
    """Convert to Earth-centred coordinates, which are continuous at the antimeridian and poles."""
    xy_radius = f"{EARTH_RADIUS_M} * cos(radians({latitude}))"
    return {
        "x": f"{xy_radius} * cos(radians({longitude}))",
        "y": f"{xy_radius} * sin(radians({longitude}))",
        "z": f"{EARTH_RADIUS_M} * sin(radians({latitude}))",
    }
