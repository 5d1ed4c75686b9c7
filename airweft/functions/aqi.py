"""Air Quality Index (AQI) expressions: sub-indices, categories, health guidance and alerts."""

from collections.abc import Iterable, Sequence

from airweft.functions.scalars import double, round_half_even, text

Bands = Sequence[tuple[float, float]]

# Inclusive US AQI bands and their corresponding concentration breakpoints (µg/m³).
INDEX_BANDS = (
    (0, 50),
    (51, 100),
    (101, 150),
    (151, 200),
    (201, 300),
    (301, 400),
    (401, 500),
)
PM25_BANDS = (
    (0.0, 12.0),
    (12.1, 35.4),
    (35.5, 55.4),
    (55.5, 150.4),
    (150.5, 250.4),
    (250.5, 350.4),
    (350.5, 500.4),
)
PM10_BANDS = (
    (0, 54),
    (55, 154),
    (155, 254),
    (255, 354),
    (355, 424),
    (425, 504),
    (505, 604),
)

# Each category's inclusive upper bound, name and health guidance. The last category is unbounded.
CATEGORIES = (
    (50, "Good", "Air quality is satisfactory. Air pollution poses little or no risk."),
    (
        100,
        "Moderate",
        "Air quality is acceptable. Sensitive individuals may experience minor symptoms.",
    ),
    (
        150,
        "Unhealthy for Sensitive Groups",
        "Sensitive groups: Reduce prolonged or heavy exertion outdoors.",
    ),
    (
        200,
        "Unhealthy",
        "Everyone: Reduce prolonged exertion outdoors. "
        "Sensitive groups should avoid outdoor activity.",
    ),
    (300, "Very Unhealthy", "Everyone: Avoid outdoor activities. Keep windows closed."),
    (
        None,
        "Hazardous",
        "Health warning: Emergency conditions. Remain indoors and keep activity minimal.",
    ),
)

# An AQI above the threshold triggers an alert. Severities have inclusive upper bounds.
ALERT_THRESHOLD = 100
SEVERITIES = (
    (ALERT_THRESHOLD, None),
    (200, "warning"),
    (300, "high"),
    (500, "severe"),
    (None, "critical"),
)
ALERT_MESSAGE = "AQI alert: %s conditions detected (AQI = %.1f)."


def sub_index(concentration: str, bands: Bands, truncate: bool = False) -> str:
    """Compute a pollutant's sub-index by linear interpolation within its band, capped at 500.

    Negative concentrations yield null. Concentrations between two bands, such as a PM2.5 of 12.05,
    also yield null unless ``truncate`` is set, which maps them to the top of the lower band.
    """
    cases = [f"WHEN {concentration} > {double(bands[-1][1])} THEN {INDEX_BANDS[-1][1]}"]
    for (low, high), (index_low, index_high) in reversed(list(zip(bands, INDEX_BANDS))):
        slope = double((index_high - index_low) / (high - low))
        cases.append(
            f"WHEN {concentration} BETWEEN {double(low)} AND {double(high)} "
            f"THEN rint({slope} * ({concentration} - {double(low)}) + {index_low})"
        )
        if truncate:
            cases.append(f"WHEN {concentration} > {double(high)} THEN {index_high}")
    return f"CAST(CASE {' '.join(cases)} END AS INT)"


def mean_pm25_index(mean: str) -> str:
    """Compute the sub-index of a PM2.5 mean, rounded so summation order cannot change its band."""
    return sub_index(round_half_even(mean, 6), PM25_BANDS)


def composite_aqi(pm25: str, pm10: str, truncate: bool = False) -> str:
    """Return the greater of the PM2.5 and PM10 sub-indices, ignoring nulls."""
    sub_indices = sub_index(pm25, PM25_BANDS, truncate), sub_index(
        pm10, PM10_BANDS, truncate
    )
    return f"greatest({', '.join(sub_indices)})"


def category(aqi: str) -> str:
    """Return the AQI category name, or ``Unknown`` if the AQI is null."""
    return _threshold_case_expr(
        aqi, ((bound, name) for bound, name, _ in CATEGORIES), missing="Unknown"
    )


def guidance(aqi: str) -> str:
    """Return the health guidance for the AQI category."""
    return _threshold_case_expr(
        aqi, ((bound, advice) for bound, _, advice in CATEGORIES)
    )


def severity(aqi: str) -> str:
    """Return the alert severity, or null if the AQI does not trigger an alert."""
    return _threshold_case_expr(aqi, SEVERITIES)


def raises_alert(aqi: str) -> str:
    """Return whether the AQI exceeds the alert threshold."""
    return f"({aqi} > {ALERT_THRESHOLD})"


def alert_message(aqi: str) -> str:
    """Return the alert message, or null if the AQI does not trigger an alert."""
    message = f"format_string({text(ALERT_MESSAGE)}, {category(aqi)}, {round_half_even(aqi, 1)})"
    return f"if({raises_alert(aqi)}, {message}, NULL)"


def _threshold_case_expr(
    value: str,
    thresholds: Iterable[tuple[int | None, str | None]],
    missing: str | None = None,
) -> str:
    cases = (
        (
            f"ELSE {text(label)}"
            if bound is None
            else f"WHEN {value} <= {bound} THEN {text(label)}"
        )
        for bound, label in thresholds
    )
    return f"CASE WHEN {value} IS NULL THEN {text(missing)} {' '.join(cases)} END"
