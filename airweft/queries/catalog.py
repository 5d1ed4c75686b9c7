"""Registry of all predefined queries, keyed by name."""

import inspect

from pyspark.sql import DataFrame

from airweft.queries import (
    air_quality,
    explanation,
    features,
    forecasting,
    history,
    ingest,
    profiling,
    streams,
    training,
)

TOPICS = (
    ingest,
    history,
    features,
    air_quality,
    profiling,
    training,
    forecasting,
    explanation,
    streams,
)

QUERIES = {
    name: function
    for module in TOPICS
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and function.__annotations__["return"] is DataFrame
}
