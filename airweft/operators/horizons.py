"""Apply one model per forecast horizon to the same DataFrame."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, when

from airweft.functions.scalars import struct
from airweft.models.model import Model, Models
from airweft.operators.frames import project, explode_structs
from airweft.schemas import KEY_COLUMNS

# A transform that adds a column with the given name to a DataFrame.
AddColumn = Callable[[DataFrame, str], DataFrame]


def by_horizon(values: Mapping[int, str], sql_type: str) -> str:
    """Build a SQL expression mapping ``horizon_hours`` to its value, or null if it has none."""
    null_expr = f"CAST(NULL AS {sql_type})"
    cases = " ".join(f"WHEN {hours} THEN {value}" for hours, value in values.items())
    return f"CASE horizon_hours {cases} ELSE {null_expr} END" if values else null_expr


def explode_horizons(
    df: DataFrame,
    keep: Sequence[str],
    transforms: Mapping[int, AddColumn],
    field_ddl: str,
) -> DataFrame:
    """Apply each horizon's transform and return one row per input row and horizon.

    ``field_ddl`` gives the name and type of the output value column.
    """
    name, sql_type = field_ddl.split(maxsplit=1)
    if not transforms:
        null_columns = {"horizon_hours": "int(NULL)", name: f"CAST(NULL AS {sql_type})"}
        return project(df.limit(0), *keep, **null_columns)
    for hours, add_column in transforms.items():
        df = add_column(df, f"_at_{hours}")
    return explode_structs(
        df, keep, (struct(horizon_hours=h, **{name: f"_at_{h}"}) for h in transforms)
    )


def score(
    features: DataFrame, models: Models, keep: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Score every row with every model, returning the unclamped ``prediction``."""
    transforms = {hours: model.with_prediction for hours, model in models.items()}
    return explode_horizons(features, keep, transforms, "prediction DOUBLE")


def predict_for_row_horizon(models: Mapping[int, Model]) -> Column:
    """Return each labelled row's prediction from its horizon's model, or null if there is none."""
    cases = [
        when(expr(f"horizon_hours = {hours}"), model.prediction())
        for hours, model in models.items()
    ]
    return coalesce(*cases, expr("double(NULL)"))
