"""Model registry: a Parquet table with one row per horizon, including scaler and feature order.

Linear and tree models are stored inline. MLlib models are saved next to the table in MLlib's
native format, and their rows hold the path.
"""

import uuid
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airweft import folders
from airweft.errors import AirweftError, MissingInputError
from airweft.functions.scalars import finite_or_null
from airweft.models.mllib import MLlibModel
from airweft.models.model import (
    MAX_NODES,
    Forecaster,
    Model,
    Models,
    validate_model_size,
)
from airweft.models.scaling import Scaler
from airweft.operators.frames import with_expressions
from airweft.schemas import HORIZONS, REGISTRY_SCHEMA
from airweft.sinks.files import create_overwrite_writer
from airweft.sinks.keyed_table import KeyedTable

_INPUT_FIELDS = (
    "feature",
    "display_name",
    "center",
    "spread",
    "coefficient",
    "importance",
)
_SCALER_SCHEMA = "features ARRAY<STRING>, centers ARRAY<DOUBLE>, spreads ARRAY<DOUBLE>"


def save_models(spark: SparkSession, models: Models, path: str) -> None:
    """Upsert models by horizon into the registry at ``path``, leaving other horizons unchanged.

    The write is atomic: readers see the previous models until it commits.
    """
    mllib_paths = {}
    for horizon, model in models.items():
        if isinstance(model, MLlibModel):
            mllib_paths[horizon] = f"mllib/{uuid.uuid4().hex}"
            model.pipeline.save(f"{path}/{mllib_paths[horizon]}")
    _table(spark, path).upsert(models_table(spark, models, mllib_paths))


def load_models(
    spark: SparkSession, path: str, horizons: Sequence[int] = HORIZONS
) -> dict[int, Forecaster]:
    """Load the models for ``horizons`` in ascending order, skipping horizons without one.

    ``path`` is a directory written by ``save_models``, or any Parquet table with the same columns.
    """
    if not folders.exists(spark, path):
        raise MissingInputError(f"There are no models in {path}.")
    table = _table(spark, path)
    registry_df = (
        table.read()
        if table.exists()
        else spark.read.schema(REGISTRY_SCHEMA).parquet(path)
    )
    size_limited_df = with_expressions(
        registry_df.where(f"horizon_hours IN ({', '.join(map(str, horizons))})"),
        rmse=finite_or_null("rmse"),
        n_nodes="size(nodes)",
        nodes=f"if(size(nodes) <= {MAX_NODES}, nodes, NULL)",
    )
    model_rows = (
        size_limited_df.limit(len(horizons) + 1).toArrow().sort_by("horizon_hours")
    )
    loaded_horizons = model_rows["horizon_hours"].to_pylist()
    if len(set(loaded_horizons)) < len(loaded_horizons):
        raise AirweftError(f"{path} holds more than one model for a horizon.")
    return {
        horizon: _from_row(model_rows.slice(i, 1), path)
        for i, horizon in enumerate(loaded_horizons)
    }


def registry_version(spark: SparkSession, path: str) -> str:
    """Return a version string that changes with the models at ``path``, without loading them."""
    latest_commit = next(
        folders.iter_completed_folders_reversed(spark, f"{path}/[0-9]*"), None
    )
    if latest_commit:
        return latest_commit
    files = folders.glob_paths(spark, f"{path}/*")
    return " ".join([path, str(folders.get_modification_time(spark, path)), *files])


def models_table(
    spark: SparkSession, models: Models, mllib_paths: Mapping[int, str] | None = None
) -> DataFrame:
    """Convert models to registry rows. Each MLlib model needs an entry in ``mllib_paths``."""
    schema = StructType.fromDDL(REGISTRY_SCHEMA)
    paths = mllib_paths or {}
    rows = [
        _to_row(horizon, model, paths.get(horizon)) for horizon, model in models.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def save_scaler(spark: SparkSession, scaler: Scaler, path: str) -> None:
    """Save a standalone scaler to ``path``, overwriting any existing one."""
    table = pa.table({name: [list(values)] for name, values in vars(scaler).items()})
    create_overwrite_writer(spark.createDataFrame(table, _SCALER_SCHEMA), path).parquet(
        path
    )


def load_scaler(spark: SparkSession, path: str) -> Scaler:
    """Load the scaler that ``save_scaler`` wrote to ``path``."""
    return Scaler(*map(tuple, spark.read.schema(_SCALER_SCHEMA).parquet(path).first()))


def _table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, REGISTRY_SCHEMA, ["horizon_hours"], compact_after=8)


def _to_row(horizon: int, model: Forecaster, mllib_path: str | None) -> dict:
    if mllib_path:
        model = Model(model.name, model.scaler, rmse=model.rmse)
    elif not isinstance(model, Model):
        raise AirweftError(
            f"Model {model.name!r} has no form that a row of the registry can hold."
        )
    nulls = [None] * len(model.features)
    inputs = zip(
        model.features,
        model.display_names,
        model.scaler.centers,
        model.scaler.spreads,
        model.coefficients or nulls,
        model.importances or nulls,
    )
    return {
        "horizon_hours": horizon,
        "model_name": model.name,
        "rmse": model.rmse,
        "intercept": model.intercept,
        "inputs": [dict(zip(_INPUT_FIELDS, entry)) for entry in inputs],
        "nodes": model.nodes.to_pylist() if model.nodes else [],
        "mllib_path": mllib_path,
    }


def _from_row(table: pa.Table, registry_path: str) -> Forecaster:
    row = table.drop_columns("nodes").to_pylist()[0]
    validate_model_size(row["model_name"], row["n_nodes"])
    inputs = {
        name: tuple(entry[name] for entry in row["inputs"]) for name in _INPUT_FIELDS
    }
    scaler = Scaler(inputs["feature"], inputs["center"], inputs["spread"])
    if row["mllib_path"]:
        pipeline = PipelineModel.load(f"{registry_path}/{row['mllib_path']}")
        return MLlibModel(row["model_name"], scaler, pipeline, row["rmse"])
    return Model(
        name=row["model_name"],
        scaler=scaler,
        intercept=row["intercept"],
        coefficients=inputs["coefficient"],
        importances=inputs["importance"],
        nodes=(
            pa.Table.from_struct_array(table["nodes"][0].values)
            if row["n_nodes"]
            else None
        ),
        labels=inputs["display_name"],
        rmse=row["rmse"],
    )
