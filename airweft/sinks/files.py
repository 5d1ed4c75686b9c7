"""CSV and JSON exports that round-trip losslessly."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructType

from airweft import folders
from airweft.errors import AirweftError
from airweft.functions.documents import nullify_non_finite
from airweft.functions.scalars import identifier
from airweft.operators.frames import project

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``path`` contains anything but an export."""
    if not folders.contains_only_matching(
        df.sparkSession, path, "{part-*,_SUCCESS,_temporary}"
    ):
        raise AirweftError(
            f"{path} holds something other than an export, and is left as it is."
        )
    return df.write.mode("overwrite")


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV export at ``path`` with ``df``, and return the data read back from it."""
    create_overwrite_writer(df, path).options(**CSV_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. Files stay splittable unless a string column requires multiline parsing."""
    has_string_column = any(isinstance(field.dataType, StringType) for field in schema)
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=has_string_column)
        .csv(path)
    )


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, including in nested fields."""
    cleaned_exprs = {
        field.name: nullify_non_finite(identifier(field.name), field.dataType)
        for field in df.schema
    }
    return project(df, **cleaned_exprs)


def export_json(df: DataFrame, path: str) -> None:
    """Overwrite the export at ``path`` with one strictly valid JSON document per line.

    Null fields are included, and timestamps are written as ISO 8601 strings.
    """
    create_overwrite_writer(replace_non_finite_with_null(df), path).options(
        **JSON_OPTIONS
    ).json(path)


def read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON export with the given DDL schema, failing on any record that does not match."""
    return spark.read.schema(schema).options(**JSON_OPTIONS, mode="FAILFAST").json(path)
