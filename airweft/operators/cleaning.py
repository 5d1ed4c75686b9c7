"""Schema conformance, and dropping or imputing missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from airweft.functions.scalars import finite_or_null
from airweft.functions.times import parse_utc_timestamp
from airweft.operators.frames import with_expressions
from airweft.operators.quantiles import with_site_quantiles
from airweft.operators.series import fill_gaps
from airweft.schemas import FILLED_MEASURE_COLUMNS, MEASURE_COLUMNS


def conform_schema(
    df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Cast input from any source to the types that the other operators expect.

    Each of ``measures`` becomes a finite double or null, even if the column is missing or a string.
    A string ``ts`` is parsed from ISO format to a UTC timestamp, or null if parsing fails.
    """
    dtypes = dict(df.dtypes)
    cast_exprs = {
        name: (
            finite_or_null(f"try_cast({name} AS DOUBLE)")
            if name in dtypes
            else "double(NULL)"
        )
        for name in measures
    }
    if dtypes.get("ts") == "string":
        cast_exprs["ts"] = parse_utc_timestamp("ts")
    return with_expressions(df, **cast_exprs)


def drop_incomplete(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def fill_from_modeled(
    df: DataFrame, columns: Sequence[str] = ("ground_pm25",)
) -> DataFrame:
    """Fill nulls in ``columns`` with the row's modeled PM2.5."""
    return with_expressions(
        df, **{name: f"coalesce({name}, modeled_pm25)" for name in columns}
    )


def fill_history(history_df: DataFrame) -> DataFrame:
    """Fill gaps in each series' model inputs, then fill null ground PM2.5 with modeled PM2.5."""
    return fill_from_modeled(fill_gaps(history_df, FILLED_MEASURE_COLUMNS))


def impute_median(
    history_df: DataFrame, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Replace nulls with the site's exact median; ``n_imputed`` counts imputed values per row."""
    medians = {name: f"{name}_quantiles[0]" for name in measures}
    imputed_flags = (
        f"int({name} IS NULL AND {median} IS NOT NULL)"
        for name, median in medians.items()
    )
    imputed_df = with_expressions(
        with_site_quantiles(history_df, measures, [0.5]),
        **{name: f"coalesce({name}, {median})" for name, median in medians.items()},
        n_imputed=" + ".join(imputed_flags),
    )
    return imputed_df.selectExpr(*history_df.columns, "n_imputed")
