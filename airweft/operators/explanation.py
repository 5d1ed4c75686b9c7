"""Model explainability: per-row feature contributions, ranked drivers and global importance.

Explanations have one row per input row and horizon, with a ``contributions`` array in the model's
feature order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from airweft.functions.scalars import array, double, round_half_even, struct, text
from airweft.models.model import Model, Models
from airweft.models.scaling import Scaler
from airweft.operators.frames import with_expressions, project, aggregate_by
from airweft.operators.horizons import AddColumn, by_horizon, explode_horizons
from airweft.operators.labels import horizon_targets
from airweft.schemas import AQI_FEATURES, KEY_COLUMNS


def weighted_contributions(
    features_df: DataFrame, models: Mapping[int, Model]
) -> DataFrame:
    """Approximate contributions as each scaled feature times its coefficient, importance or 0.

    For tree models these are not Shapley values and do not sum to the prediction. ``basis``
    indicates whether coefficients or importances were used.
    """

    def build_weighted_transform(model: Model) -> AddColumn:
        missing_weights = [None] * len(model.features)
        weights = tuple(
            (importance or 0.0) if coefficient is None else coefficient
            for coefficient, importance in zip(
                model.coefficients or missing_weights,
                model.importances or missing_weights,
            )
        )
        return lambda df, name: with_expressions(
            df, **{name: array(model.weighted(weights))}
        )

    basis_exprs = {
        h: text("importance" if m.trees else "coefficient") for h, m in models.items()
    }
    explained_df = _contributions_per_horizon(
        features_df,
        {hours: build_weighted_transform(model) for hours, model in models.items()},
    )
    return with_expressions(explained_df, basis=by_horizon(basis_exprs, "STRING"))


def shapley_values(features_df: DataFrame, models: Models) -> DataFrame:
    """Compute exact Shapley values, which together with ``base_value`` sum to the row's prediction.

    The background is the training covers for tree models and the feature centers for linear models.
    Use ``center_on_background`` to change the latter.
    """
    base_values = {hours: double(model.base_value) for hours, model in models.items()}
    contribution_fns = {
        hours: model.with_contributions for hours, model in models.items()
    }
    return with_expressions(
        _contributions_per_horizon(features_df, contribution_fns),
        base_value=by_horizon(base_values, "DOUBLE"),
    )


def center_on_background(model: Model, means: Mapping[str, float]) -> Model:
    """Return an equivalent linear model centered on the given background feature means."""
    centers = tuple(means[name] for name in model.features)
    old_scaler = model.scaler
    terms = zip(model.slopes, centers, old_scaler.centers, old_scaler.spreads)
    return replace(
        model,
        scaler=Scaler(old_scaler.features, centers, old_scaler.spreads),
        intercept=model.intercept
        + sum(slope * ((new - old) / scale) for slope, new, old, scale in terms),
    )


def center_on_training_hours(
    features_df: DataFrame, models: Mapping[int, Model]
) -> dict[int, Model]:
    """Return the linear models, each centered on the feature means of its horizon's labeled rows.

    Models whose horizon has no labeled rows are omitted.
    """
    linear_horizons = [hours for hours, model in models.items() if not model.trees]
    if not linear_horizons:
        return {}
    feature_names = dict.fromkeys(
        name for hours in linear_horizons for name in models[hours].features
    )
    means_df = aggregate_by(
        horizon_targets(features_df, linear_horizons),
        ["horizon_hours"],
        means=struct(**{name: f"avg({name})" for name in feature_names}),
    )
    return {
        hours: center_on_background(models[hours], background.asDict())
        for hours, background in sorted(means_df.collect())
    }


def pivot_contributions(
    explained_df: DataFrame, features: Sequence[str] = AQI_FEATURES
) -> DataFrame:
    """Replace the ``contributions`` array with one column per feature."""
    other_columns = [name for name in explained_df.columns if name != "contributions"]
    return project(
        explained_df,
        *other_columns,
        **{name: f"contributions[{i}]" for i, name in enumerate(features)},
    )


def global_importance(
    explained_df: DataFrame, models: Models, top_n: int = 20
) -> DataFrame:
    """Rank the ``top_n`` features per horizon by mean absolute contribution.

    Ties keep the model's feature order.
    """
    max_features = max((len(model.features) for model in models.values()), default=1)
    mean_abs_expr = array(
        f"avg(abs(get(contributions, {i})))" for i in range(max_features)
    )
    means_df = aggregate_by(
        explained_df, ["horizon_hours"], contributions=mean_abs_expr
    )
    ranked_df = means_df.selectExpr(
        "horizon_hours",
        f"posexplode(slice({_sorted_features_expr(models, 'contributions[n]')}, 1, {top_n}))",
    )
    return project(
        ranked_df,
        "horizon_hours",
        "col.feature",
        "col.display_name",
        mean_abs_shap="col.contribution",
        importance_rank="pos + 1",
    )


def ordered_drivers(latest_df: DataFrame, models: Models) -> DataFrame:
    """Build a ``drivers`` array per site and horizon, sorted by descending absolute contribution.

    Expects one row per site. Contributions are rounded to two decimals before sorting, and ties
    keep the model's feature order.
    """
    drivers_expr = _sorted_features_expr(models, round_half_even("contributions[n]", 2))
    return project(
        shapley_values(latest_df, models),
        "site_id",
        "horizon_hours",
        drivers=drivers_expr,
    )


def rank_drivers(drivers_df: DataFrame) -> DataFrame:
    """Explode ``drivers`` into ranked rows, flagging the top positive and negative contributors."""
    top_positions_df = with_expressions(
        drivers_df,
        top_up="array_position(transform(drivers, entry -> entry.contribution > 0), true)",
        top_down="array_position(transform(drivers, entry -> entry.contribution < 0), true)",
    )
    return project(
        top_positions_df.selectExpr("*", "posexplode_outer(drivers)"),
        "site_id",
        "horizon_hours",
        "col.*",
        driver_rank="pos + 1",
        is_top_increase="pos + 1 = top_up",
        is_top_decrease="pos + 1 = top_down",
    )


def rank_shap_values(explained_df: DataFrame, models: Models) -> DataFrame:
    """Return one row per unrounded Shapley value, ranked like drivers, with the ``prediction``."""
    drivers_expr = _sorted_features_expr(
        models, "contributions[n]", by=round_half_even("contributions[n]", 2)
    )
    prediction_expr = (
        "aggregate(contributions, base_value, (total, value) -> total + value)"
    )
    return project(
        with_expressions(explained_df, prediction=prediction_expr).selectExpr(
            "*", f"posexplode({drivers_expr})"
        ),
        "site_id",
        "horizon_hours",
        "col.feature",
        shap_value="col.contribution",
        driver_rank="pos + 1",
        base_value="base_value",
        prediction="prediction",
    )


def _contributions_per_horizon(
    features_df: DataFrame, contribution_fns: Mapping[int, AddColumn]
) -> DataFrame:
    return explode_horizons(
        features_df, KEY_COLUMNS, contribution_fns, "contributions ARRAY<DOUBLE>"
    )


def _sorted_features_expr(
    models: Models, value_expr: str, by: str | None = None
) -> str:
    """Build SQL for an array of the row's features, each with ``value_expr`` at its index ``n``.

    Entries are sorted by the descending absolute value of ``by``, which defaults to ``value_expr``.
    """
    feature_arrays = {
        hours: array(
            struct(feature=text(name), display_name=text(display_name))
            for name, display_name in zip(model.features, model.display_names)
        )
        for hours, model in models.items()
    }
    features_expr = by_horizon(
        feature_arrays, "ARRAY<STRUCT<feature: STRING, display_name: STRING>>"
    )
    entry = struct(
        feature="input.feature",
        display_name="input.display_name",
        contribution=value_expr,
    )
    sortable_entry = struct(
        strength=f"-abs({by or value_expr})", place="n", entry=entry
    )
    return (
        f"sort_array(transform({features_expr}, (input, n) -> {sortable_entry})).entry"
    )
