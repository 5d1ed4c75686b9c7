"""Feature standardisation, with the fitted statistics retained for scoring."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import batched

from pyspark.sql import DataFrame

from airweft.errors import NoUsableRowsError
from airweft.functions.scalars import array, double, identifier
from airweft.operators.frames import with_expressions, aggregate_by

# Each feature needs seven aggregation buffer fields, and Spark skips whole-stage codegen above 100.
_FEATURES_PER_SCAN = 9


@dataclass(frozen=True)
class Scaler:
    """Features in model order, with the ``center`` and ``spread`` used to standardise each."""

    features: tuple[str, ...]
    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit each feature's mean and population standard deviation. Constants get a spread of 1."""
        is_constant_sql = "min({0}) = max({0})"
        center_sql = f"if({is_constant_sql}, min({{0}}), avg({{0}}))"
        spread_sql = f"if({is_constant_sql}, 1D, stddev_pop({{0}}))"
        stats = aggregate_by(
            df,
            [],
            n_rows="count(*)",
            centers=array(map(center_sql.format, features)),
            spreads=array(map(spread_sql.format, features)),
        ).first()
        if not stats.n_rows:
            raise NoUsableRowsError("There are no training rows to take a scale from.")
        return cls(tuple(features), tuple(stats.centers), tuple(stats.spreads))

    @classmethod
    def fit_stored(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Like ``fit``, but with one scan per batch of features, which is faster on columnar data."""
        partial_fits = [
            astuple(cls.fit(df, batch))
            for batch in batched(features, _FEATURES_PER_SCAN)
        ]
        return cls(*(sum(field_values, ()) for field_values in zip(*partial_fits)))

    @classmethod
    def identity(cls, features: Sequence[str]) -> "Scaler":
        """Return a scaler that leaves every feature unchanged."""
        return cls(tuple(features), (0.0,) * len(features), (1.0,) * len(features))

    def settled(self) -> "Scaler":
        """Return a copy rounded to 12 significant digits, as the rest depend on summation order."""
        centers, spreads = (
            tuple(float(f"{value:.12g}") for value in values)
            for values in (self.centers, self.spreads)
        )
        return Scaler(self.features, centers, spreads)

    def scaled(self) -> dict[str, str]:
        """Return a SQL expression for each standardised feature, keyed by feature name."""
        return {
            name: f"(({identifier(name)} - {double(center)}) / {double(spread)})"
            for name, center, spread in zip(self.features, self.centers, self.spreads)
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its standardised value."""
        return with_expressions(df, **self.scaled())
