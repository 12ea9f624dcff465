"""Preprocessors for measure columns, fitted on training data and then applied to any DataFrame.

MLlib's scaler uses the sample standard deviation and its imputer approximates the median. These use the
population standard deviation and exact quantiles, and are stored as plain JSON.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.numbers import finite
from riskcube.functions.sql import double, double_array, quoted, text
from riskcube.operators.cleaning import HIGH_QUANTILE, LOW_QUANTILE, Bounds, winsorize
from riskcube.operators.distribution import describe_counts, value_counts
from riskcube.schema import require_columns
from riskcube.sources.scratch import checkpoint
from riskcube.sources.storage import Folder


@dataclass(frozen=True)
class Preprocessor(ABC):
    """Base class for preprocessors whose fitted parameters are saved as ``<document>.json``."""

    document: ClassVar[str]

    @abstractmethod
    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their transformed values."""

    def save(self, folder: Folder) -> None:
        folder.write_json(self.document, asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(**folder.read_json(cls.document))


def _require_fitted_values(fitted_values: Mapping[str, float | None]) -> None:
    empty_columns = [name for name, value in fitted_values.items() if value is None]
    if empty_columns:
        raise ValueError(f"No training values to fit for: {', '.join(empty_columns)}")


@dataclass(frozen=True)
class Standardizer(Preprocessor):
    """Standardise columns by mean and population standard deviation. Constant columns use a scale of 1."""

    document = "scaling"
    means: Mapping[str, float | None]
    deviations: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], *, allow_empty: bool = False
    ) -> Standardizer:
        """Fit the scaler. A column with no finite values raises an error, or scales to null with ``allow_empty``."""
        require_columns(df.columns, columns)
        finite_df = df.select(*[finite(name).alias(name) for name in columns])
        stats = finite_df.selectExpr(*map(_mean_and_stddev_sql, columns)).first()
        means = {name: stats[name].mean for name in columns}
        if not allow_empty:
            _require_fitted_values(means)
        return cls(means, {name: stats[name].deviation or 1.0 for name in columns})

    def apply(self, df: DataFrame) -> DataFrame:
        require_columns(df.columns, self.means)
        scaled_cols = {
            name: (finite(name) - F.lit(mean)) / self.deviations[name]
            for name, mean in self.means.items()
        }
        return df.withColumns(scaled_cols)


def _mean_and_stddev_sql(name: str) -> str:
    column = quoted(name)
    stddev_sql = f"if(min({column}) < max({column}), stddev_pop({column}), 0D)"
    return f"struct(avg({column}) AS mean, {stddev_sql} AS deviation) AS {column}"


@dataclass(frozen=True)
class ClippingImputer(Preprocessor):
    """Impute missing values with the median, then clip to quantiles of the imputed training data."""

    document = "filling"
    medians: Mapping[str, float]
    bounds: Bounds

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        low: float = LOW_QUANTILE,
        high: float = HIGH_QUANTILE,
    ) -> ClippingImputer:
        """Fit in a single pass over the data, since imputation only reassigns the null count to the median."""
        counts_df = checkpoint(value_counts(df, columns))
        medians = dict(
            describe_counts(counts_df, columns, {"median": 0.5})
            .select("column_name", "median")
            .collect()
        )
        _require_fitted_values(medians)
        map_entries_sql = ", ".join(
            f"{text(name)}, {double(median)}" for name, median in medians.items()
        )
        imputed_df = counts_df.withColumn(
            "value", F.expr(f"coalesce(value, map({map_entries_sql})[column_name])")
        )
        bounds_df = describe_counts(imputed_df, columns, {"low": low, "high": high})
        return cls(
            medians,
            dict(bounds_df.select("column_name", F.array("low", "high")).collect()),
        )

    def fill(self, df: DataFrame) -> DataFrame:
        """Impute missing values with the medians, without clipping."""
        require_columns(df.columns, self.medians)
        return df.withColumns(
            {
                name: F.coalesce(finite(name), F.lit(median))
                for name, median in self.medians.items()
            }
        )

    def apply(self, df: DataFrame) -> DataFrame:
        return winsorize(self.fill(df), self.bounds)


def assemble_features(
    df: DataFrame,
    features: Sequence[str],
    preprocessor: Preprocessor | None = None,
    name: str = "features",
) -> DataFrame:
    """Add the preprocessed features as an array of doubles. Unimputed nulls stay null; input columns are unchanged."""
    require_columns(df.columns, features)
    packed_df = df.selectExpr("struct(*) AS _row", *map(quoted, features))
    preprocessed_df = preprocessor.apply(packed_df) if preprocessor else packed_df
    return preprocessed_df.selectExpr(
        "_row.*", f"{double_array(features)} AS {quoted(name)}"
    )
