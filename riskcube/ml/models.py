"""Logistic regression baseline and random forest models, each bundled with its fitted preprocessor."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcube.functions.metrics import is_binary
from riskcube.functions.sql import double, quoted, text
from riskcube.ml.forest import (
    FittedForest,
    ForestEstimator,
    class_quotas,
    downsample_by_class,
    partition_examples,
)
from riskcube.ml.preparation import (
    ClippingImputer,
    Preprocessor,
    Standardizer,
    assemble_features,
)
from riskcube.operators.classes import SEED, with_class_weights, class_sizes
from riskcube.operators.cleaning import is_complete, null_non_finite
from riskcube.presets import CORE_FEATURES, FEATURES, LABEL, MEASURES
from riskcube.runtime import run_concurrently
from riskcube.schema import require_columns
from riskcube.sources.storage import Folder

log = logging.getLogger(__name__)

FOREST_TREES = 300
FOREST_DEPTH = 6
MAX_FOREST_DEPTH = 30
FOREST_BINS = 128
FOREST_TRAINING_ROWS = 2_000_000
TOP_FEATURES = 15

_ESTIMATOR_COLUMN_PARAMS = {
    "featuresCol": "_vector",
    "labelCol": "_label",
    "weightCol": "_weight",
    "rawPredictionCol": "_margins",
    "probabilityCol": "_probabilities",
    "predictionCol": "_prediction",
}


@dataclass(frozen=True)
class RiskModel:
    """A fitted classifier with the preprocessor and metadata needed to score raw rows.

    ``required`` lists the features that must be non-null; the preprocessor imputes the others.
    """

    name: ClassVar[str]
    preparation_type: ClassVar[type[Preprocessor]]
    classifier_type: ClassVar[type[LogisticRegressionModel | FittedForest]]

    features: Sequence[str]
    required: Sequence[str]
    train_rows: int
    preparation: Preprocessor
    classifier: LogisticRegressionModel | FittedForest

    def scorable(self, df: DataFrame) -> DataFrame:
        """Return the rows for which :meth:`score` produces a non-null probability."""
        require_columns(df.columns, self.features)
        return null_non_finite(df).filter(is_complete(self.required))

    def score(self, df: DataFrame, name: str = "probability") -> DataFrame:
        """Add the probability of label 1, or null if a required feature is missing. Supports streaming input."""
        assembled_df = assemble_features(
            null_non_finite(df), self.features, self.preparation, "_values"
        )
        is_scorable = is_complete(self.required)
        placeholder = F.array_repeat(F.lit(0.0), len(self.features))
        examples_df = assembled_df.withColumn(
            "_values", F.when(is_scorable, F.col("_values")).otherwise(placeholder)
        )
        scored_df = self.classifier.transform(_with_vectors(examples_df))
        probability = F.when(is_scorable, vector_to_array("_probabilities")[1])
        return scored_df.withColumn(name, probability).selectExpr(
            *map(quoted, dict.fromkeys([*df.columns, name]))
        )

    def save(self, models_dir: Folder) -> Folder:
        """Save the model as a new version and return its folder. It supersedes earlier versions once committed."""
        return save_models({self.name: self}, models_dir)

    def write(self, folder: Folder) -> None:
        with folder.writing() as manifest:
            self.preparation.save(folder)
            self.classifier.save((folder / "classifier").path)
            manifest.update(
                features=list(self.features),
                required=list(self.required),
                train_rows=self.train_rows,
            )

    @classmethod
    def load(cls, models_dir: Folder) -> Self:
        """Load the latest saved model. Raises ``FileNotFoundError`` if any of its artifacts is missing."""
        folder = find_latest_version(models_dir, cls.name) / cls.name
        manifest = folder.require_finished(f"Model '{cls.name}'")
        preprocessor = cls.preparation_type.load(folder)
        classifier = cls.classifier_type.load(
            (folder / "classifier").require("Classifier").path
        )
        return cls(
            manifest["features"],
            manifest["required"],
            manifest["train_rows"],
            preprocessor,
            classifier,
        )


def _select_valid_rows(
    df: DataFrame, features: Sequence[str], required: Sequence[str], label: str
) -> DataFrame:
    require_columns(df.columns, [*features, label])
    selected_df = null_non_finite(
        df.selectExpr(*map(quoted, features), f"{quoted(label)} AS _label")
    )
    return selected_df.filter(is_binary("_label") & is_complete(required))


def _binary_class_sizes(df: DataFrame) -> dict[int, int]:
    sizes = class_sizes(df, "_label")
    if len(sizes) < 2:
        raise ValueError(
            f"Training needs usable rows of both classes, but found the labels {sorted(sizes)}"
        )
    return sizes


def _prepare_examples(
    df: DataFrame,
    features: Sequence[str],
    fit_preprocessor: Callable[[], Preprocessor],
    balanced: bool,
) -> tuple[DataFrame, Preprocessor, dict[int, int]]:
    """Return the training examples (_values, _label, _weight), the fitted preprocessor and the class sizes."""
    sizes, preprocessor = run_concurrently(
        df.sparkSession, [lambda: _binary_class_sizes(df), fit_preprocessor]
    )
    weighted_df = (
        with_class_weights(df, "_label", "_weight", sizes)
        if balanced
        else df.withColumn("_weight", F.lit(1.0))
    )
    examples_df = assemble_features(
        weighted_df, features, preprocessor, "_values"
    ).select("_values", "_label", "_weight")
    return examples_df, preprocessor, sizes


def _with_vectors(examples_df: DataFrame) -> DataFrame:
    return examples_df.withColumn("_vector", array_to_vector("_values"))


def _create_literal_df(
    spark: SparkSession, columns: str, rows: Sequence[str]
) -> DataFrame:
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(f'({row})' for row in rows)} AS fitted({columns})"
    )


class LogisticModel(RiskModel):
    """L2-regularised logistic regression on standardised measures and unscaled codes."""

    name = "lr"
    preparation_type = Standardizer
    classifier_type = LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = CORE_FEATURES,
        measures: Sequence[str] = MEASURES,
        label: str = LABEL,
        *,
        balanced: bool = True,
        penalty: float = 1.0,
        max_iterations: int = 1000,
    ) -> LogisticModel:
        """Fit on rows with a label of 0 or 1 and no missing features.

        Minimises the weighted sum of log losses plus ``penalty`` / 2 times the sum of the squared
        coefficients. The intercept is not penalised.
        """
        valid_df = _select_valid_rows(df, features, features, label)
        examples_df, scaler, sizes = _prepare_examples(
            valid_df, features, lambda: Standardizer.fit(valid_df, measures), balanced
        )
        num_rows = sum(sizes.values())
        # MLlib divides the loss by the total weight, which equals the row count.
        estimator = LogisticRegression(
            regParam=penalty / num_rows,
            standardization=False,
            maxIter=max_iterations,
            tol=1e-12,
            **_ESTIMATOR_COLUMN_PARAMS,
        )
        return cls(
            features,
            features,
            num_rows,
            scaler,
            estimator.fit(_with_vectors(examples_df)),
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term`` (a feature or 'intercept') with its ``coefficient`` in log-odds."""
        terms = zip(
            [*self.features, "intercept"],
            [*self.classifier.coefficients.toArray(), self.classifier.intercept],
        )
        return _create_literal_df(
            spark,
            "term, coefficient",
            [f"{text(term)}, {double(value)}" for term, value in terms],
        )


class ForestModel(RiskModel):
    """A random forest on imputed, clipped measures and raw codes."""

    name = "rf"
    preparation_type = ClippingImputer
    classifier_type = FittedForest

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        measures: Sequence[str] = MEASURES,
        label: str = LABEL,
        *,
        trees: int = FOREST_TREES,
        max_depth: int = FOREST_DEPTH,
        min_leaf_rows: int = 1,
        max_bins: int = FOREST_BINS,
        max_training_rows: int = FOREST_TRAINING_ROWS,
        balanced: bool = True,
        seed: int = SEED,
        cache_nodes: bool = True,
    ) -> ForestModel:
        """Fit on rows with a label of 0 or 1 and no missing features other than measures.

        Trees are trained on bootstrap samples using Gini impurity, and each split considers the square root
        of the number of features. Each level of depth costs another pass over the data. ``cache_nodes``
        makes those passes about a third faster, at the cost of a few more cached bytes per row and tree.
        A feature with more than ``max_bins`` distinct values is discretised into that many quantile bins.

        Training uses a seeded, stratified sample of about ``max_training_rows`` rows, or all rows if the input
        is within that limit. Medians, clipping bounds and class weights are always computed from all rows.
        """
        if min(max_bins, max_training_rows) < 2:
            raise ValueError("A forest needs two bins and two training rows at least")
        if trees < 1 or min_leaf_rows < 1 or not 0 <= max_depth <= MAX_FOREST_DEPTH:
            raise ValueError(
                f"A forest needs a tree, a row per leaf and a depth of at most {MAX_FOREST_DEPTH}"
            )
        required = [name for name in features if name not in measures]
        valid_df = _select_valid_rows(df, features, required, label)
        examples_df, imputer, sizes = _prepare_examples(
            valid_df,
            features,
            lambda: ClippingImputer.fit(valid_df, measures),
            balanced,
        )
        estimator = ForestEstimator(
            numTrees=trees,
            maxDepth=max_depth,
            maxBins=max_bins,
            minInstancesPerNode=min_leaf_rows,
            featureSubsetStrategy=str(math.isqrt(len(features))),
            impurity="gini",
            bootstrap=True,
            seed=seed,
            cacheNodeIds=cache_nodes,
            **_ESTIMATOR_COLUMN_PARAMS,
        )
        quotas = class_quotas(sizes, max_training_rows)
        fractions = {
            class_value: quotas[class_value] / size
            for class_value, size in sizes.items()
        }
        sampled_df = downsample_by_class(
            examples_df.groupBy(examples_df.columns).count(), fractions, seed
        )
        forest = estimator.fit(
            _with_vectors(partition_examples(sampled_df, sum(quotas.values()), trees))
        )
        return cls(features, required, sum(sizes.values()), imputer, forest)

    def ranked_features(self, top_n: int | None = None) -> list[tuple[str, float]]:
        """Return the top features with their normalised impurity-based importances, breaking ties by name."""
        importances = zip(
            self.features, self.classifier.featureImportances.toArray().tolist()
        )
        return sorted(importances, key=lambda item: (-item[1], item[0]))[:top_n]

    def importances(self, spark: SparkSession, top_n: int | None = None) -> DataFrame:
        """Return :meth:`ranked_features` as a DataFrame of feature, importance and rank_no."""
        ranked = enumerate(self.ranked_features(top_n), start=1)
        rows = [
            f"{text(name)}, {double(importance)}, {rank}L"
            for rank, (name, importance) in ranked
        ]
        return _create_literal_df(spark, "feature, importance, rank_no", rows)

    def write(self, folder: Folder) -> None:
        """Write the model, then save its most important features to ``top_features.json`` and log them."""
        super().write(folder)
        top_features = dict(self.ranked_features(TOP_FEATURES))
        folder.write_json("top_features", top_features)
        log.info("The forest's most important features are %s", ", ".join(top_features))


MODEL_TYPES: dict[str, type[LogisticModel | ForestModel]] = {
    model_type.name: model_type for model_type in (LogisticModel, ForestModel)
}


def save_models(
    fitted_models: Mapping[str, RiskModel],
    models_dir: Folder,
    *extra_writers: Callable[[Folder], object],
) -> Folder:
    """Save the models and the output of ``extra_writers`` as one new version, and return its folder.

    The commit is atomic: readers keep seeing the previous models unless and until every write succeeds.
    """
    version = models_dir.new_version()
    write_tasks = [
        partial(model.write, version / model.name) for model in fitted_models.values()
    ]
    with version.writing() as manifest:
        run_concurrently(
            models_dir.spark,
            [*write_tasks, *[partial(writer, version) for writer in extra_writers]],
        )
        manifest["models"] = [model.name for model in fitted_models.values()]
    return version


def find_latest_version(models_dir: Folder, model_name: str) -> Folder:
    """Return the latest version folder that contains the model, or ``models_dir`` if there is none."""
    matching_dirs = (
        version.folder
        for version in models_dir.finished_versions()
        if model_name in version.manifest["models"]
    )
    return next(matching_dirs, models_dir)


def load_models(models_dir: Folder) -> dict[str, RiskModel]:
    """Load both saved models, keyed by name."""
    load_tasks = [
        partial(model_type.load, models_dir) for model_type in MODEL_TYPES.values()
    ]
    return dict(zip(MODEL_TYPES, run_concurrently(models_dir.spark, load_tasks)))
