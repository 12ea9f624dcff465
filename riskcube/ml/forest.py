"""Helpers for MLlib's random forest: training data sampling and partitioning, and a lightweight model wrapper."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.sql import double
from riskcube.sources.scratch import checkpoint

# MLlib caches one bootstrap count per row and tree, so tasks are sized by rows * trees rather than by bytes.
ROW_TREE_BUDGET_PER_TASK = 20_000_000
MIN_TASKS = 8
BUCKETS_PER_TASK = 16


def class_quotas(sizes: Mapping[int, int], max_rows: int) -> dict[int, int]:
    """Split ``max_rows`` training rows evenly across classes, reallocating any quota a small class cannot fill."""
    quotas = {}
    for label, size in sorted(sizes.items(), key=lambda item: item[::-1]):
        quotas[label] = min(
            size, (max_rows - sum(quotas.values())) // (len(sizes) - len(quotas))
        )
    return quotas


def downsample_by_class(
    counts_df: DataFrame, fractions: Mapping[int, float], seed: int
) -> DataFrame:
    """Scale each distinct example's ``count`` by its class's sampling fraction, and upweight it to compensate.

    Counts are rounded up or down using a hash of the example, so the result is independent of row order
    and partitioning.
    """
    fraction_sql = f"map({', '.join(f'{label}, {double(value)}' for label, value in fractions.items())})[int(_label)]"
    uniform_sql = f"pmod(xxhash64({seed}L, _values, _label), 1000000) / 1000000"
    sampled_cols = {
        "count": F.expr(f"floor(count * {fraction_sql} + {uniform_sql})"),
        "_weight": F.expr(f"_weight / {fraction_sql}"),
    }
    return counts_df.withColumns(sampled_cols).filter("count > 0")


def partition_examples(counts_df: DataFrame, num_rows: int, trees: int) -> DataFrame:
    """Repeat each distinct example ``count`` times, spreading the roughly ``num_rows`` rows evenly over partitions.

    MLlib seeds the bootstrap per partition. The partitioning depends only on the examples and the number of
    trees, so the forest is reproducible on any cluster, regardless of input order or partitioning.
    Duplicate rows are shuffled as buckets with a count, and frequent rows are split across several buckets.
    """
    columns = [name for name in counts_df.columns if name != "count"]
    num_partitions = max(
        MIN_TASKS, math.ceil(num_rows * trees / ROW_TREE_BUDGET_PER_TASK)
    )
    bucket_size = math.ceil(num_rows / num_partitions / BUCKETS_PER_TASK)
    bucket_keys = [*columns, "_first"]
    return checkpoint(
        counts_df.selectExpr(
            "*", f"explode(sequence(0L, count - 1, {bucket_size}L)) AS _first"
        )
        .repartition(num_partitions, *bucket_keys)
        .sortWithinPartitions(*bucket_keys)
        .selectExpr(
            "*",
            f"explode(sequence(1L, least(count - _first, {bucket_size}L))) AS _copy",
        )
        .select(columns)
    )


class FittedForest(RandomForestClassificationModel):
    """A fitted forest that wraps its ``trees`` lazily and is saved in MLlib's native format.

    PySpark 4.1 wraps every tree as a side effect of listing a model's parameters. For 300 trees that is
    18,000 JVM calls on each fit and each load, for objects that scoring never uses.
    """

    @property
    def trees(self) -> list:
        return super().trees

    @classmethod
    def load(cls, path: str) -> FittedForest:
        model = cls(RandomForestClassificationModel.read()._jread.load(path))
        model._transfer_params_from_java()
        return model


class ForestEstimator(RandomForestClassifier):
    """A random forest estimator that returns a :class:`FittedForest`."""

    def _create_model(self, java_model) -> FittedForest:
        return FittedForest(java_model)
