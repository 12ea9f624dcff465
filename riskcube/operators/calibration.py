"""Calibration by isotonic regression: the least-squares non-decreasing mapping from score to observed rate.

The pool adjacent violators algorithm (PAVA) gives the same result regardless of the order in which bins are merged.
Each range partition of the scores is therefore pooled independently, and the few remaining bins are then merged
``FAN_IN`` adjacent partitions at a time until one partition remains.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.batches import pool_violators
from riskcube.functions.sql import quoted
from riskcube.operators.evaluation import filter_evaluable_rows
from riskcube.sources.scratch import checkpoint

FAN_IN = 32


def fit_calibration_bins(
    df: DataFrame, score: str, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Fit score bins per group, each with one calibrated rate, numbered from 1 by ascending score and rate.

    Each bin has low_score, high_score, the row count ``n``, ``positives``, the mean score pred_proba_mean
    and calibrated_rate. Only rows with a finite score and a label of 0 or 1 are used.
    """
    group_cols = [quoted(name) for name in by]
    count_aggs = F.expr("count(*) AS n"), F.expr(
        f"count_if({quoted(label)} = 1) AS positives"
    )
    score_counts_df = (
        filter_evaluable_rows(df, score, label)
        .groupBy(*group_cols, F.expr(f"double({quoted(score)}) AS low_score"))
        .agg(*count_aggs)
    )
    # Range boundaries are resampled on every evaluation, so checkpoint to keep them stable.
    partitioned_df = checkpoint(
        score_counts_df.repartitionByRange(*group_cols, "low_score").withColumn(
            "_slice", F.spark_partition_id()
        )
    )

    def pool_bins(bins_df: DataFrame) -> DataFrame:
        return bins_df.groupBy(*group_cols, "_slice").applyInArrow(
            pool_violators, bins_df.schema.toNullable()
        )

    bins_df = pool_bins(
        partitioned_df.selectExpr(
            "*",
            "low_score AS high_score",
            "n * low_score AS score_sum",
            "0L AS band_no",
        )
    )
    num_partitions = partitioned_df.rdd.getNumPartitions()
    while num_partitions > 1:
        bins_df, num_partitions = pool_bins(
            bins_df.withColumn("_slice", F.expr(f"_slice DIV {FAN_IN}"))
        ), math.ceil(num_partitions / FAN_IN)
    mean_exprs = "score_sum / n AS pred_proba_mean", "positives / n AS calibrated_rate"
    return bins_df.selectExpr(
        *group_cols, "band_no", "low_score", "high_score", "n", "positives", *mean_exprs
    )
