"""Compare the warehouse's highest-risk groups with model predictions for the same groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskcube.functions.metrics import DEFAULT_THRESHOLD, is_binary
from riskcube.ml.models import MODEL_TYPES
from riskcube.operators.comparison import prediction_stats
from riskcube.operators.cube import (
    MinSupport,
    aggregate_iceberg_groups,
    risk_sort_order,
)
from riskcube.operators.evaluation import filter_evaluable_rows
from riskcube.operators.lookup import join_matching_nulls, lookup_join
from riskcube.operators.ordering import rank_top_n
from riskcube.plans.warehouse import Warehouse
from riskcube.presets import COMPARISON_DIMENSIONS, LABEL
from riskcube.runtime import run_concurrently
from riskcube.schema import require_columns
from riskcube.sources.scratch import checkpoint, materialize
from riskcube.sources.storage import Folder

# A group needs at least 2000 rows, or 1% of all rows in a small warehouse.
GROUP_SUPPORT = MinSupport(rows=2000, share=0.01)


@dataclass(frozen=True)
class TopGroupsConfig:
    """Selects the top ``count`` groups by observed rate among those that meet ``min_support``."""

    dims: Sequence[str] = COMPARISON_DIMENSIONS
    min_support: MinSupport | int = GROUP_SUPPORT
    count: int = 10

    def __post_init__(self) -> None:
        if not self.dims or self.count < 1:
            raise ValueError("A comparison needs at least one dimension and one group")

    def find(self, flat_df: DataFrame) -> DataFrame:
        """Rank and checkpoint the top groups of the denormalized warehouse."""
        groups_df = aggregate_iceberg_groups(
            flat_df, self.dims, LABEL, self.min_support
        )
        return checkpoint(rank_top_n(groups_df, risk_sort_order(self.dims), self.count))

    def members(self, df: DataFrame, top_df: DataFrame) -> DataFrame:
        """Filter rows to the groups returned by :meth:`find`. The limit lets Spark broadcast the groups."""
        return join_matching_nulls(df, top_df.limit(self.count), self.dims, "left_semi")


DEFAULT_GROUPS = TopGroupsConfig()


def _write_comparison_report(
    top_df: DataFrame,
    comparison_df: DataFrame,
    order: Sequence[str],
    out: Folder,
    suffix: str,
) -> DataFrame:
    sorted_df = checkpoint(comparison_df.orderBy(*order))
    out.write_csvs({f"top_groups_{suffix}": top_df, f"comparison_{suffix}": sorted_df})
    return sorted_df


def compare_with_model(
    warehouse: Warehouse,
    test_df: DataFrame,
    models: Folder,
    out: Folder,
    model_name: str = "rf",
    groups: TopGroupsConfig = DEFAULT_GROUPS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare the top groups with a saved model's predictions for the test rows in those groups.

    A group without test rows has null statistics. Writes ``top_groups_<model>.csv`` and
    ``comparison_<model>.csv`` in rank order.
    """
    flat_df = warehouse.flat(allow_empty=False)
    require_columns(test_df.columns, [*groups.dims, LABEL], "the test rows")
    top_df, model = run_concurrently(
        out.spark,
        [lambda: groups.find(flat_df), lambda: MODEL_TYPES[model_name].load(models)],
    )

    members_df = groups.members(test_df.filter(is_binary(LABEL)), top_df)
    scored_df = checkpoint(
        model.score(model.scorable(members_df)).select(
            *groups.dims, LABEL, "probability"
        )
    )
    stats_df = prediction_stats(scored_df, "probability", LABEL, groups.dims, threshold)
    return _write_comparison_report(
        top_df,
        join_matching_nulls(top_df, stats_df, groups.dims, "left"),
        ["rank_no"],
        out,
        model_name,
    )


def join_scores_with_answers(
    scores: DataFrame, flat_df: DataFrame, answer_cols: Sequence[str]
) -> DataFrame:
    """Join evaluable logged scores to their patients' ``answer_cols``, keeping the label from the score log."""
    require_columns(flat_df.columns, answer_cols, "the warehouse")
    evaluable_df = filter_evaluable_rows(
        scores.select("patient_id", "model_name", "score", LABEL), "score", LABEL
    )
    return lookup_join(
        evaluable_df,
        flat_df.select("patient_id", *answer_cols),
        ["patient_id"],
        "inner",
    )


def compare_with_scores(
    warehouse: Warehouse,
    scores: DataFrame,
    out: Folder,
    groups: TopGroupsConfig = DEFAULT_GROUPS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compare the top groups with their patients' logged scores, for every model in the log.

    Writes ``top_groups_scores.csv`` and ``comparison_scores.csv`` in rank order.
    """
    flat_df = warehouse.flat()
    group_cols = ["model_name", *groups.dims]
    top_df, models_df = run_concurrently(
        out.spark,
        [
            lambda: groups.find(flat_df),
            lambda: checkpoint(scores.select("model_name").distinct()),
        ],
    )
    # Materialize the members so their size is known; the scores are shuffled only if it is too large to broadcast.
    members_df = materialize(
        groups.members(flat_df, top_df).select("patient_id", *groups.dims)
    )
    member_scores_df = join_scores_with_answers(scores, members_df, groups.dims)
    stats_df = prediction_stats(member_scores_df, "score", LABEL, group_cols, threshold)
    ranks_df = models_df.selectExpr(
        "*", f"explode(sequence(1L, {groups.count}L)) AS rank_no"
    )
    model_groups_df = ranks_df.join(top_df, "rank_no").select(
        "model_name", *top_df.columns
    )
    return _write_comparison_report(
        top_df,
        join_matching_nulls(model_groups_df, stats_df, group_cols, "left"),
        ["rank_no", "model_name"],
        out,
        "scores",
    )
