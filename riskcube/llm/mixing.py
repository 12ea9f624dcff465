"""Mix sources according to target weights using capped water-filling.

Each source is allocated a share of the word budget proportional to its weight, capped at ``max_epochs`` times its
size. Any excess is redistributed among the uncapped sources. Each source is then repeated for a whole number of
epochs, and a seeded sample of its documents covers the remaining fractional epoch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.llm.frames import (
    WORD_PATTERN,
    pack_passthrough,
    column,
    materialize,
    text_or_empty,
    unpack_passthrough,
)
from riskcube.operators.lookup import join_matching_nulls, lookup_join
from riskcube.operators.ordering import rank_rows, with_running_totals

# A transform that adds a `weight` column to a (source, source_size) DataFrame.
Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Weights:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""
    _validate_weights([*weights.values(), others])
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(others)))
    )


def cycled_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources, sorted in code point order with nulls last."""
    _validate_weights(cycle)
    weight = F.lit([float(weight) for weight in cycle])[
        ((F.col("rank_no") - 1) % len(cycle)).cast("int")
    ]
    return lambda sources: rank_rows(sources, [F.asc_nulls_last("source")]).withColumn(
        "weight", weight
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("Weights must be finite and not negative")


def allocate_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` word count to ``(source_size, weight)`` rows.

    If ``total`` exceeds the combined caps, every source with a positive weight is allocated its cap.
    """
    cap = float(max_epochs) * F.col("source_size")
    weight = F.col("weight")
    share, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = cap < share
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, share))
        share = weight * (total - (capped_words or 0.0)) / uncapped_weight
        prev_n_capped = n_capped


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_epochs: float = 3.0,
    total_words: float | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add each document's ``size`` (word count) and ``repeats``, and its source's ``source_size`` and ``target``.

    The word budget is ``total_words``, which defaults to the input word count. Each source is within half a document
    of its target, and no document is repeated more than ``ceil(max_epochs)`` times. Sampling depends on the seed,
    ids and texts, not on row order or cluster configuration.

    A null text has size 0, a null source is treated as a separate source, and a source with no words has target 0.
    Null and duplicate ids are allowed: each row is counted and sampled independently. Empty input returns an empty
    DataFrame.
    """
    if max_epochs <= 0 or (total_words or 0) < 0:
        raise ValueError("max_epochs must be positive and total_words not negative")
    sample_key = F.struct(
        F.xxhash64(F.lit(seed), column(id_col), text_or_empty(text_col)).alias("lot"),
        F.monotonically_increasing_id().alias("row"),
    )
    size = F.regexp_count(text_or_empty(text_col), F.lit(WORD_PATTERN)).cast("long")
    source = column(source_col).cast("string")
    rows = materialize(
        docs.select(
            pack_passthrough(docs, keep),
            source.alias("source"),
            size.alias("size"),
            sample_key.alias("draw"),
        )
    )

    source_sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        weights(source_sizes).select("source", "source_size", "weight")
    )
    if total_words is None:
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    epochs = F.expr("nvl(floor(try_divide(target, source_size)), 0)")
    targets = materialize(
        allocate_targets(sources, float(total_words), max_epochs).withColumn(
            "epochs", epochs
        )
    )

    source_plans = materialize(
        join_matching_nulls(
            targets, _sampling_cutoffs(rows, targets), ["source"], "left"
        )
    )
    repeats = F.expr("epochs + if(draw <= last_draw, 1, 0)")
    plan = lookup_join(rows, source_plans, ["source"], match_nulls=True).withColumn(
        "repeats", repeats
    )
    return unpack_passthrough(plan, "size", "source_size", "target", "repeats")


def mix_documents(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Return each row of ``docs`` as many times as :func:`plan_mix` specifies for the given options."""
    default_cols = {"id_col": "doc_id", "text_col": "text", "source_col": "source"}
    input_cols = [
        column(options.pop(option, name)).alias(name)
        for option, name in default_cols.items()
    ]
    plan = plan_mix(
        docs.select(pack_passthrough(docs, None), *input_cols),
        weights,
        keep=["carried"],
        **options,
    )
    return unpack_passthrough(
        plan.select("carried", F.expr("explode(array_repeat(0, int(repeats)))"))
    )


def _sampling_cutoffs(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the ``draw`` cutoff per source whose cumulative word count best matches the fractional epoch."""
    cumulative = with_running_totals(
        rows.select("source", "draw", "size"),
        ["draw"],
        {"drawn": "size"},
        by=["source"],
    )
    sampled = lookup_join(cumulative, targets, ["source"], match_nulls=True).filter(
        "drawn - size / 2 < target - epochs * source_size"
    )
    return sampled.groupBy("source").agg(F.max("draw").alias("last_draw"))
