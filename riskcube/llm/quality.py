"""Text quality filtering based on tokeniser fertility.

Public vocabularies are trained on ordinary text, so anomalous text tokenises differently: few characters per token,
many byte-fallback tokens, or low token entropy. Typical values vary by language, so each metric has a tolerance band
around the corpus median for that language, falling back to the script when the language is unknown or rare.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcube.llm.frames import (
    pack_passthrough,
    column,
    compute_columns,
    materialize,
    text_or_empty,
    unpack_passthrough,
)
from riskcube.llm.text_measures import (
    WordBatch,
    compute_base_counts,
    compute_fertility_metrics,
)
from riskcube.llm.vocabularies import broadcast_vocabulary
from riskcube.operators.lookup import lookup_join

DEFAULT_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
METRIC_COLUMNS = ("chars_per_token", "byte_fallback_share", "token_entropy")


class ToleranceBand(NamedTuple):
    """Minimum tolerances ``below`` and ``above`` a group's median, and ``fixed`` bounds for when no group applies."""

    below: float
    above: float
    fixed: tuple[float, float]


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and per-metric tolerance bands.

    Each side of a band extends ``spreads`` interquartile ranges from the median, or its minimum tolerance if that is
    larger. A language or script gets its own bands if at least ``min_texts`` distinct texts pass the base rules.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    chars_per_token: ToleranceBand = ToleranceBand(0.6, 1.5, (0.3, 8.0))
    byte_fallback_share: ToleranceBand = ToleranceBand(inf, 0.15, (0.0, 1.0))
    token_entropy: ToleranceBand = ToleranceBand(0.07, inf, (0.5, 1.0))
    spreads: float = 3.0
    min_texts: int = 10

    def base_failed(self) -> Column:
        return F.expr(
            f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )

    def fit_bands(self, metrics: DataFrame, group_col: str) -> DataFrame:
        """Return ``<group_col>_bands``, a ``[low, high]`` pair per metric, for each group with enough texts."""
        # Round the values so the percentile aggregation state stays bounded regardless of row count.
        quartiles = [
            F.percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
            for name in METRIC_COLUMNS
        ]
        group_stats = (
            metrics.filter(F.col(group_col).isNotNull())
            .groupBy(group_col)
            .agg(F.count("*").alias("texts"), *quartiles)
        )

        def compute_bounds(name: str) -> Column:
            band = getattr(self, name)
            median = F.col(name)[1]
            margin = self.spreads * (F.col(name)[2] - F.col(name)[0])
            below = F.greatest(margin, F.lit(band.below))
            above = F.greatest(margin, F.lit(band.above))
            return F.array(median - below, median + above).alias(name)

        bands = F.struct(*map(compute_bounds, METRIC_COLUMNS)).alias(
            f"{group_col}_bands"
        )
        return group_stats.filter(F.col("texts") >= self.min_texts).select(
            group_col, bands
        )

    def out_of_band(self) -> Column:
        """Return the names of the metrics that fall outside the row's tolerance bands."""
        fallback_bands = F.struct(
            *[
                F.lit(list(getattr(self, name).fixed)).alias(name)
                for name in METRIC_COLUMNS
            ]
        )
        bands = F.coalesce("lang_bands", "script_bands", fallback_bands)
        return F.array_compact(
            F.array(
                *[
                    F.when(~F.col(name).between(bands[name][0], bands[name][1]), name)
                    for name in METRIC_COLUMNS
                ]
            )
        )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    vocabularies: Sequence[str] = DEFAULT_VOCABULARIES,
    text_col: str = "text",
    lang_col: str | None = "lang",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``script``, ``METRIC_COLUMNS`` and ``out_of_band``.

    Words are split on ASCII whitespace. Metrics are averaged over ``vocabularies``, which are SentencePiece
    ``.model`` files or tiktoken rank files. A text is kept if it passes the base rules and every metric is within its
    band, bounds inclusive. Bands are fitted on the deduplicated texts that pass the base rules.

    A null or empty text has no words, scores 0 on every metric, and fails. Rows with a null language use their
    script's bands. Texts are never truncated. Duplicate rows get identical results, and empty input returns an empty
    DataFrame.
    """
    broadcasts = {
        name: broadcast_vocabulary(docs.sparkSession, name) for name in vocabularies
    }

    def compute_metrics(texts: pa.Array) -> list:
        words = WordBatch.of(texts)
        fertility_metrics = [
            compute_fertility_metrics(words, name, broadcast.value)
            for name, broadcast in broadcasts.items()
        ]
        return [
            *compute_base_counts(texts, words),
            words.main_scripts(),
            *np.mean(fertility_metrics, axis=0),
        ]

    lang = (column(lang_col) if lang_col else F.lit(None)).cast("string")
    rows = docs.select(
        pack_passthrough(docs, keep),
        lang.alias("lang"),
        text_or_empty(text_col).alias("text"),
    )
    output_fields = [
        *[f"{name} long" for name in COUNT_COLUMNS],
        "script string",
        *[f"{name} double" for name in METRIC_COLUMNS],
    ]
    metrics = compute_columns(rows, ["text"], compute_metrics, ", ".join(output_fields))
    evaluated = materialize(metrics.withColumn("base_failed", rules.base_failed()))

    baseline = materialize(
        evaluated.filter("NOT base_failed")
        .drop("carried")
        .distinct()
        .select("lang", "script", *METRIC_COLUMNS)
    )
    for group_col in ("lang", "script"):
        evaluated = lookup_join(
            evaluated, materialize(rules.fit_bands(baseline, group_col)), [group_col]
        )
    evaluated = evaluated.withColumn("out_of_band", rules.out_of_band())
    evaluated = evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(out_of_band) = 0")
    )
    return unpack_passthrough(
        evaluated,
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *METRIC_COLUMNS,
        "out_of_band",
    )


def drop_low_quality(
    docs: DataFrame, text_col: str = "text", lang_col: str | None = "lang", **options
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that pass :func:`evaluate_quality` with the given options."""
    lang = column(lang_col) if lang_col else F.lit(None)
    rows = docs.select(
        pack_passthrough(docs, None), column(text_col).alias("text"), lang.alias("lang")
    )
    return unpack_passthrough(
        evaluate_quality(rows, keep=["carried"], **options).filter("kept")
    )
