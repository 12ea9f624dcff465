"""Find and remove repeated passages across a corpus (byte-exact substring deduplication).

Prefix doubling (:mod:`riskcube.llm.suffix_ranks`) yields the suffixes with tied ranks. A rank identifies the middle
of each window that samples the suffix, so only the few flanking bytes on either side remain to be compared. If two
suffixes with the same rank match on all of them, all their windows are duplicates. At passage boundaries they match
only partially, so those windows are counted individually.

Phrases and flanks are compared by 64-bit fingerprints. A hash collision cannot cause a false negative, and causes a
false positive only if the two windows match in everything else.

Word-level matching uses the same steps, with a fingerprint of each word in place of each byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.llm.frames import (
    bytes_or_empty,
    pack_passthrough,
    compute_columns,
    lengths_to_offsets,
    materialize,
    materialize_and_cleanup,
    unpack_passthrough,
)
from riskcube.llm.suffix_ranks import (
    SuffixSampler,
    WordSuffixSampler,
    find_tied_suffixes,
)
from riskcube.operators.lookup import lookup_join

SPANS = "array<struct<start: long, end: long>>"

# Skew threshold: a rank with more distinct segments than this has its windows counted across multiple tasks.
STRETCHES_PER_TASK = 256


def remove_repeats(
    docs: DataFrame,
    min_length: int = 400,
    spacing: int | None = None,
    as_text: bool = False,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    report_words: int | None = None,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_length`` bytes that occurs more than once.

    The text column is replaced by ``n_bytes``, ``removed`` (maximal spans as zero-based, end-exclusive byte offsets)
    and ``remaining``. ``remaining`` is binary or, with ``as_text``, a string with partially removed characters dropped.
    ``spacing`` trades the number of ranked suffixes against the work at passage boundaries and never affects the result.

    A passage of many short words can fall below ``min_length``. ``report_words`` (9 or more) adds ``repeated_words``:
    the maximal spans, as word offsets, covered by a word n-gram of that length that occurs more than once.
    These are computed on the input text, ignore whitespace differences, and do not affect what is removed.

    All occurrences are removed, including overlapping ones and those within one text; matches never span texts. Null
    texts are treated as empty, and texts shorter than ``min_length`` are unchanged. Ids are ignored, so duplicate rows
    match each other. The suffixes of a very long text are distributed across tasks like any others. Empty input
    produces empty output.
    """
    byte_sampler = SuffixSampler(
        min_length, spacing or min(64, max(1, min_length // 6))
    )
    word_sampler = (
        WordSuffixSampler(report_words, min(64, report_words * 3 // 4))
        if report_words is not None
        else None
    )
    passthrough_cols = keep or [name for name in docs.columns if name != text_col]
    row_id = F.monotonically_increasing_id().alias("row")
    texts = materialize(
        docs.select(
            row_id,
            pack_passthrough(docs, passthrough_cols),
            bytes_or_empty(text_col).alias("text"),
        )
    )

    with_spans = _with_repeated_spans(texts, texts, byte_sampler, "spans")
    report_cols = []
    if word_sampler:
        with_spans = _with_repeated_spans(
            with_spans, texts, word_sampler, "repeated_words"
        )
        report_cols = ["repeated_words"]
    with_sizes = with_spans.drop("row").selectExpr(
        "*", "spans AS removed", "bigint(length(text)) AS n_bytes"
    )
    remaining_schema = f"remaining {'string' if as_text else 'binary'}"
    deduplicated = compute_columns(
        with_sizes,
        ["text", "spans"],
        partial(_remove_spans, as_text=as_text),
        remaining_schema,
    )
    return unpack_passthrough(
        deduplicated, "n_bytes", "removed", "remaining", *report_cols
    )


def _with_repeated_spans(
    rows: DataFrame, texts: DataFrame, sample: SuffixSampler, name: str
) -> DataFrame:
    """Add the repeated spans of each row's text as column ``name``, using an empty array if there are none."""
    spans = materialize_and_cleanup(
        texts.sparkSession, lambda: _find_repeated_spans(texts, sample)
    ).withColumnRenamed("spans", name)
    # The spans grow with the corpus, so force a sort-merge join: no broadcast, and the same plan at every scale.
    joined = rows.join(spans.hint("merge"), "row", "left")
    return joined.withColumn(name, F.coalesce(name, F.array().cast(SPANS)))


def _find_repeated_spans(texts: DataFrame, sample: SuffixSampler) -> DataFrame:
    """Return ``(row, spans)`` for texts containing a repeat. Bit i of ``mask`` is the window at ``start + i``."""
    tied = (
        find_tied_suffixes(texts, sample)
        .filter("windows > 0")
        .withColumn("start", F.expr("at - lead"))
    )
    candidate_masks = tied.selectExpr(
        "row", "start", "shiftrightunsigned(-1L, 64 - windows) AS mask"
    )
    masks = candidate_masks.union(
        _find_unique_windows(_ambiguous_segments(tied, texts, sample), sample)
    )
    by_text = masks.groupBy("row").agg(
        F.collect_list(F.struct("start", "mask")).alias("masks")
    )
    to_spans = partial(_masks_to_spans, min_length=sample.min_length)
    return compute_columns(by_text, ["masks"], to_spans, f"spans {SPANS}").filter(
        "size(spans) > 0"
    )


def _ambiguous_segments(
    tied: DataFrame, texts: DataFrame, sample: SuffixSampler
) -> DataFrame:
    """Return each distinct segment (``stretch``) and its flanks, for ranks with a segment that occurs only once."""
    position_cols = ["start", "lead", "windows", "offset"]
    first_aggs = [F.first(name).alias(name) for name in ["row", *position_cols]]
    segments = materialize(
        tied.groupBy("rank", "stretch")
        .agg(F.count("*").alias("copies"), *first_aggs)
        .drop("stretch")
    )
    rank_stats = segments.groupBy("rank").agg(
        F.min("copies").alias("fewest"), F.count("*").alias("stretches")
    )
    ambiguous = lookup_join(
        segments,
        materialize(rank_stats.filter("fewest = 1").drop("fewest")),
        ["rank"],
        "inner",
    )

    by_text = ambiguous.groupBy("row").agg(
        F.collect_list(F.struct("rank", "copies", "stretches", *position_cols)).alias(
            "own"
        )
    )
    left_flank = _slice_symbols_sql("text", "start", "lead", sample)
    right_flank = _slice_symbols_sql(
        "text",
        "start + lead + offset",
        f"{sample.min_length - 1} + windows - lead - offset",
        sample,
    )
    symbols = sample.as_symbols(texts.select("row", "text").join(by_text, "row"))
    with_text = symbols.select("row", "text", F.inline("own"))
    return materialize(
        with_text.withColumn(
            "flanks", F.expr(f"concat({left_flank}, {right_flank})")
        ).drop("text")
    )


def _slice_symbols_sql(name: str, start: str, count: str, sample: SuffixSampler) -> str:
    """Build the SQL to slice ``count`` symbols from a binary column at zero-based position ``start``."""
    return f"substring({name}, {sample.symbol_bytes} * ({start}) + 1, {sample.symbol_bytes} * ({count}))"


def _find_unique_windows(segments: DataFrame, sample: SuffixSampler) -> DataFrame:
    """Return ``(row, start, mask)`` for the windows that occur exactly once."""

    def build_unique_masks(df: DataFrame) -> DataFrame:
        windows = df.withColumn(
            "i", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
        )
        flank_hash = F.xxhash64(
            F.expr(
                _slice_symbols_sql(
                    "flanks", "i", f"{sample.min_length} - offset", sample
                )
            )
        )
        first_aggs = [F.first(name).alias(name) for name in ("row", "start", "i")]
        window_counts = windows.groupBy("rank", F.expr("lead - i"), flank_hash).agg(
            F.sum("copies").alias("copies"), *first_aggs
        )
        unique = window_counts.filter("copies = 1").groupBy("rank", "row", "start")
        return unique.agg(F.expr("bit_or(shiftleft(1L, i)) AS mask")).drop("rank")

    # Repartitioning by rank first avoids shuffling the exploded windows, but puts each rank in a single task.
    fits_one_task = F.col("stretches") <= STRETCHES_PER_TASK
    return build_unique_masks(segments.filter(fits_one_task).repartition("rank")).union(
        build_unique_masks(segments.filter(~fits_one_task))
    )


def _masks_to_spans(
    masks: pa.ListArray, min_length: int
) -> list[list[list[tuple[int, int]]]]:
    """Merge each text's repeated windows into maximal spans. A second mask at the same start clears bits by XOR."""
    starts, bits = (field.to_numpy() for field in masks.flatten().flatten())
    offsets = lengths_to_offsets(masks.value_lengths().to_numpy())
    spans = []
    for text_slice in map(slice, offsets, offsets[1:]):
        unique_starts, inverse = np.unique(starts[text_slice], return_inverse=True)
        repeated = np.zeros(len(unique_starts), "<i8")
        np.bitwise_xor.at(repeated, inverse, bits[text_slice])
        set_bits = np.flatnonzero(
            np.unpackbits(repeated.view(np.uint8), bitorder="little")
        )
        window_starts = unique_starts[set_bits // 64] + set_bits % 64
        runs = np.split(
            window_starts, np.flatnonzero(np.diff(window_starts) > min_length) + 1
        )
        spans.append(
            [(int(run[0]), int(run[-1]) + min_length) for run in runs if len(run)]
        )
    return [spans]


def _remove_spans(
    texts: pa.Array, spans: pa.ListArray, as_text: bool
) -> list[list[bytes | str]]:
    remaining = []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        bounds = [
            0,
            *[bound for span in text_spans for bound in (span["start"], span["end"])],
            len(text),
        ]
        parts = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        remaining.append(
            "".join(part.decode(errors="ignore") for part in parts)
            if as_text
            else b"".join(parts)
        )
    return [remaining]
