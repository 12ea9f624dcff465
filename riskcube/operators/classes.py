"""Class balance, class weights and stratified train/test splitting."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcube.functions.sql import double, quoted
from riskcube.operators.distribution import with_group_aggregates
from riskcube.schema import require_columns
from riskcube.sources.scratch import checkpoint, materialize

TEST_SHARE = 0.2
SEED = 42
MAX_CLASSES = 100

# Each pass of the split resolves up to 12 more leading bits of a class's 64-bit hash cutoff.
HASH_BIT_SHIFTS = (52, 40, 28, 16, 4, 0)
BUCKETS_PER_PASS = 2**12


def class_balance(
    df: DataFrame, label: str, by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Compute row_count and ratio for each label value, including null, within each ``by`` group.

    ``weight`` is a SQL expression for the number of rows that each input row represents.
    """
    counts_df = df.groupBy(*by, label).agg(F.expr(f"sum({weight}) AS row_count"))
    totals_df = with_group_aggregates(
        checkpoint(counts_df), by, {"_total": "sum(row_count)"}
    )
    return totals_df.select(
        *by, label, "row_count", F.expr("row_count / _total AS ratio")
    )


def class_sizes(df: DataFrame, label: str) -> dict[int, int]:
    """Count the rows in each class of an integer label column."""
    sizes = dict(df.groupBy(label).count().take(MAX_CLASSES + 1))
    _validate_classes(sizes, label)
    return sizes


def _validate_classes(classes: Mapping[int, object], label: str) -> None:
    if len(classes) > MAX_CLASSES or not all(
        isinstance(class_value, int) for class_value in classes
    ):
        raise ValueError(
            f"{label} must hold at most {MAX_CLASSES} distinct integers, and no null"
        )


def with_class_weights(
    df: DataFrame,
    label: str,
    name: str = "weight",
    sizes: Mapping[int, int] | None = None,
) -> DataFrame:
    """Add a weight column with mean 1 and the same total for every class. Providing ``sizes`` avoids a scan."""
    sizes = class_sizes(df, label) if sizes is None else sizes
    weights = {
        class_value: double(sum(sizes.values()) / (len(sizes) * size))
        for class_value, size in sizes.items()
    }
    return df.withColumn(
        name, F.expr(_case_by_class_sql(label, weights, "double(NULL)"))
    )


def _case_by_class_sql(label: str, results: Mapping[int, str], otherwise: str) -> str:
    cases = " ".join(
        f"WHEN {class_value}L THEN {result}" for class_value, result in results.items()
    )
    return f"CASE {quoted(label)} {cases} ELSE {otherwise} END" if cases else otherwise


def holdout_quotas(sizes: Mapping[int, int], test_share: float) -> dict[int, int]:
    """Allocate test rows to classes using the largest remainder method, with ties going to the lowest class.

    The test set size is ``test_share`` of all rows, rounded up.
    """
    total = sum(sizes.values())
    test_size = math.ceil(Fraction(str(test_share)) * total)
    quotas = {
        class_value: test_size * size // total for class_value, size in sizes.items()
    }
    by_remainder = sorted(
        sizes,
        key=lambda class_value: (
            -(test_size * sizes[class_value] % total),
            class_value,
        ),
    )
    for class_value in by_remainder[: test_size - sum(quotas.values())]:
        quotas[class_value] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    id_column: str,
    label: str,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') with exactly :func:`holdout_quotas` test rows in each class.

    Each row's unique ID is hashed with the seed, and the rows with the lowest hashes in each class form
    the test set. Only the cutoff hash is searched for, so rows are neither sorted nor shuffled, and the
    result is independent of row order and partitioning.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")
    require_columns(df.columns, [id_column, label])
    hash_sql = f"xxhash64({int(seed)}L, {quoted(id_column)})"
    cutoffs = _find_test_hash_cutoffs(
        materialize(df.selectExpr(quoted(label), f"{hash_sql} AS _draw")),
        label,
        test_share,
    )
    is_test = _case_by_class_sql(
        label,
        {
            class_value: f"{hash_sql} <= {cutoff}L"
            for class_value, cutoff in cutoffs.items()
        },
        "false",
    )
    return df.withColumn("split", F.expr(f"if({is_test}, 'test', 'train')"))


def _find_test_hash_cutoffs(
    hashes_df: DataFrame, label: str, test_share: float
) -> dict[int, int]:
    """Find each class's cutoff by radix selection: bucket hashes by leading bits, then refine the boundary bucket."""
    cutoffs: dict[int, int] = {}
    remaining_quotas = None
    candidates_df = hashes_df
    for shift in HASH_BIT_SHIFTS:
        histograms = _count_hash_buckets(candidates_df, label, shift)
        if remaining_quotas is None:
            sizes = {
                class_value: sum(bucket_counts.values())
                for class_value, bucket_counts in histograms.items()
            }
            remaining_quotas = holdout_quotas(sizes, test_share)
        boundary_filters = {}
        for class_value, bucket_counts in histograms.items():
            for bucket in sorted(bucket_counts):
                if bucket_counts[bucket] > remaining_quotas[class_value]:
                    if remaining_quotas[class_value]:
                        boundary_filters[class_value] = (
                            f"shiftright(_draw, {shift}) = {bucket}L"
                        )
                    break
                remaining_quotas[class_value] -= bucket_counts[bucket]
                cutoffs[class_value] = ((bucket + 1) << shift) - 1
        if not boundary_filters:
            return cutoffs
        candidates_df = hashes_df.filter(
            _case_by_class_sql(label, boundary_filters, "false")
        )
    raise ValueError("An exact split needs ids that are unique")


def _count_hash_buckets(
    hashes_df: DataFrame, label: str, shift: int
) -> dict[int, dict[int, int]]:
    counts_df = hashes_df.groupBy(label, F.expr(f"shiftright(_draw, {shift})")).count()
    histograms = defaultdict(dict)
    for class_value, bucket, size in counts_df.take(MAX_CLASSES * BUCKETS_PER_PASS + 1):
        histograms[class_value][bucket] = size
    _validate_classes(histograms, label)
    return histograms
