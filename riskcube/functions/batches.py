"""Reductions of Arrow batches that run inside tasks.

This module is sent to the executors by value, so they don't need the package installed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Over the rows that have both values of a column pair: their number, the two means, the two sums of
# squared deviations, and the sum of the products of the deviations.
MOMENTS = ("n", "mean_a", "mean_b", "squares_a", "squares_b", "products")


def first_per_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Keep one row per value of a non-null key in each batch."""
    for batch in batches:
        _, first = np.unique(
            batch.column(key).to_numpy(zero_copy_only=False), return_index=True
        )
        yield batch.take(first)


def pool_violators(bands: pa.Table) -> pa.Table:
    """Pool neighbouring bands of scores until their rates, compared as exact fractions, rise strictly."""
    bands, pools = bands.sort_by("low_score"), []
    for first, (n, positives) in enumerate(
        zip(bands["n"].to_pylist(), bands["positives"].to_pylist())
    ):
        while pools and pools[-1][2] * n >= positives * pools[-1][1]:
            first, earlier_n, earlier_positives = pools.pop()
            n = n + earlier_n
            positives = positives + earlier_positives
        pools.append((first, n, positives))
    firsts = np.array([first for first, _, _ in pools])
    columns = {name: bands[name].take(firsts) for name in bands.column_names}
    columns |= {
        name: np.add.reduceat(bands[name].to_numpy(), firsts)
        for name in ("n", "positives", "score_sum")
    }
    lasts = np.append(firsts[1:], bands.num_rows) - 1
    return pa.table(
        columns
        | {
            "high_score": bands["high_score"].take(lasts),
            "band_no": np.arange(len(pools)) + 1,
        }
    )


def pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of doubles to ``MOMENTS`` of every column ``a`` with every column ``b``."""
    total = None
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        complete = np.isfinite(values).all(axis=0)
        moments = _merge_moments(
            _complete_row_moments(values[:, complete]),
            _incomplete_row_moments(values[:, ~complete]),
        )
        total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        a, b = np.nonzero(total[0])
        pair = np.array([a, b], dtype=np.int32)
        yield pa.record_batch([*pair, *total[:, a, b]], names=["a", "b", *MOMENTS])


def _complete_row_moments(values: np.ndarray) -> np.ndarray:
    """The moments of rows that have every value, by one matrix product. Each array row is a table column."""
    if not values.size:
        return np.zeros((len(MOMENTS), len(values), len(values)))
    # Measuring from one of the values makes the deviations of a constant column exactly zero.
    shifted = values - values[:, :1]
    centre = shifted.mean(axis=1, keepdims=True)
    deviations = shifted - centre
    mean = values[:, :1] + centre
    squares = np.einsum("ij,ij->i", deviations, deviations)[:, None]
    products = deviations @ deviations.T
    moments = values.shape[1], mean, mean.T, squares, squares.T, products
    return np.array(np.broadcast_arrays(*moments))


def _incomplete_row_moments(values: np.ndarray) -> np.ndarray:
    """The moments of the other rows, in which every pair has its own rows and so its own means."""
    moments = np.zeros((len(MOMENTS), len(values), len(values)))
    for partner in range(len(values)):
        rows = values[:, np.isfinite(values[partner])]
        if rows.size:
            both = np.isfinite(rows)
            mean_a, a = _center_values(rows, both)
            mean_b, b = _center_values(np.broadcast_to(rows[partner], rows.shape), both)
            moments[:, :, partner] = (
                both.sum(axis=1),
                mean_a,
                mean_b,
                (a * a).sum(1),
                (b * b).sum(1),
                (a * b).sum(1),
            )
    return moments


def _center_values(
    values: np.ndarray, used: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The mean of the used values in each array row, and their deviations from it; zero where unused."""
    known = np.where(used, values, 0.0)
    origin = np.take_along_axis(known, used.argmax(axis=1, keepdims=True), axis=1)
    shifted = (known - origin) * used
    centre = shifted.sum(axis=1, keepdims=True) / np.maximum(
        used.sum(axis=1, keepdims=True), 1
    )
    return (origin + centre).ravel(), (shifted - centre) * used


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The pairwise update of Chan, Golub and LeVeque."""
    share = right[0] / np.maximum(left[0] + right[0], 1)
    gap_a, gap_b = gaps = right[1:3] - left[1:3]
    merged = left + right
    merged[1:3] = left[1:3] + gaps * share
    merged[3:] += np.array([gap_a * gap_a, gap_b * gap_b, gap_a * gap_b]) * (
        left[0] * share
    )
    return merged
