"""Second moments of every pair of columns, computed over pairwise-complete rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SCHEMA = "a bigint, b bigint, rows double, mean_a double, mean_b double, squares_a double, squares_b double, products double"

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


def partition_moments(
    batches: Iterator[pa.RecordBatch], num_cols: int
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition of ``num_cols`` double columns to one row of moments per pair ``a <= b``."""
    moments = tuple(np.zeros((num_cols, num_cols)) for _ in range(4))
    for batch in batches:
        values = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        moments = _merge_moments(moments, _batch_moments(values))
    counts, means, sum_sq, sum_prod = moments
    a, b = np.triu_indices(num_cols)
    columns = [
        a,
        b,
        counts[a, b],
        means[a, b],
        means[b, a],
        sum_sq[a, b],
        sum_sq[b, a],
        sum_prod[a, b],
    ]
    yield pa.record_batch(
        columns, names=[field.split()[0] for field in SCHEMA.split(",")]
    )


def _batch_moments(values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute counts, means, and centred sums of squares and cross-products.

    Entry [a, b] describes column a over the rows where both a and b are finite.
    """
    is_finite = np.isfinite(values)
    # Shift each column by its first finite value to remove large offsets and make constant columns exactly 0.
    shift = np.where(
        is_finite.any(axis=0),
        values[is_finite.argmax(axis=0), np.arange(values.shape[1])],
        0.0,
    )
    shifted = np.where(is_finite, values - shift, 0.0)
    mask = is_finite.astype(float)

    counts = mask.T @ mask
    sums = shifted.T @ mask
    raw_sum_sq = (shifted * shifted).T @ mask
    shifted_means = sums / np.maximum(counts, 1)
    means = shifted_means + shift[:, None]
    sum_sq = raw_sum_sq - sums * shifted_means
    sum_prod = shifted.T @ shifted - sums * shifted_means.T

    for a, b in np.argwhere(sum_sq < _CANCELLATION_TOLERANCE * raw_sum_sq):
        pair = values[:, [a, b]][is_finite[:, a] & is_finite[:, b]]
        shifted_pair = pair - pair[0]
        centred = shifted_pair - shifted_pair.mean(axis=0)
        means[a, b] = pair[0, 0] + shifted_pair[:, 0].mean()
        sum_sq[a, b] = centred[:, 0] @ centred[:, 0]
        sum_prod[a, b] = sum_prod[b, a] = centred[:, 0] @ centred[:, 1]
    return counts, means, sum_sq, sum_prod


def _merge_moments(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    """Merge two sets of moments with the parallel variance algorithm (Chan, Golub and LeVeque, 1979)."""
    left_counts, left_means, left_sum_sq, left_sum_prod = left
    right_counts, right_means, right_sum_sq, right_sum_prod = right
    counts = left_counts + right_counts
    delta = right_means - left_means
    right_fraction = right_counts / np.maximum(counts, 1)
    weight = left_counts * right_fraction
    return (
        counts,
        left_means + delta * right_fraction,
        left_sum_sq + right_sum_sq + delta * delta * weight,
        left_sum_prod + right_sum_prod + delta * delta.T * weight,
    )
