"""Convert a contingency table's chi-square statistic to Phi-K (Baak et al., arXiv:1811.11440).

Phi-K is the correlation at which a standard bivariate normal, binned like the table on [-5, 5] x [-5, 5],
has the same ratio of chi-square to maximum possible chi-square as the table.

Binning a normal into cells of width ``h`` changes its correlation by less than ``h ** 2``. Cells narrower than the
square root of the tolerance are therefore indistinguishable from cells of that width, so it is used as the minimum
width for integration. This bounds the cost regardless of cardinality.
"""

import math

import numpy as np
import pandas as pd

TOLERANCE = 0.001
_SPAN = 10


def solve_correlations(
    share: pd.Series,
    levels_a: pd.Series,
    levels_b: pd.Series,
    tolerance: float = TOLERANCE,
) -> pd.Series:
    """Solve for each table's correlation, given its shape and ``share``, its chi-square over the maximum possible."""
    result = share.clip(0, 1)
    unsolved = pd.DataFrame({"share": share, "a": levels_a, "b": levels_b})[
        (share > 0) & (share < 1)
    ]
    for (rows, columns), group in unsolved.groupby(["a", "b"]):
        result[group.index] = np.interp(
            group["share"], *_chi_square_ratio_curve(int(rows), int(columns), tolerance)
        )
    return result


def _chi_square_ratio_curve(
    rows: int, columns: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the binned normal's chi-square values as fractions of the maximum, and the corresponding correlations.

    With the correlation written as sin(angle), the joint CDF exceeds its value under independence by an
    integral over the angle (Sheppard's formula), so one pass yields the whole curve.
    """
    resolution = math.ceil(_SPAN / math.sqrt(tolerance))
    x, y = (
        np.linspace(-5, 5, min(num_bins, resolution) + 1)
        for num_bins in (rows, columns)
    )
    expected_probs = np.outer(
        _normal_bin_probabilities(x), _normal_bin_probabilities(y)
    )
    step = math.pi / 2 / resolution
    angles = np.arange(resolution + 1) * step
    squares = np.add.outer(x * x, y * y)
    products = 2 * np.outer(x, y)
    cdf_excess = np.zeros_like(squares)
    chi_squares = [0.0]
    for angle in angles[1:-1] - step / 2:
        cdf_excess += (
            np.exp((products * math.sin(angle) - squares) / (2 * math.cos(angle) ** 2))
            * step
            / math.tau
        )
        chi_squares.append(
            (np.diff(np.diff(cdf_excess, axis=0), axis=1) ** 2 / expected_probs).sum()
        )
    ratios = np.append(
        np.array(chi_squares) / _max_chi_square(rows, columns, tolerance), 1.0
    )
    return np.maximum.accumulate(ratios), np.sin(angles)


def _max_chi_square(rows: int, columns: int, tolerance: float) -> float:
    """Return the chi-square at correlation 1, where all mass lies on the diagonal, split by both sets of bin edges."""
    min_bins, max_bins = sorted((rows, columns))
    if _SPAN / max_bins < tolerance:
        # The density is constant within the tolerance across such a narrow cell, so the sum has a closed form.
        return (
            min_bins - 1 - (min_bins**2 - math.gcd(rows, columns) ** 2) / (3 * max_bins)
        )
    x = np.linspace(-5, 5, rows + 1)
    y = np.linspace(-5, 5, columns + 1)
    all_edges = np.union1d(x, y)
    x_idx, y_idx = (
        np.searchsorted(edges, all_edges[:-1], side="right") - 1 for edges in (x, y)
    )
    return (
        _normal_bin_probabilities(all_edges) ** 2
        / (_normal_bin_probabilities(x)[x_idx] * _normal_bin_probabilities(y)[y_idx])
    ).sum() - 1


def _normal_bin_probabilities(edges: np.ndarray) -> np.ndarray:
    return np.diff(np.vectorize(math.erf)(edges / math.sqrt(2))) / 2
