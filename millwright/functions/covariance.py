"""Closed-form algebra on 3x3 covariance matrices, so each group can be solved within a single row.

The expressions reference the columns defined by ``moments``. They use the correlation matrix, whose
determinant measures collinearity regardless of the columns' units.
"""

from collections.abc import Sequence
from itertools import combinations

DETERMINANT = "(1 + 2 * r01 * r02 * r12 - r01 * r01 - r02 * r02 - r12 * r12)"

_ADJUGATE = (
    ("1 - r12 * r12", "r02 * r12 - r01", "r01 * r12 - r02"),
    ("r02 * r12 - r01", "1 - r02 * r02", "r01 * r02 - r12"),
    ("r01 * r12 - r02", "r01 * r02 - r12", "1 - r01 * r01"),
)


def sample_stddev(column: str) -> str:
    """Build an aggregate for the sample standard deviation, which is null if the column is constant.

    Constants are detected with min and max, because merging partial aggregates can give them a tiny variance.
    """
    return f"IF(min({column}) < max({column}), nullif(stddev_samp({column}), 0), NULL)"


def correlation(a: str, b: str) -> str:
    """Build an aggregate for the Pearson correlation, which is null if either column is constant."""
    return f"covar_samp({a}, {b}) / {sample_stddev(a)} / {sample_stddev(b)}"


def moments(columns: Sequence[str]) -> dict[str, str]:
    """Build aggregates for each column (``mean0``, ``sd0``, ...) and each pair of columns (``r01``, ...)."""
    return {
        **{f"mean{i}": f"avg({column})" for i, column in enumerate(columns)},
        **{f"sd{i}": sample_stddev(column) for i, column in enumerate(columns)},
        **{
            f"r{i}{j}": correlation(a, b)
            for (i, a), (j, b) in combinations(enumerate(columns), 2)
        },
    }


def solve_covariance(vector: Sequence[str]) -> list[str]:
    """Multiply the inverse covariance matrix by a vector of three SQL expressions."""
    scaled = [f"({value}) / sd{i}" for i, value in enumerate(vector)]
    return [
        f"{dot(row, scaled)} / {DETERMINANT} / sd{i}" for i, row in enumerate(_ADJUGATE)
    ]


def dot(left: Sequence[str], right: Sequence[str]) -> str:
    """Return the dot product of two vectors of SQL expressions."""
    return (
        "("
        + " + ".join(f"({a}) * ({b})" for a, b in zip(left, right, strict=True))
        + ")"
    )
