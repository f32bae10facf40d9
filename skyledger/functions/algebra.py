"""Three-variable linear algebra on columns, for fitting one small model per site."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column
from pyspark.sql import functions as F

# Either Python lists of columns, or array columns.
Vector = Sequence[Column] | Column
Matrix = Sequence[Vector] | Column


def covariance_aggregates(variables: Vector) -> list[Column]:
    """Build the `cov_i_j` aggregates for the upper triangle of the sample covariance matrix."""
    return [
        F.covar_samp(variables[i], variables[j]).alias(f"cov_{i}_{j}")
        for i, j in combinations_with_replacement(range(len(variables)), 2)
    ]


def covariance(i: int, j: int) -> Column:
    """Return entry (i, j) of the matrix computed by `covariance_aggregates`."""
    return F.col(f"cov_{min(i, j)}_{max(i, j)}")


def dot(a: Vector, b: Vector) -> Column:
    return a[0] * b[0] + a[1] * b[1] + a[2] * b[2]


def multiply(matrix: Matrix, vector: Vector) -> list[Column]:
    return [dot(matrix[row], vector) for row in range(3)]


def invert_symmetric(matrix: Matrix) -> list[list[Column]]:
    """Invert a symmetric 3x3 matrix using cofactors. All entries are null if the matrix is singular."""
    cofactors = [
        _cross(matrix[1], matrix[2]),
        _cross(matrix[2], matrix[0]),
        _cross(matrix[0], matrix[1]),
    ]
    determinant = dot(matrix[0], cofactors[0])
    return [
        [F.try_divide(cofactor, determinant) for cofactor in row] for row in cofactors
    ]


def _cross(a: Vector, b: Vector) -> list[Column]:
    return [
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    ]
