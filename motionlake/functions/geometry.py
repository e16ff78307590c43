"""Double-precision vector and rotation operations, with one column per component.

Quaternions use scalar-first ``(w, x, y, z)`` order and the Hamilton product.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, cos, sin, sqrt

from motionlake.functions.columns import ColumnOrName, sum_columns, as_column

Vector = Sequence[Column]

# Components below this magnitude are too noisy to determine an eigenvector's sign.
SIGN_THRESHOLD = 1e-3


def vector(components: Iterable[ColumnOrName]) -> Vector:
    """Build a vector by casting each component to double."""
    return [as_column(component).cast("double") for component in components]


def dot(a: Vector, b: Vector) -> Column:
    """Return the dot product."""
    return sum_columns(p * q for p, q in zip(a, b, strict=True))


def norm(a: Vector) -> Column:
    """Return the Euclidean norm."""
    return sqrt(dot(a, a))


def subtract(a: Vector, b: Sequence[Column | float]) -> Vector:
    """Return the element-wise difference ``a - b``."""
    return [p - q for p, q in zip(a, b, strict=True)]


def cross(a: Vector, b: Vector) -> Vector:
    """Return the cross product."""
    return [
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    ]


def determinant(rows: Sequence[Vector]) -> Column:
    """Return the determinant of a 3 x 3 matrix."""
    return dot(rows[0], cross(rows[1], rows[2]))


def rotate(v: Vector, q: Vector) -> Vector:
    """Rotate vector ``v`` by quaternion ``q``, which must be nonzero but need not be normalised."""
    first_cross = cross(q[1:], v)
    second_cross = cross(q[1:], first_cross)
    return [
        v[i] + 2 * (q[0] * first_cross[i] + second_cross[i]) / dot(q, q)
        for i in range(3)
    ]


def quaternion_from_angles(yaw: Column, pitch: Column, roll: Column) -> Vector:
    """Return the unit quaternion for ``Rz(yaw) Rx(pitch) Ry(roll)``, the order phones use."""
    cz, cx, cy = (cos(angle / 2) for angle in (yaw, pitch, roll))
    sz, sx, sy = (sin(angle / 2) for angle in (yaw, pitch, roll))
    return [
        cz * cx * cy - sz * sx * sy,
        cz * sx * cy - sz * cx * sy,
        cz * cx * sy + sz * sx * cy,
        cz * sx * sy + sz * cx * cy,
    ]


def symmetric_matrix(components: Vector, aggregate) -> Column:
    """Build the row-major matrix of ``aggregate(a, b)``, computing each unordered pair once."""
    indexes = range(len(components))
    index_pairs = [(min(i, j), max(i, j)) for i in indexes for j in indexes]
    return array(*[aggregate(components[i], components[j]) for i, j in index_pairs])


def leading_eigenpair(matrix: ColumnOrName, size: int) -> Column:
    """Compute the leading eigenpair of row-major symmetric matrices in Arrow batches.

    Returns a struct with the two largest eigenvalues, ``first`` and ``second``, and the leading
    unit eigenvector, ``direction``. Its sign is chosen so that the first component with magnitude
    above ``SIGN_THRESHOLD`` is positive.
    """

    def decompose(matrices: pa.Array) -> pa.Array:
        eigvals, eigvecs = np.linalg.eigh(
            np.asarray(matrices.flatten()).reshape(-1, size, size)
        )
        directions = eigvecs[:, :, -1]
        sign_index = (np.abs(directions) > SIGN_THRESHOLD).argmax(axis=1, keepdims=True)
        directions = directions * np.sign(
            np.take_along_axis(directions, sign_index, axis=1)
        )
        fields = [eigvals[:, -1], eigvals[:, -2], _to_list_array(directions)]
        return pa.StructArray.from_arrays(fields, ["first", "second", "direction"])

    return arrow_udf(decompose, "first double, second double, direction array<double>")(
        matrix
    )


def truncated_solution(
    matrix: ColumnOrName, target: ColumnOrName, min_eigenvalue: float
) -> Column:
    """Solve symmetric 3 x 3 systems by truncated eigendecomposition.

    Eigenvalues below ``min_eigenvalue`` are discarded. Returns a struct with ``rank``, the number
    of retained eigenvalues, and ``solution``, which is zero along the discarded eigenvectors.
    """

    def solve(matrices: pa.Array, targets: pa.Array) -> pa.Array:
        eigvals, eigvecs = np.linalg.eigh(
            np.asarray(matrices.flatten()).reshape(-1, 3, 3)
        )
        coeffs = np.einsum(
            "nij,ni->nj", eigvecs, np.asarray(targets.flatten()).reshape(-1, 3)
        )
        is_retained = eigvals >= min_eigenvalue
        solutions = np.einsum(
            "nij,nj->ni", eigvecs, coeffs / np.where(is_retained, eigvals, np.inf)
        )
        fields = [_to_list_array(solutions), is_retained.sum(axis=1)]
        return pa.StructArray.from_arrays(fields, ["solution", "rank"])

    return arrow_udf(solve, "solution array<double>, rank long")(matrix, target)


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, rows.ravel())
