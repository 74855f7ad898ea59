"""Squared Euclidean distances and nearest-center search over array columns.

Fixed centers travel to the tasks as data, and whole Arrow batches of points are
compared with them at once. So a plan has the same size for any number of
centers and coordinates, and rounds with new centers reuse compiled code.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Distances that are held in memory at once.
MOST_DISTANCES = 1_000_000


def double_sql(x: float) -> str:
    """A SQL double literal that parses back to exactly ``x``."""
    x = float(x)
    if not math.isfinite(x):
        raise ValueError(f"not a finite coordinate: {x}")
    return f"({repr(x).upper()}D)"


def coordinates(features: pa.Array, dim: int) -> np.ndarray:
    """One row of ``dim`` numbers for each array. Null coordinates, null arrays
    and those of another length become NaN."""
    fits = pc.fill_null(pc.equal(pc.list_value_length(features), dim), False)
    rows = np.full((len(features), dim), np.nan)
    values = features.filter(fits).flatten().to_numpy(zero_copy_only=False)
    rows[fits.to_numpy(zero_copy_only=False)] = values.reshape(-1, dim) if dim else 0
    return rows


def blocks(rows: np.ndarray, n_centers: int) -> Iterator[slice]:
    """Slices of the rows whose distances to all centers fit in memory together."""
    step = max(1, MOST_DISTANCES // max(1, n_centers))
    return (slice(start, start + step) for start in range(0, len(rows), step))


def sq_distances(rows: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance from every row to every center, summed coordinate by coordinate.

    Each center's distances lie together in memory: numpy is slow at many rows of few numbers."""
    total = np.zeros((len(centers), len(rows)))
    for values, center_values in zip(rows.T, centers.T):
        total += (values - center_values[:, None]) ** 2
    return total.T


#: From so many coordinates on, products of matrices are faster than single differences.
MANY_COORDINATES = 16


def finite_coordinates(features: pa.Array, dim: int) -> np.ndarray:
    """:func:`coordinates`, where anything but ``dim`` finite numbers is an error."""
    rows = coordinates(features, dim)
    if not np.isfinite(rows).all():
        raise ValueError(f"every point must have {dim} finite coordinates")
    return rows


def nearest(rows: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of every row's nearest center (ties to the lower one) and the squared distance."""
    index, distance = np.zeros(len(rows), np.int32), np.zeros(len(rows))
    find = _nearest_by_products if centers.shape[1] >= MANY_COORDINATES else _nearest_by_differences
    for block in blocks(rows, len(centers) + centers.shape[1]):
        index[block], distance[block] = find(rows[block], centers)
    return index, distance


def _nearest_by_differences(rows: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, *others = sq_distances(rows, centers).T
    index, least = np.zeros(len(rows), np.int32), first
    for place, distance in enumerate(others, 1):
        index[distance < least] = place
        least = np.minimum(least, distance)
    return index, least


def _nearest_by_products(rows: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """|x - c|^2 as |x|^2 - 2xc + |c|^2. That loses digits, so centers that are about as
    near as the nearest are compared by exactly rounded sums, whatever the order of the
    coordinates. Equal centers count as the first of them."""
    kinds, first = np.unique(centers, axis=0, return_index=True)
    kinds, first = kinds[np.argsort(first)], np.sort(first)
    middle = kinds.mean(axis=0)
    near, at = rows - middle, kinds - middle
    rough = (near**2).sum(axis=1)[:, None] - 2 * near @ at.T + (at**2).sum(axis=1)
    error = 1e-13 * rows.shape[1] * ((near**2).sum(axis=1) + (at**2).sum(axis=1).max())
    index = rough.argmin(axis=1)
    close = rough <= (rough.min(axis=1) + error)[:, None]
    for row in np.flatnonzero(close.sum(axis=1) > 1):
        exact = {kind: math.fsum((rows[row] - kinds[kind]) ** 2) for kind in np.flatnonzero(close[row])}
        index[row] = min(exact, key=exact.get)
    return first[index], ((rows - kinds[index]) ** 2).sum(axis=1)


def nearest_center(features: str, centers: Sequence[Sequence[float]]) -> Column:
    """``struct(cluster, sq_distance)`` of the nearest center."""
    table = np.array(centers, float)

    @F.arrow_udf("cluster int, sq_distance double")
    def find(batch: pa.Array) -> pa.Array:
        index, distance = nearest(coordinates(batch, table.shape[1]), table)
        return pa.StructArray.from_arrays([pa.array(index), pa.array(distance)], names=["cluster", "sq_distance"])

    return find(F.col(features))


def is_finite_point(features: Column, dim: int | Column) -> Column:
    """features is not NULL, has ``dim`` elements and all of them are finite."""
    finite = F.forall(features, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return features.isNotNull() & (F.size(features) == dim) & finite
