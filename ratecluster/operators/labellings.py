"""Several clusterings of the same points, sized and scored in shared passes.

However many clusterings there are, scoring reads the points three times: for sizes and
costs, for the moments of the samples, and for the silhouettes. Silhouettes follow
:mod:`ratecluster.operators.silhouette`; a clustering without a sample size ``t``
compares every point with every point.
"""

from __future__ import annotations

from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecluster.functions.hashing import uniform_draw
from ratecluster.functions.partials import combined
from ratecluster.functions.vectors import blocks, finite_coordinates, nearest
from ratecluster.operators.silhouette import ClusterStats, Summary


@dataclass(frozen=True)
class Labelling:
    """How points are put into clusters: each into that of its nearest center or, given
    ``ids``, into the one that its column ``cluster`` names. ``t`` is the expected
    sample size per cluster."""

    centers: Sequence[Sequence[float]]
    t: int | None = None
    ids: Sequence[int] | None = None

    def of(self, batch: pa.RecordBatch, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's cluster, as an index, and its squared distance to the center."""
        centers = np.array(self.centers, float)
        if not len(centers):
            return np.zeros(0, np.int32), np.zeros(0)
        if self.ids is None:
            return nearest(rows, centers)
        index = np.searchsorted(np.array(self.ids), batch["cluster"].to_numpy(zero_copy_only=False))
        return index, ((rows - centers[index]) ** 2).sum(axis=1)


@dataclass(frozen=True)
class Scores:
    """What is known of a clustering, by index of its clusters."""

    sizes: np.ndarray
    costs: np.ndarray
    #: Sum of its points' silhouettes; NaN where fewer than two clusters have points.
    silhouettes: np.ndarray

    @property
    def n_clusters(self) -> int:
        return int((self.sizes > 0).sum())

    @property
    def cost(self) -> float | None:
        return float(self.costs.sum()) if self.sizes.sum() else None

    @property
    def silhouette(self) -> float | None:
        return float(self.silhouettes.sum() / self.sizes.sum()) if self.n_clusters > 1 else None


def _by_cluster(index: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.column_stack([np.bincount(index, column, count) for column in values.T])


def sizes_and_costs(points: DataFrame, labellings: Mapping[Hashable, Labelling], dim: int) -> dict[Hashable, tuple[np.ndarray, np.ndarray]]:
    """Number of points and sum of squared distances of every cluster, in one pass."""

    def measure(batch: pa.RecordBatch) -> list[np.ndarray]:
        rows, found = finite_coordinates(batch["features"], dim), []
        for labelling in labellings.values():
            index, distance = labelling.of(batch, rows)
            found += [np.bincount(index, minlength=len(labelling.centers)), np.bincount(index, distance, len(labelling.centers))]
        return found

    totals = combined(points, measure, [(len(labelling.centers),) for labelling in labellings.values() for _ in range(2)])
    return dict(zip(labellings, zip(totals[::2], totals[1::2])))


def _sampled(labelling: Labelling, sizes: np.ndarray, index: np.ndarray, draw: np.ndarray) -> np.ndarray:
    if labelling.t is None:
        return np.ones(len(index), bool)
    return draw < np.minimum(labelling.t / np.maximum(sizes, 1), 1.0)[index]


def sample_summaries(points: DataFrame, labellings: Mapping[Hashable, Labelling], sizes: Mapping[Hashable, np.ndarray],
                     dim: int) -> dict[Hashable, Summary]:
    """Number, mean and spread of every cluster's sampled points, in one pass.

    Sums are taken around the centers, so that no digits are lost far from the origin.
    Where all sampled values are the same, the mean is that value exactly."""

    def measure(batch: pa.RecordBatch) -> list[np.ndarray]:
        rows, draw, sums, least = finite_coordinates(batch["features"], dim), batch["draw"].to_numpy(), [], []
        for key, labelling in labellings.items():
            centers, (index, _) = np.array(labelling.centers, float), labelling.of(batch, rows)
            drawn = _sampled(labelling, sizes[key], index, draw)
            index, values = index[drawn], rows[drawn]
            apart = values - centers[index]
            sums += [np.bincount(index, minlength=len(centers)), *(_by_cluster(index, part, len(centers)) for part in (apart, apart**2))]
            for part in (values, -values):
                low = np.full(centers.shape, np.inf)
                np.minimum.at(low, index, part)
                least.append(low)
        return sums + least

    shapes = [(len(labelling.centers), dim) for labelling in labellings.values()]
    found = combined(points, measure, [part for shape in shapes for part in (shape[:1], shape, shape)], [shape for shape in shapes for _ in range(2)])
    summaries = {}
    for number, (key, labelling) in enumerate(labellings.items()):
        n, apart, squares = found[3 * number : 3 * number + 3]
        low, high = found[3 * len(shapes) + 2 * number], -found[3 * len(shapes) + 2 * number + 1]
        shift = apart / np.maximum(n, 1)[:, None]
        mean = np.where(low == high, low, np.array(labelling.centers, float) + shift)
        spread = np.where(low == high, 0.0, np.maximum(squares - n[:, None] * shift**2, 0.0)).sum(axis=1)
        stats = [
            ClusterStats(place, int(size), int(n[place]), tuple(mean[place]) if n[place] else None, float(spread[place]),
                         float(size if labelling.t is None else min(size, labelling.t)))
            for place, size in enumerate(sizes[key]) if size
        ]
        summaries[key] = Summary(stats)
    return summaries


def score(points: DataFrame, labellings: Mapping[Hashable, Labelling], seed: int = 42, id_col: str = "point_id") -> dict[Hashable, Scores]:
    """Sizes, costs and silhouettes of all clusterings of ``points``: rows of ``id_col``,
    finite ``features`` of one length and, for given clusters, ``cluster``."""
    dim = max((len(center) for labelling in labellings.values() for center in labelling.centers), default=0)
    drawn = points.withColumn("draw", uniform_draw(seed, F.col(id_col)))
    measured = sizes_and_costs(points, labellings, dim)
    sizes = {key: found for key, (found, _) in measured.items()}
    summaries = sample_summaries(drawn, labellings, sizes, dim)

    def measure(batch: pa.RecordBatch) -> list[np.ndarray]:
        rows, found = finite_coordinates(batch["features"], dim), []
        for key, labelling in labellings.items():
            index, _ = labelling.of(batch, rows)
            sums = np.zeros(len(labelling.centers))
            if len(summaries[key].clusters) > 1:
                for block in blocks(rows, len(sums)):
                    sums += np.bincount(index[block], summaries[key].scores(rows[block], index[block])[2], len(sums))
            found.append(sums)
        return found

    sums = combined(points, measure, [(len(labelling.centers),) for labelling in labellings.values()])
    return {
        key: Scores(*measured[key], found if len(summaries[key].clusters) > 1 else np.full(len(found), np.nan))
        for key, found in zip(labellings, sums)
    }
