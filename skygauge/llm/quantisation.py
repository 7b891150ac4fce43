"""Inverted file index of unit vectors with product-quantised residuals (IVF-PQ).

See Jegou, Douze and Schmid, "Product quantization for nearest neighbor search", 2011.

A *dense cluster* is an inverted list of many vectors within half the threshold angle of its centre.
By the triangle inequality they all match each other, and no vector more than 1.5 times the
threshold angle from the centre matches any of them.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

_CODEBOOK_SIZE = 256
_KMEANS_ITERATIONS = 6
_BATCH_SIZE = 1024
_CALIBRATION_PAIRS = 8192
_DENSE_CLUSTER_SEEDS = 512
_COSINE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Index:
    """IVF-PQ index with coarse ``centroids``, one codebook per subspace and a probe ``margin``.

    Lists from ``first_crowd`` onwards are dense clusters, built for the similarity threshold ``cosine``.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    margin: float
    first_crowd: int
    cosine: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        n_subspaces: int,
        cosine: float,
        recall: float,
        min_cluster_size: float = math.inf,
    ) -> Self:
        """Train on unit vectors, calibrating probes to reach ``recall`` for pairs at ``cosine``.

        A dense cluster needs ``min_cluster_size`` sample vectors. Other lists are fitted to the rest.
        """
        rng = np.random.default_rng(0)
        n_subspaces = min(n_subspaces, sample.shape[1])
        sample = _pad_or_truncate(
            sample, -(-sample.shape[1] // n_subspaces) * n_subspaces
        )
        dense_centres, remaining = _find_dense_clusters(
            sample, cosine, min_cluster_size
        )
        sample = remaining if len(remaining) else sample
        centroids = _kmeans(sample, n_lists, rng)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        subvectors = np.split(residuals, n_subspaces, axis=1)
        codebooks = np.stack(
            [_kmeans(subvector, _CODEBOOK_SIZE, rng) for subvector in subvectors]
        )
        margin = _calibrate_probe_margin(sample, centroids, cosine, recall, rng)
        return cls(
            np.vstack([centroids, *dense_centres]),
            codebooks,
            margin,
            len(centroids),
            cosine,
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's list ID, PQ code per subspace and reconstruction error."""
        vectors = _pad_or_truncate(vectors, self.centroids.shape[1])
        centroids, dense_centres = np.split(self.centroids, [self.first_crowd])
        list_ids = _nearest_centroids(vectors, centroids)
        members, cluster_ids = np.nonzero(
            vectors @ dense_centres.T >= _dense_cluster_threshold(self.cosine)
        )
        members, first_indices = np.unique(members, return_index=True)
        list_ids[members] = self.first_crowd + cluster_ids[first_indices]
        residuals = vectors - self.centroids[list_ids]
        subvectors = np.split(residuals, len(self.codebooks), axis=1)
        codes = np.stack(
            list(map(_nearest_centroids, subvectors, self.codebooks)), axis=1
        )
        reconstructed = self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            residuals.shape
        )
        return (
            list_ids,
            codes.astype(np.uint8),
            np.linalg.norm(residuals - reconstructed, axis=1),
        )

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the lists that may contain each vector's neighbours."""
        vectors = _pad_or_truncate(vectors, self.centroids.shape[1])
        centroids, dense_centres = np.split(self.centroids, [self.first_crowd])
        distances = _squared_distances(vectors, centroids)
        within_margin = distances <= distances.min(axis=1, keepdims=True) + self.margin
        min_cosine = (
            math.cos(min(1.5 * math.acos(self.cosine), math.pi)) - _COSINE_TOLERANCE
        )
        return np.hstack([within_margin, vectors @ dense_centres.T >= min_cosine])

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from a list's encoded vectors to queries, using lookup tables."""
        residuals = (
            _pad_or_truncate(queries, self.centroids.shape[1]) - self.centroids[list_id]
        )
        subvectors = np.split(residuals, len(self.codebooks), axis=1)
        sq_distances = np.zeros((len(codes), len(queries)), np.float32)
        for subvector, codebook, code in zip(subvectors, self.codebooks, codes.T):
            unique_codes, inverse = np.unique(code, return_inverse=True)
            sq_distances += _squared_distances(codebook[unique_codes], subvector)[
                inverse
            ]
        return np.sqrt(np.maximum(sq_distances, 0))


def _dense_cluster_threshold(cosine: float) -> float:
    """Return the minimum cosine to a dense cluster's centre: cos(angle / 2) plus a rounding tolerance."""
    return math.sqrt((1 + cosine) / 2) + _COSINE_TOLERANCE


def _find_dense_clusters(
    sample: np.ndarray, cosine: float, min_size: float
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the centres of clusters with at least ``min_size`` vectors, and the remaining vectors."""
    centres, remaining = [], sample
    for seed in sample[:: -(-len(sample) // _DENSE_CLUSTER_SEEDS)]:
        neighbour_sum = remaining[remaining @ seed >= cosine].sum(axis=0)
        centre = neighbour_sum / (np.linalg.norm(neighbour_sum) or 1)
        is_member = remaining @ centre >= _dense_cluster_threshold(cosine)
        if is_member.sum() >= min_size:
            centres.append(centre)
            remaining = remaining[~is_member]
    return centres, remaining


def _calibrate_probe_margin(
    sample: np.ndarray,
    centroids: np.ndarray,
    cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> float:
    """Estimate the extra squared distance to probe beyond a vector's own centroid to reach ``recall``.

    Synthetic neighbours are made by rotating vectors by the threshold angle towards other sample
    vectors, so they follow the directions in which the data actually varies.
    """
    vectors, targets = sample[rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))]
    orthogonal = targets - vectors * (targets * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6)
    neighbours = cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal
    own_sq_distances, neighbour_sq_distances = (
        ((vectors - centroids[_nearest_centroids(points, centroids)]) ** 2).sum(axis=1)
        for points in (vectors, neighbours)
    )
    return float(np.quantile(neighbour_sq_distances - own_sq_distances, recall)) + 1e-4


def _kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centres = points[rng.permutation(len(points))[:n_clusters]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centres)
        sizes = np.bincount(labels, minlength=len(centres))
        sums = np.stack(
            [np.bincount(labels, coords, len(centres)) for coords in points.T], axis=1
        )
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    half_sq_norms = (centres**2).sum(axis=1) / 2
    batches = np.split(points, range(_BATCH_SIZE, len(points), _BATCH_SIZE))
    return np.concatenate(
        [(half_sq_norms - batch @ centres.T).argmin(axis=1) for batch in batches]
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dim``. Truncation only reduces distances, so no pair is missed."""
    resized = np.zeros((len(vectors), dim), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :dim]
    return resized
