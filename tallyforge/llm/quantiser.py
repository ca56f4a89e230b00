"""An inverted file index with product-quantised residuals, or IVF-PQ (Jégou, Douze and Schmid 2011).

The model is small. It is fitted on a sample and then applied to blocks of unit vectors inside tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_WIDTH = 4
N_CODES = 256

# The centroids only guide the search, so k-means does not need to converge.
_KMEANS_ITERATIONS = 8
_PROBE_TRIALS = 4096
_BLOCK_ROWS = 512


@dataclass(frozen=True)
class ProductQuantiser:
    """An IVF-PQ model with one centroid per inverted list and one residual codebook per subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray
    n_probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        n_lists: int,
        min_cosine: float,
        recall: float,
        seed: int,
    ) -> ProductQuantiser:
        """Fit on unit vectors, holding out an eighth to estimate the number of probes needed to reach ``recall``."""
        rng = np.random.default_rng(seed)
        sample = rng.permutation(sample)
        held_out = sample[: len(sample) // 8 + 1]
        training = sample[len(sample) // 8 :]
        centroids = _fit_kmeans(training, n_lists)
        residuals = _split_subspaces(
            training - centroids[_nearest(training, centroids)]
        )
        codebooks = np.stack(
            [
                _fit_kmeans(subvectors[: 32 * N_CODES], N_CODES)
                for subvectors in residuals
            ]
        )
        return cls(
            centroids,
            codebooks,
            _estimate_n_probes(held_out, centroids, min_cosine, recall, rng),
        )

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ids of each vector's ``n_probes`` nearest inverted lists, starting with its assigned list."""
        rankings = (
            np.argsort(_partial_squared_distances(block, self.centroids), axis=1)
            for block in _split_blocks(vectors)
        )
        return np.concatenate(
            [ranking[:, : self.n_probes].astype(np.int32) for ranking in rankings]
        )

    def encode(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        """Encode each vector's residual from its list centroid as one nearest-codeword byte per subspace."""
        residuals = _split_subspaces(vectors - self.centroids[list_ids])
        codes = [
            _nearest(subvectors, codebook)
            for subvectors, codebook in zip(residuals, self.codebooks, strict=True)
        ]
        return np.stack(codes, axis=1).astype(np.uint8)

    def decode(self, list_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their list ids and codes."""
        codewords = [
            codebook[code]
            for codebook, code in zip(self.codebooks, codes.T, strict=True)
        ]
        return self.centroids[list_ids] + np.hstack(codewords)

    def squared_distances(
        self, queries: np.ndarray, list_ids: np.ndarray, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric squared distances from encoded vectors (rows) to unquantised unit queries (columns).

        Each query's dot products are precomputed in lookup tables: one for the centroids and one per
        subspace for the codewords. An encoded vector's dot products then only require table lookups.
        """
        unique_list_ids, inverse = np.unique(list_ids, return_inverse=True)
        dot_products = (self.centroids[unique_list_ids] @ queries.T)[inverse]
        for subvectors, codebook, code in zip(
            _split_subspaces(queries), self.codebooks, codes.T, strict=True
        ):
            dot_products += (codebook @ subvectors.T)[code]
        return (
            1
            + (self.decode(list_ids, codes) ** 2).sum(axis=1, keepdims=True)
            - 2 * dot_products
        )


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, cast to float32 and zero-pad to a multiple of ``SUBSPACE_WIDTH``."""
    unit_vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    return np.pad(unit_vectors, [(0, 0), (0, -unit_vectors.shape[1] % SUBSPACE_WIDTH)])


def _estimate_n_probes(
    vectors: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the probes needed to reach ``recall`` for worst-case neighbours, at exactly ``min_cosine``.

    Each synthetic neighbour is a vector rotated towards another one, so that the perturbation follows
    the data distribution.
    """
    if recall >= 1:
        return len(centroids)
    ranks = []
    for _ in range(_PROBE_TRIALS // _BLOCK_ROWS):
        queries, targets = rng.choice(vectors, (2, _BLOCK_ROWS))
        targets = targets + rng.normal(scale=1e-3, size=targets.shape)
        orthogonal = normalise_vectors(
            targets - queries * (queries * targets).sum(axis=1, keepdims=True)
        )
        neighbour_list_ids = _nearest(
            min_cosine * queries + math.sqrt(1 - min_cosine**2) * orthogonal, centroids
        )
        distances = _partial_squared_distances(queries, centroids)
        ranks.append(
            (
                distances
                <= np.take_along_axis(distances, neighbour_list_ids[:, None], axis=1)
            ).sum(axis=1)
        )
    return int(np.quantile(ranks, recall, method="higher"))


def _fit_kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids. ``points`` must already be in random order."""
    centroids = points[:k].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest(points, centroids)
        counts = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T], axis=1
        )
        np.divide(sums, counts, out=centroids, where=counts > 0)
    return centroids


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            _partial_squared_distances(block, centroids).argmin(axis=1)
            for block in _split_blocks(points)
        ]
    )


def _partial_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Compute squared distances, omitting each point's squared norm, which is constant across centroids."""
    distances = -2 * points @ centroids.T
    distances += (centroids**2).sum(axis=1)
    return distances


def _split_blocks(points: np.ndarray) -> list[np.ndarray]:
    return np.split(points, range(_BLOCK_ROWS, len(points), _BLOCK_ROWS))


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, SUBSPACE_WIDTH).transpose(1, 0, 2)
    )
