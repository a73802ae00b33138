"""Binary vector codes from iterative quantisation (Gong and Lazebnik, 2011), split for multi-index hashing."""

from dataclasses import dataclass

import numpy as np

MAX_SUBSTRING_BITS = 30
_MAX_TABLES = 512
_PCA_COMPONENTS = 64
_ROTATION_ITERATIONS = 30
_NUM_PROBES = 2_000


@dataclass(frozen=True)
class Quantiser:
    """Encodes a centred unit vector as the sign bits of its projections onto `directions`.

    The code is split into `tables` substrings of equal length. Similar vectors match on at least one
    substring and have a Hamming distance of at most `radius`.
    """

    centre: np.ndarray
    directions: np.ndarray
    tables: int
    radius: int

    def substrings(self, unit_vectors: np.ndarray) -> np.ndarray:
        num_bits = self.directions.shape[1] // self.tables
        signs = ((unit_vectors - self.centre) @ self.directions > 0).reshape(
            len(unit_vectors), self.tables, num_bits
        )
        return (signs @ (1 << np.arange(num_bits))).astype(np.int32)


def fit_quantiser(
    sample: np.ndarray, max_bits: int, threshold: float, recall: float
) -> Quantiser:
    """Fit a quantiser on half of the unit vectors in `sample` and size the index on the held-out half.

    Held-out vectors are paired with synthetic neighbours whose cosine similarity is exactly `threshold`, the
    worst case. Hash tables are added until a `recall` fraction of these pairs collide in at least one table.
    Substrings start at `max_bits` and are shortened if the target recall cannot be reached within the table limit.
    """
    rng = np.random.default_rng(0)
    training = sample[::2]
    held_out = sample[len(sample) > 1 :: 2]
    centre = training.mean(axis=0)
    components = np.linalg.eigh(
        (training - centre).T @ (training - centre)
    ).eigenvectors[:, -_PCA_COMPONENTS:]
    projected = (training - centre) @ components
    probes = held_out[np.arange(_NUM_PROBES) % len(held_out)]
    neighbours = _synthesise_neighbours(probes, threshold, rng)
    directions = np.zeros((len(centre), 0))
    bit_diffs = np.zeros((_NUM_PROBES, 0), bool)
    for num_bits in range(max_bits, 0, -1):
        has_collision = np.zeros(_NUM_PROBES, bool)
        for num_tables in range(1, _MAX_TABLES + 1):
            while directions.shape[1] < num_tables * num_bits:
                new_directions = components @ learn_rotation(projected, rng)
                new_diffs = ((probes - centre) @ new_directions > 0) != (
                    (neighbours - centre) @ new_directions > 0
                )
                directions = np.hstack([directions, new_directions])
                bit_diffs = np.hstack([bit_diffs, new_diffs])
            has_collision |= ~bit_diffs[
                :, (num_tables - 1) * num_bits : num_tables * num_bits
            ].any(axis=1)
            if has_collision.mean() >= recall:
                radius = int(bit_diffs[:, : num_tables * num_bits].sum(axis=1).max())
                return Quantiser(
                    centre, directions[:, : num_tables * num_bits], num_tables, radius
                )
    return Quantiser(centre, directions[:, :0], 1, 0)


def learn_rotation(
    centred: np.ndarray,
    rng: np.random.Generator,
    iterations: int = _ROTATION_ITERATIONS,
) -> np.ndarray:
    """Learn an ITQ rotation from a random start, alternating binarisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2)).Q
    for _ in range(iterations):
        u, _, vt = np.linalg.svd(
            centred.T @ np.sign(centred @ rotation) + 1e-9 * rotation
        )
        rotation = u @ vt
    return rotation


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit length without intermediate overflow or underflow. Zero rows stay zero."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def _synthesise_neighbours(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Generate a neighbour of each vector at similarity `cosine`, mostly along directions in which the data vary."""
    direction = (
        rng.permutation(unit_vectors)
        - rng.permutation(unit_vectors)
        + 1e-3 * rng.normal(size=unit_vectors.shape)
    )
    direction = l2_normalise(
        direction - unit_vectors * (direction * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * direction
