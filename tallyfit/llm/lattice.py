"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

Each hash table randomly projects a vector into a few 8-dimensional blocks and quantizes each block to its nearest
E8 point (Conway and Sloane, "Fast Quantizing and Decoding Algorithms for Lattice Quantizers and Codes", 1982).
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

# The 240 shortest vectors of E8: the offsets from a lattice point to the Voronoi cells sharing a facet with its own.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

_ROWS_PER_BLOCK = 256


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each point along the last axis. E8 is the union of D8 and D8 + 1/2."""
    integer = _nearest_d8(points)
    half_integer = _nearest_d8(points - 0.5) + 0.5
    integer_sq_dist, half_sq_dist = (
        ((points - candidate) ** 2).sum(axis=-1, keepdims=True)
        for candidate in (integer, half_integer)
    )
    return np.where(integer_sq_dist <= half_sq_dist, integer, half_integer)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round each coordinate. If the sum is odd, round the one with the largest rounding error the other way."""
    rounded = np.rint(points)
    errors = points - rounded
    max_error_mask = np.abs(errors).argmax(axis=-1, keepdims=True) == np.arange(8)
    parity = rounded.sum(axis=-1, keepdims=True) % 2
    return rounded + parity * max_error_mask * np.where(errors < 0, -1, 1)


@dataclass(frozen=True)
class LatticeIndex:
    """Multi-probe LSH parameters. Two vectors collide if, in any table, one's home cell is among the other's cells.

    ``spread`` is the projected distance, per lattice coordinate, of a pair exactly at the cosine threshold. With the
    defaults, such a pair has a 41% collision probability per table and a 0.2% false negative rate overall; the rate
    is much lower for closer pairs. Unrelated vectors share a cell with probability about 2e-9 per table. Increase
    ``blocks`` to reduce false positives for vectors concentrated in a narrow cone, and ``tables`` to restore recall.
    """

    tables: int = 12
    blocks: int = 3
    probes: int = 2
    spread: float = 0.12
    seed: int = 0

    @property
    def cells_per_table(self) -> int:
        """Number of cells per vector in each table: the home cell plus the probed neighbours."""
        return 1 + self.probes

    def cells(self, unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
        """Return 64-bit cell keys per vector and table: the home cell first, then the nearest neighbouring cells."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.blocks, 8)
        # Keys are a random linear hash of the doubled coordinates, so each neighbour's key differs by a constant.
        multipliers = rng.integers(-(2**63), 2**63, shape)
        table_salts = rng.integers(-(2**63), 2**63, self.tables)
        key_deltas = (multipliers @ (2 * E8_ROOTS).astype(np.int64).T).reshape(
            self.tables, -1
        )
        scale = self.spread / np.sqrt(2 - 2 * min_cosine)
        projection = rng.normal(0, scale, (unit_vectors.shape[1], np.prod(shape)))
        # Projections are centred on the origin. A random shift avoids skew towards the origin's cell.
        shift = rng.uniform(0, 2, shape)

        keys = np.empty(
            (len(unit_vectors), self.tables, self.cells_per_table), np.int64
        )
        for start in range(0, len(unit_vectors), _ROWS_PER_BLOCK):
            rows = slice(start, start + _ROWS_PER_BLOCK)
            points = (unit_vectors[rows] @ projection).reshape(-1, *shape) + shift
            centres = nearest_e8(points)
            keys[rows, :, 0] = ((2 * centres).astype(np.int64) * multipliers).sum(
                axis=(2, 3)
            ) + table_salts
            probe_scores = ((points - centres).reshape(-1, 8) @ E8_ROOTS.T).reshape(
                len(points), self.tables, -1
            )
            for probe in range(1, self.cells_per_table):
                nearest_facet = probe_scores.argmax(axis=2)
                keys[rows, :, probe] = (
                    keys[rows, :, 0] + key_deltas[np.arange(self.tables), nearest_facet]
                )
                np.put_along_axis(
                    probe_scores, nearest_facet[..., None], -np.inf, axis=2
                )
        return keys
