"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance.

See Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive hashing scheme based on p-stable distributions",
SoCG 2004, and Lv, Josephson, Wang, Charikar and Li, "Multi-probe LSH", VLDB 2007.
"""

from bisect import bisect_left
from dataclasses import dataclass, replace

import numpy as np

_MAX_SLOT = 2.0**52

# Slot width as a multiple of the neighbour distance, chosen so that nearly every neighbour is at most one slot away.
_WIDTH_IN_DISTANCES = 3


@dataclass(frozen=True)
class HashTables:
    """LSH tables that quantize Gaussian projections into slots of equal ``width``. A bucket is one slot per projection.

    Slots are measured from the data's ``centre`` so that even wide slots split the data evenly. A bucket key is a
    random linear combination of its slot indices, so moving to an adjacent slot only adds a constant.
    """

    directions: np.ndarray
    factors: np.ndarray
    table_keys: np.ndarray
    probes: int
    centre: np.ndarray | float = 0.0
    width: float = 1.0

    @classmethod
    def draw(
        cls, dimension: int, n_tables: int, n_projections: int, n_probes: int, seed: int
    ) -> "HashTables":
        """Generate random tables, orthogonalizing directions in blocks of ``dimension`` to reduce redundancy.

        With zero projections there is a single bucket, so search is exhaustive.
        """
        rng = np.random.default_rng(seed)
        directions = rng.standard_normal((dimension, n_projections * n_tables))
        for start in range(0, n_projections * n_tables, dimension):
            block = directions[:, start : start + dimension]
            block[:] = np.linalg.qr(block).Q * np.linalg.norm(block, axis=0)
        return cls(
            directions.reshape(dimension, n_projections, n_tables).swapaxes(1, 2),
            rng.integers(-(2**63), 2**63, (n_tables, n_projections)),
            rng.integers(-(2**63), 2**63, n_tables),
            n_probes,
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector and table."""
        return self._locate(vectors)[0]

    def probe_sequences(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket keys indexed by vector, table and probe, with the vector's own bucket first.

        Each further probe moves one slot up or down along some projections. Its cost is the sum of squared distances
        to the boundaries it crosses, and cheaper probes come first because they are more likely to find a neighbour.
        Costs never decrease, so keeping the best ``probes`` after each projection gives the exact best overall.
        """
        base_keys, slot_offsets = self._locate(vectors)
        keys = base_keys[..., None]
        costs = np.zeros((*base_keys.shape, 1))
        for projection in range(self.factors.shape[1]):
            offset = slot_offsets[..., projection, None]
            step = self.factors[:, projection, None]
            keys = np.concatenate([keys, keys - step, keys + step], axis=-1)
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=-1
            )
            best = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
            keys = np.take_along_axis(keys, best, -1)
            costs = np.take_along_axis(costs, best, -1)
        return keys

    def recall(self, queries: np.ndarray, neighbours: list[np.ndarray]) -> float:
        """Return the fraction of the queries' true ``neighbours`` that fall in a probed bucket."""
        sequences = self.probe_sequences(queries)
        hits = [
            np.isin(self.buckets(vectors), probed).any(axis=1)
            for vectors, probed in zip(neighbours, sequences)
        ]
        return float(np.concatenate(hits).mean())

    def fitted_to(
        self, target_recall: float, queries: np.ndarray, neighbours: list[np.ndarray]
    ) -> "HashTables":
        """Return a copy tuned to the most projections, then the fewest probes, that meet the target :meth:`recall`."""
        distances = np.concatenate(
            [
                np.linalg.norm(vectors - q, axis=1)
                for q, vectors in zip(queries, neighbours)
            ]
        )
        radius = (
            np.quantile(distances, target_recall, method="higher")
            or np.abs(queries).max() * 1e-6
        )
        centre = np.clip(queries, *np.quantile(queries, [0.05, 0.95], axis=0)).mean(
            axis=0
        )
        calibrated = replace(self, centre=centre, width=_WIDTH_IN_DISTANCES * radius)

        def truncate(n_proj: int, n_probes: int) -> HashTables:
            directions = self.directions[..., :n_proj]
            factors = self.factors[:, :n_proj]
            return replace(
                calibrated, directions=directions, factors=factors, probes=n_probes
            )

        def meets_recall(n_proj: int, n_probes: int) -> bool:
            return (
                truncate(n_proj, n_probes).recall(queries, neighbours) >= target_recall
            )

        n_proj = bisect_left(
            range(1, self.factors.shape[1] + 1),
            True,
            key=lambda n: not meets_recall(n, self.probes),
        )
        return truncate(
            n_proj,
            1
            + bisect_left(
                range(1, self.probes), True, key=lambda n: meets_recall(n_proj, n)
            ),
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket keys and each projection's fractional offset within its slot."""
        projected = np.tensordot(vectors - self.centre, self.directions, 1) / self.width
        slots, slot_offsets = np.divmod(np.clip(projected, -_MAX_SLOT, _MAX_SLOT), 1)
        return (slots.astype(np.int64) * self.factors).sum(
            axis=-1
        ) + self.table_keys, slot_offsets
