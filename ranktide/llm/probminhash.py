"""Weighted shingles, their ProbMinHash signatures, and the probability Jaccard similarity the signatures estimate.

See Ertl, "ProbMinHash", IEEE TKDE 2020, and Moulton and Jiang, "Maximally consistent sampling and the Jaccard
index of probability distributions", ICDM 2018.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ranktide.llm.batches import counts_to_offsets, group_start_mask, concat_ranges
from ranktide.llm.words import (
    SPLIT_ON_WHITESPACE_LOWER,
    GOLDEN_RATIO,
    Words,
    gram_hashes,
    mix64,
)

_MAX_ARRIVALS_PER_STEP = 128
_MATRIX_COLUMNS = 1024


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles of a batch of texts, sorted by text, then hash. Text ``row`` starts at ``bounds[row]``."""

    rows: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, size: int) -> "Shingles":
        """Build shingles of ``size`` words. A shorter, non-empty text produces a single shingle.

        Weights use sublinear term frequency, ``1 + log(count)``, so that a repeated line carries more weight
        without dominating its text.
        """
        n_texts = len(words.counts)
        padded = np.zeros(len(words) + n_texts * (size - 1), np.uint64)
        padded[np.arange(len(words)) + words.rows * (size - 1)] = words.hashes
        counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
        hashes = gram_hashes(padded, size)[
            concat_ranges(words.bounds[:-1] + np.arange(n_texts) * (size - 1), counts)
        ]
        for text_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        rows = np.repeat(np.arange(n_texts), counts)
        starts = np.flatnonzero(group_start_mask(rows, hashes))
        weights = 1 + np.log(np.diff(starts, append=len(hashes)))
        return cls(
            rows[starts],
            hashes[starts],
            weights,
            np.searchsorted(starts, counts_to_offsets(counts)),
        )

    @classmethod
    def of_texts(cls, texts: pa.Array, size: int) -> "Shingles":
        """Build shingles from ``texts``, splitting on ASCII whitespace and lowercasing A to Z."""
        return cls.of(Words.split(texts, SPLIT_ON_WHITESPACE_LOWER), size)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def totals(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.bincount(self.rows, self.weights, len(self)).astype(float)

    def signatures(self, size: int) -> np.ndarray:
        """Return ``size`` hashes per text. Two texts collide at each position with probability :meth:`similarity`.

        Each shingle generates arrivals from a Poisson process seeded by its hash, with its weight as the rate. Each
        arrival is assigned to a random register, which keeps the earliest. A shingle is dropped once its arrival time
        reaches the maximum over its text's registers, which usually takes a single arrival in a long text.
        """
        min_times = np.full(len(self) * size, np.inf)
        signatures = np.zeros(len(self) * size, np.uint64)
        rows = self.rows
        hashes = self.hashes
        weights = self.weights
        last_times = 0.0
        n_arrivals = 0
        while len(rows):
            step = min(max(n_arrivals // 2, 1), _MAX_ARRIVALS_PER_STEP)
            bits = mix64(
                hashes
                + GOLDEN_RATIO
                * np.arange(n_arrivals + 1, n_arrivals + step + 1, dtype=np.uint64)[
                    :, None
                ]
            )
            interarrival_times = (
                -np.log(((bits >> 24).view(np.int64) + 0.5) * 2.0**-40) / weights
            )
            times = last_times + np.cumsum(interarrival_times, axis=0)
            registers = rows * size + ((bits & 0xFFFFFF).view(np.int64) * size >> 24)
            np.minimum.at(min_times, registers.ravel(), times.ravel())
            min_indices = np.flatnonzero(min_times[registers] == times)
            signatures[registers.ravel()[min_indices]] = hashes[
                min_indices % len(hashes)
            ]

            active = np.flatnonzero(
                times[-1] < min_times.reshape(-1, size).max(axis=1)[rows]
            )
            rows = rows[active]
            hashes = hashes[active]
            weights = weights[active]
            last_times = times[-1, active]
            n_arrivals += step
        return signatures.reshape(-1, size)

    def similarity(self, row_a: int, row_b: int) -> float:
        """Return the exact probability Jaccard similarity of two texts. Equals plain Jaccard if no shingle repeats."""
        a, b = (slice(self.bounds[row], self.bounds[row + 1]) for row in (row_a, row_b))
        _, idx_a, idx_b = np.intersect1d(
            self.hashes[a], self.hashes[b], assume_unique=True, return_indices=True
        )
        x = self.weights[a][idx_a]
        y = self.weights[b][idx_b]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        # After sorting by x / y, max(x_j / x_i, y_j / y_i) is y_j / y_i for j <= i and x_j / x_i for j > i.
        x_sums = self.weights[a].sum() - np.cumsum(x)
        y_sums = self.weights[b].sum() - y.sum() + np.cumsum(y)
        return float(np.sum(1 / (x_sums / x + y_sums / y)))

    def similarity_ceilings(self) -> np.ndarray:
        """Return pairwise upper bounds on similarity, computed by treating each pair's shared shingles as one."""
        order = np.argsort(self.hashes)
        is_group_start = group_start_mask(self.hashes[order])
        is_shared = ~(is_group_start & np.roll(is_group_start, -1))
        order = order[is_shared]
        columns = np.cumsum(is_group_start[is_shared]) - 1

        overlap = np.zeros((len(self), len(self)))
        block_starts = np.flatnonzero(group_start_mask(columns // _MATRIX_COLUMNS))[1:]
        for entries, block_cols in zip(
            np.split(order, block_starts),
            np.split(columns % _MATRIX_COLUMNS, block_starts),
        ):
            weights = np.zeros((len(self), block_cols.max(initial=0) + 1))
            weights[self.rows[entries], block_cols] = self.weights[entries]
            overlap += weights @ np.sign(weights).T
        inv_containment = np.divide(
            self.totals()[:, None],
            overlap,
            out=np.full_like(overlap, np.inf),
            where=overlap > 0,
        )
        return 1 / (inv_containment + inv_containment.T - 1)
