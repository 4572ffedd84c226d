"""Byte-level prediction by partial matching (PPM), with statistics that are frozen after training.

See Cleary and Witten, "Data compression using adaptive coding and partial string matching", 1984, and Moffat,
"Implementing the PPM data compression scheme", 1990. A *gram* is a byte n-gram: one byte and its preceding context
bytes, packed into a big-endian integer.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from ranktide.llm.batches import (
    counts_to_offsets,
    group_start_mask,
    concat_text_bytes,
    concat_ranges,
)

MAX_ORDER = 6

# Pads the context before a text's first byte. This byte never appears in UTF-8.
_START = b"\xff"
_TABLE_CELLS = 2_000_000


def gram_mask(order: int) -> int:
    """Return the bitmask for a gram with ``order`` bytes of context."""
    return (1 << 8 * (order + 1)) - 1


def byte_grams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the gram ending at each byte of ``texts``, and the byte length of each text."""
    data, offsets = concat_text_bytes(texts, before=_START * order)
    is_text_byte = np.ones(len(data), bool)
    is_text_byte[concat_ranges(offsets[:-1], np.full(len(texts), order))] = False
    sliding_windows = np.ndarray(len(data), ">i8", bytes(8) + data, offset=1, strides=1)
    return (sliding_windows & gram_mask(order))[is_text_byte], np.diff(offsets) - order


@dataclass(frozen=True)
class _Level:
    """One level of a context tree: sorted grams and contexts, with their code lengths and escape costs in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """PPM model for one language, using escape method C and full exclusion.

    In a context with ``n`` observations of ``d`` distinct bytes, each byte has probability ``count / (n + d)``. The
    remaining mass escapes to the next shorter context, where those bytes are excluded. The model is not updated during
    scoring, so the exclusion adjustment is constant per context and is precomputed into its escape cost.
    """

    def __init__(self, counts: Sequence[tuple[np.ndarray, np.ndarray]]):
        """``counts`` holds grams and their counts for each order from 0, and must include every suffix of each gram."""
        self._levels: list[_Level] = []
        for order, (grams, freqs) in enumerate(counts):
            sort_indices = np.argsort(grams)
            grams = grams[sort_indices]
            freqs = freqs[sort_indices]
            is_group_start = group_start_mask(grams >> 8)
            context_ids = np.cumsum(is_group_start) - 1
            n_distinct = np.bincount(context_ids)
            mass = np.bincount(context_ids, freqs) + n_distinct
            excluded_prob = np.bincount(
                context_ids, np.exp2(-self.bits(grams & gram_mask(order - 1)))
            )
            escape_bits = np.log2(
                mass / n_distinct * np.maximum(1 - excluded_prob, np.finfo(float).tiny)
            )
            self._levels.append(
                _Level(
                    grams,
                    np.log2(mass[context_ids] / freqs),
                    grams[is_group_start] >> 8,
                    escape_bits,
                )
            )

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length of each gram's last byte, backing off to a uniform distribution below order 0."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for order, level in reversed(list(enumerate(self._levels))):
            found, indices = _search_sorted(
                level.grams, grams[pending] & gram_mask(order)
            )
            bits[pending[found]] += level.gram_bits[indices]
            pending = pending[~found]
            found, indices = _search_sorted(
                level.contexts, (grams[pending] & gram_mask(order)) >> 8
            )
            bits[pending[found]] += level.escape_bits[indices]
        bits[pending] += 8
        return bits


class Coder:
    """Computes code lengths under several trees. Lookup tables for frequent grams avoid most tree traversals."""

    def __init__(
        self, trees: Sequence[ContextTree], order: int, grams_by_freq_desc: np.ndarray
    ):
        self._trees, self._order = trees, order
        self._common = pd.Index(
            pd.unique(grams_by_freq_desc)[: _TABLE_CELLS // len(trees)]
        )
        self._tables = [
            np.append(tree.bits(self._common.to_numpy()), np.nan) for tree in trees
        ]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per tree."""
        grams, lengths = byte_grams(texts, self._order)
        indices = self._common.get_indexer(grams)
        cache_misses = np.flatnonzero(indices < 0)
        uncached_grams, inverse = np.unique(grams[cache_misses], return_inverse=True)
        nonempty_rows = np.flatnonzero(lengths)
        totals = np.zeros((len(texts), len(self._trees)))
        for column, (tree, table) in enumerate(zip(self._trees, self._tables)):
            bits = table[indices]
            bits[cache_misses] = tree.bits(uncached_grams)[inverse]
            totals[nonempty_rows, column] = np.add.reduceat(
                bits, counts_to_offsets(lengths)[nonempty_rows]
            )
        return totals


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` present in ``sorted_values``, and the indices at which they were found."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]
