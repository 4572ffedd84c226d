"""A compressed full-text index over integer symbols, with vectorized search for many patterns at once.

See Ferragina and Manzini, "Opportunistic data structures with applications", FOCS 2000, and Claude, Navarro and
Ordóñez, "The wavelet matrix", Information Systems 2015.
"""

import numpy as np

from ranktide.llm.batches import counts_to_offsets, group_start_mask

SEPARATOR = 0


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, with the nodes of each level concatenated."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max(initial=1)).bit_length()):
            bits = (symbols >> level) & 1 == 1
            blocks = np.packbits(
                np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
            ).view("<u8")
            ones_before = counts_to_offsets(np.bitwise_count(blocks)).astype(np.int32)
            self._levels.append((blocks, ones_before, len(bits) - int(ones_before[-1])))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def sorted_rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """For each symbol, count all smaller entries plus the equal entries before the given position."""
        for level, (blocks, ones_before, zeros) in enumerate(self._levels):
            block = positions >> 6
            prefix_mask = (
                np.uint64(1) << (positions & 63).view(np.uint64)
            ) - np.uint64(1)
            ones = ones_before[block] + np.bitwise_count(blocks[block] & prefix_mask)
            positions = np.where((symbols >> level) & 1, zeros + ones, positions - ones)
        return positions


class FMIndex:
    """The Burrows-Wheeler transform of a text, stored in a wavelet tree. The text and its suffix array are discarded.

    The text consists of passages of positive symbols, each followed by ``SEPARATOR``.
    """

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._largest = text.max(initial=SEPARATOR)
        self._transform = WaveletTree(text[_build_suffix_array(text) - 1])

    def matching_statistics(
        self, query: np.ndarray, ends: np.ndarray, max_length: int, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``ends``, find the longest suffix of ``query[:end]`` indexed at least ``occurrences`` times.

        Returns the match lengths, capped at ``max_length``, and each match's first row in the suffix array. Matches
        of the same length are equal if and only if these rows are. ``query`` must end with a separator.
        """
        lengths = np.zeros(len(ends), np.int64)
        first_rows = np.zeros(len(ends), np.int64)
        active = np.arange(len(ends))
        intervals = np.repeat([[0], [self._size]], len(ends), axis=1)
        for length in range(1, max_length + 1):
            symbols = query[ends[active] - length]
            intervals = self._transform.sorted_rank(symbols, intervals)
            is_match = (
                (intervals[1] - intervals[0] >= occurrences)
                & (symbols != SEPARATOR)
                & (symbols <= self._largest)
            )
            active = active[is_match]
            intervals = np.compress(is_match, intervals, axis=1)
            lengths[active], first_rows[active] = length, intervals[0]
        return lengths, first_rows


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling.

    Each separator gets a distinct rank, so the longest passage bounds the number of iterations.
    """
    size, is_separator = len(text), text == SEPARATOR
    ranks = np.where(is_separator, np.cumsum(is_separator), text + is_separator.sum())
    prefix_length = 1
    while True:
        keys = ranks << 32
        keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(keys)
        ranks[order] = np.cumsum(group_start_mask(keys[order]))
        if ranks.max(initial=0) == size:
            return order
        prefix_length *= 2
