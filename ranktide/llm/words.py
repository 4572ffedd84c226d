"""Vectorized tokenization, word hashing and winnowing fingerprints for batches of texts."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from ranktide.llm.batches import (
    group_start_mask,
    concat_text_bytes,
    concat_ranges,
    make_text_udf,
)

_SPACE = 0x20
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Byte translation tables for tokenization that map every separator to a space. Non-ASCII bytes are unchanged.
SPLIT_ON_WHITESPACE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
SPLIT_ON_WHITESPACE_LOWER = SPLIT_ON_WHITESPACE.lower()
SPLIT_ON_PUNCTUATION_LOWER = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def gram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash for each n-gram of ``ngram_size`` consecutive values."""
    ngram_hashes = hashes[: max(len(hashes) - ngram_size + 1, 0)].copy()
    for shift in range(1, ngram_size):
        ngram_hashes *= GOLDEN_RATIO
        ngram_hashes += hashes[shift : shift + len(ngram_hashes)]
    return mix64(ngram_hashes)


class Passages(NamedTuple):
    """Spans of consecutive windows that share a fingerprint."""

    fingerprint: np.ndarray
    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray

    def where(self, selector: np.ndarray | slice) -> "Passages":
        return Passages(*(field[selector] for field in self))


@dataclass
class Words:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    ``buffer`` holds every word followed by one space. Word ``i`` starts at byte ``offsets[i]``, and text ``row``
    at word ``bounds[row]``.
    """

    buffer: bytes
    offsets: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> "Words":
        """Tokenize ``texts`` using a byte translation table. Null texts produce no words."""
        raw, text_bounds = concat_text_bytes(texts, after=b" ")
        data = np.frombuffer(raw.translate(translation_table), np.uint8)
        in_word = data != _SPACE
        prev_in_word = np.roll(in_word, 1)
        packed = data[in_word | prev_in_word]
        offsets = np.concatenate([[0], np.flatnonzero(packed == _SPACE) + 1])
        return cls(
            packed.tobytes(),
            offsets,
            np.searchsorted(np.flatnonzero(in_word > prev_in_word), text_bounds),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in 8-byte blocks."""
        uint64_view = np.ndarray(
            len(self.buffer), "<u8", self.buffer + bytes(8), strides=1
        )
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        hashes = mix64(uint64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)])
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_block_counts)
        block_offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = (
            uint64_view[starts[word_idx] + block_offsets]
            & _LOW_BYTES[np.minimum(lengths[word_idx] - block_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(blocks + block_offsets.astype(np.uint64) * GOLDEN_RATIO),
        )
        return hashes

    def as_arrow(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array, including their trailing spaces."""
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.buffer),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def phrases(
        self, rows: np.ndarray, starts: np.ndarray | int, lengths: np.ndarray
    ) -> list[bytes]:
        """Extract space-separated phrases of ``lengths`` words at word offsets ``starts`` in the given ``rows``."""
        start_indices = self.bounds[rows] + starts
        byte_starts = self.offsets[start_indices]
        byte_ends = self.offsets[start_indices + lengths] - (lengths > 0)
        return [
            self.buffer[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]

    def winnow(self, window_size: int, ngram_size: int) -> Passages:
        """Fingerprint each sliding window of ``window_size`` words in a text with its minimum n-gram hash.

        Identical windows get the same fingerprint regardless of position, and adjacent windows usually share one
        (Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003). A passage groups the windows whose rightmost
        minimum n-gram is the same occurrence, so each window belongs to exactly one passage and no passage
        contains duplicate windows.
        """
        ngrams_per_window = window_size - ngram_size + 1
        ngram_hashes = gram_hashes(self.hashes, ngram_size)
        min_hashes = ngram_hashes[
            : max(len(ngram_hashes) - ngrams_per_window + 1, 0)
        ].copy()
        for shift in range(1, ngrams_per_window):
            np.minimum(
                min_hashes,
                ngram_hashes[shift : shift + len(min_hashes)],
                out=min_hashes,
            )

        windows_per_text = np.maximum(self.counts - window_size + 1, 0)
        starts = concat_ranges(self.bounds[:-1], windows_per_text)
        is_new_min = min_hashes == ngram_hashes[ngrams_per_window - 1 :]
        passage_offsets = np.flatnonzero(
            group_start_mask(min_hashes[starts], self.rows[starts]) | is_new_min[starts]
        )
        window_counts = np.diff(passage_offsets, append=len(starts))
        starts = starts[passage_offsets]
        rows = self.rows[starts]
        return Passages(
            min_hashes[starts].view(np.int64),
            rows,
            starts - self.bounds[rows],
            window_counts,
        )


def interval_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open intervals."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def count_words(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return make_text_udf(
        lambda texts: pa.array(Words.split(texts, SPLIT_ON_WHITESPACE).counts), "long"
    )(text)
