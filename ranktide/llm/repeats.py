"""Exact substring deduplication across a corpus, using one FM-index per shard.

Sharding by document would require searching every shard for every document, so the data is sharded by content.
Each window of words is partitioned by its *anchor* (its winnowing fingerprint). Identical windows therefore land in
the same shard, and each part of a document is searched against a single index. Hashes are used only for
partitioning: the index checks equality on the words themselves.

Between stages, a *run* of consecutive windows is packed into one integer: ``start_word * _RUN + window_count``.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    flatten,
    when,
)

from ranktide.llm.batches import (
    counts_to_offsets,
    group_start_mask,
    chunk_batches,
    lists_by_row,
    map_batches,
    concat_ranges,
    records,
)
from ranktide.llm.bitmaps import HashBitmap
from ranktide.llm.fm_index import SEPARATOR, FMIndex
from ranktide.llm.words import (
    SPLIT_ON_WHITESPACE,
    Passages,
    Words,
    interval_mask,
    gram_hashes,
)
from ranktide.operators.skew import first_per_key
from ranktide.sources.workspace import materialize

_RUN = 1 << 12
_PASSAGE_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class RepeatRules:
    """Deduplication settings. ``window`` is the minimum repeat length in words; the rest only affect performance.

    Anchors are ``anchor_words`` words long. An anchor with more than ``crowd`` passages is a hot key, and its windows
    are partitioned individually by their own hashes, so no shard exceeds ``shard_passages`` by more than ``crowd``.
    """

    window: int = 20
    anchor_words: int = 6
    crowd: int = 1_000
    shard_passages: int = 4_000

    def __post_init__(self):
        if not 0 < self.anchor_words <= self.window < _RUN:
            raise ValueError(f"need 0 < anchor_words <= window < {_RUN}")


def remove_repeats(docs: DataFrame, rules: RepeatRules = RepeatRules()) -> DataFrame:
    """Remove every word covered by a window that duplicates an earlier window in the corpus.

    Windows are ordered by ``doc_id``, then by start position, and are compared before any words are removed. Words
    are split on ASCII whitespace and are not normalized.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word intervals
    (zero-based, end-exclusive) and the remaining ``text``, joined by single spaces.

    Null text is treated as empty. Nothing is removed from texts shorter than a window or from rows with a null id,
    and rows with a null id never count as an earlier occurrence. Rows that share an id are treated as one document:
    duplicate rows get the same result, and differing texts keep a window if any of them has a first occurrence at
    that position. Empty input returns an empty result.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    anchors = materialize(_find_unique_and_hot_anchors(texts, rules))
    hot_anchors = HashBitmap.of(anchors.where(col("crowded").isNotNull()), "crowded")
    with_unique = texts.join(
        _runs_per_document(anchors.where(col("crowded").isNull()), "lone"),
        "doc_id",
        "left",
    )

    passages = map_batches(
        with_unique,
        partial(_shared_passages, rules, hot_anchors),
        "key long, passage binary, doc_id long, start long",
    )
    earliest = first_per_key(
        passages.repartition("key"), ["key", "passage"], ["doc_id", "start"]
    )
    first_runs = map_batches(
        earliest.sortWithinPartitions("key"),
        partial(_search_shards, rules),
        "doc_id long, run long",
    )

    with_runs_to_keep = with_unique.join(
        _runs_per_document(first_runs, "first"), "doc_id", "left"
    ).select(
        "doc_id", "text", flatten(array_compact(array("lone", "first"))).alias("new")
    )
    return map_batches(
        with_runs_to_keep,
        partial(_remove_repeated_words, rules),
        "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string",
    )


def _find_unique_and_hot_anchors(texts: DataFrame, rules: RepeatRules) -> DataFrame:
    """Return the ``doc_id`` and ``run`` of each anchor that occurs once, plus the hot anchors in ``crowded``.

    Windows with a unique anchor cannot have duplicates, so they need no search.
    """

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc_ids, _, passages in _winnow_batches(batches, rules):
            runs = passages.start * _RUN + passages.windows
            yield pa.record_batch(
                {
                    "anchor": passages.fingerprint,
                    "doc_id": doc_ids[passages.row],
                    "run": runs,
                }
            )

    return (
        map_batches(texts, extract_anchors, "anchor long, doc_id long, run long")
        .groupBy("anchor")
        .agg(
            count("*").alias("uses"),
            F.min("doc_id").alias("doc_id"),
            F.min("run").alias("run"),
        )
        .where((col("uses") == 1) | (col("uses") > rules.crowd))
        .select("doc_id", "run", when(col("uses") > 1, col("anchor")).alias("crowded"))
    )


def _runs_per_document(runs: DataFrame, output_col: str) -> DataFrame:
    return runs.groupBy("doc_id").agg(collect_list("run").alias(output_col))


def _winnow_batches(
    batches: Iterable[pa.RecordBatch], rules: RepeatRules
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Words, Passages]]:
    for batch in chunk_batches(batches):
        batch = batch.filter(batch["doc_id"].is_valid())
        words = Words.split(batch["text"], SPLIT_ON_WHITESPACE)
        yield batch, batch["doc_id"].to_numpy(), words, words.winnow(
            rules.window, rules.anchor_words
        )


def _window_start_mask(words: Words, runs: pa.ListArray) -> np.ndarray:
    """Return a mask of the words that start a window in one of their document's ``runs``."""
    rows = np.repeat(
        np.arange(len(runs)), pc.list_value_length(runs).fill_null(0).to_numpy()
    )
    starts, window_counts = np.divmod(runs.flatten().to_numpy(), _RUN)
    starts = starts + words.bounds[rows]
    doc_ends = words.bounds[rows + 1]
    return interval_mask(
        len(words),
        np.minimum(starts, doc_ends),
        np.minimum(starts + window_counts, doc_ends),
    )


def _shared_passages(
    rules: RepeatRules, crowded: HashBitmap, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the passages to search, dropping later copies of those this task has emitted to avoid shuffling them."""
    seen: dict[bytes, tuple[int, int]] = {}
    for batch, doc_ids, words, passages in _winnow_batches(batches, rules):
        passages = passages.where(
            ~_window_start_mask(words, batch["lone"])[
                words.bounds[passages.row] + passages.start
            ]
        )
        is_hot = crowded.may_hold(passages.fingerprint)
        for chunk in chain(
            [passages.where(~is_hot)],
            _split_into_windows(words, passages.where(is_hot), rules.window),
        ):
            phrases = words.phrases(
                chunk.row, chunk.start, chunk.windows + rules.window - 1
            )
            emit_mask = np.zeros(len(phrases), bool)
            for i, (phrase, position) in enumerate(
                zip(phrases, zip(doc_ids[chunk.row].tolist(), chunk.start.tolist()))
            ):
                if phrase not in seen or position < seen[phrase]:
                    seen[phrase], emit_mask[i] = position, True
            columns = [
                chunk.fingerprint,
                pa.array(phrases, pa.binary()),
                doc_ids[chunk.row],
                chunk.start,
            ]
            yield pa.record_batch(
                columns, ["key", "passage", "doc_id", "start"]
            ).filter(emit_mask)
            if len(seen) > _PASSAGE_CACHE_SIZE:
                seen.clear()


def _split_into_windows(
    words: Words, passages: Passages, window_size: int
) -> Iterator[Passages]:
    """Yield each window as a passage keyed by its own hash, in chunks because this greatly expands the text."""
    rows = np.repeat(passages.row, passages.windows)
    starts = concat_ranges(passages.start, passages.windows)
    if len(rows):
        hashes = gram_hashes(words.hashes, window_size)[words.bounds[rows] + starts]
        windows = Passages(hashes.view(np.int64), rows, starts, np.ones_like(starts))
        for offset in range(0, len(rows), _PASSAGE_CACHE_SIZE):
            yield windows.where(slice(offset, offset + _PASSAGE_CACHE_SIZE))


def _search_shards(
    rules: RepeatRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split key-sorted passages into shards at key boundaries and search each shard."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), rules.shard_passages):
            rows = pa.concat_batches(
                [*pending, batch.slice(start, rules.shard_passages)]
            )
            keys = rows["key"].to_numpy()
            last_key_start = int(np.searchsorted(keys, keys[-1]))
            pending = [rows[last_key_start:]]
            if last_key_start:
                yield _find_first_occurrences(rows[:last_key_start], rules.window)
    for rows in pending:
        yield _find_first_occurrences(rows, rules.window)


def _find_first_occurrences(shard: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Search a shard against its own FM-index and return the runs of windows that are first occurrences."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    words = Words.split(shard["passage"], SPLIT_ON_WHITESPACE)
    text = np.full(len(words) + len(shard), SEPARATOR, np.int32)
    text[np.arange(len(words)) + words.rows] = (
        words.as_arrow().dictionary_encode().indices.to_numpy() + 1
    )

    starts = concat_ranges(words.bounds[:-1], words.counts - window_size + 1)
    rows = words.rows[starts]
    # Every window matches itself, so a duplicate requires at least two occurrences.
    lengths, intervals = FMIndex(text).matching_statistics(
        text, starts + rows + window_size, window_size, occurrences=2
    )
    is_first = lengths < window_size
    matched = np.flatnonzero(~is_first)
    is_first[matched[np.unique(intervals[matched], return_index=True)[1]]] = True

    run_starts = np.flatnonzero(group_start_mask(rows, is_first))
    window_counts = np.diff(run_starts, append=len(is_first))
    rows = rows[run_starts]
    positions = (
        shard["start"].to_numpy()[rows] + starts[run_starts] - words.bounds[rows]
    )
    runs = pa.record_batch(
        {"doc_id": shard["doc_id"].take(rows), "run": positions * _RUN + window_counts}
    )
    return runs.filter(is_first[run_starts])


def _remove_repeated_words(
    rules: RepeatRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = Words.split(batch["text"], SPLIT_ON_WHITESPACE)
        has_id = batch["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        window_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - rules.window + 1, 0) * has_id
        )
        repeat_starts = window_starts[
            ~_window_start_mask(words, batch["new"])[window_starts]
        ]
        is_removed = interval_mask(
            len(words), repeat_starts, repeat_starts + rules.window
        )

        offsets = np.flatnonzero(group_start_mask(words.rows, is_removed))
        lengths = np.diff(offsets, append=len(words))[is_removed[offsets]]
        offsets = offsets[is_removed[offsets]]
        starts = offsets - words.bounds[words.rows[offsets]]
        kept_bounds = counts_to_offsets(~is_removed)[words.bounds]
        kept_words = pa.ListArray.from_arrays(
            kept_bounds.astype(np.int32), words.as_arrow().filter(~is_removed)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(kept_bounds),
                "removed": lists_by_row(
                    words.rows[offsets],
                    len(batch),
                    records(start=starts, end=starts + lengths),
                ),
                "text": pc.binary_slice(pc.binary_join(kept_words, b""), 0, -1).view(
                    pa.string()
                ),
            }
        )
