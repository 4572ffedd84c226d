"""Detect benchmark text in training documents using winnowing.

Both sides keep only the minimum n-gram hash of each word window. A shared window has the same fingerprint on both
sides, so joining on fingerprints gives no false negatives. Each hit is then expanded to its surrounding windows,
which are compared word for word, and matching windows are merged into spans. Only the few words around a hit are
ever shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    zip_with,
)

from ranktide.llm.batches import (
    chunk_batches,
    lists_by_row,
    map_batches,
    records,
    make_text_udf,
)
from ranktide.llm.bitmaps import HashBitmap
from ranktide.llm.tables import document_key
from ranktide.llm.words import SPLIT_ON_PUNCTUATION_LOWER, Passages, Words
from ranktide.operators.skew import join_summary
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import materialize, scratch_folder

_PASSAGE_SCHEMA = "fingerprint long, length long, start long, wording string"

# For each window length, yields the passages in a batch of texts that may occur in the benchmark.
_Prefilter = Callable[[Words], Iterator[tuple[int, Passages]]]


@dataclass(frozen=True)
class OverlapRules:
    """Contamination thresholds. A match is ``window`` consecutive words of a benchmark item, or all of a shorter item.

    Fingerprints cover ``gram`` words. A document is contaminated if at least one in ``one_word_in`` words matches.
    """

    window: int = 13
    gram: int = 7
    one_word_in: int = 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Find where each row of ``docs`` overlaps ``benchmark``, a table of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the matching ``spans`` (zero-based word offsets, end exclusive), the
    sorted ``items`` they come from, and ``contaminated``. Words are runs of ASCII letters, digits and characters of
    any other script, with A to Z lowercased. Texts are never truncated; null or empty text has no words or matches.

    Each row is evaluated on its own text, whether its id is null, unique or duplicated. An item with a null id can
    match but is not listed, and an id shared by several items is listed once. An empty benchmark matches nothing,
    and empty ``docs`` give an empty result.
    """
    benchmark_passages, prefilter = _build_benchmark_index(benchmark, rules, None)
    return _find_overlaps(docs, benchmark_passages, prefilter, rules, None).drop("key")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: OverlapRules = OverlapRules()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated and return the rest unchanged.

    A row with too few benchmark fingerprints cannot be contaminated and bypasses the join. Such rows are never
    shuffled, no matter how many others are contaminated.
    """
    with scratch_folder(docs.sparkSession, "decontamination") as scratch:
        benchmark_passages, prefilter = _build_benchmark_index(
            benchmark, rules, scratch
        )
        is_candidate = make_text_udf(
            partial(_may_be_contaminated, rules, prefilter), "boolean"
        )(col("text").cast("string"))
        candidates = docs.where(is_candidate).select(
            document_key().alias("key"), struct("*").alias("row")
        )
        candidates = materialize(candidates, scratch)
        contaminated = _find_overlaps(
            candidates.select("row.*"), benchmark_passages, prefilter, rules, scratch
        ).where("contaminated")
        clean_candidates = materialize(
            join_summary(
                candidates, contaminated.select("key").distinct(), ["key"], "left_anti"
            )
        )
    return docs.where(~is_candidate).union(clean_candidates.select("row.*"))


def _build_benchmark_index(
    benchmark: DataFrame, rules: OverlapRules, folder: SharedPath | None
) -> tuple[DataFrame, _Prefilter]:
    """Return a table of benchmark passages and a fixed-size prefilter with no false negatives."""
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    passages = materialize(
        map_batches(
            items,
            partial(_extract_benchmark_passages, rules),
            f"{_PASSAGE_SCHEMA}, item_id string",
        ),
        folder,
    )
    lengths = [
        length for (length,) in passages.select("length").distinct().collect()
    ] or [rules.window]
    return passages, partial(
        _prefilter_passages, rules, lengths, HashBitmap.of(passages, "fingerprint")
    )


def _find_overlaps(
    docs: DataFrame,
    wanted: DataFrame,
    screen: _Prefilter,
    rules: OverlapRules,
    folder: SharedPath | None,
) -> DataFrame:
    scan_udf = make_text_udf(
        partial(_candidate_passages, screen),
        f"n_words long, passages array<struct<{_PASSAGE_SCHEMA}>>",
    )
    texts = docs.select("doc_id", col("text").cast("string"))
    scanned = texts.select(document_key().alias("key"), scan_udf("text").alias("scan"))
    scanned = materialize(scanned.select("key", "scan.*"), folder)

    hits = scanned.select("key", inline("passages")).join(
        wanted, "fingerprint", "left_semi"
    )
    items_by_window = (
        _explode_windows(wanted)
        .groupBy("fingerprint", "window")
        .agg(collect_set("item_id").alias("items"))
    )
    matches = (
        join_summary(_explode_windows(hits), items_by_window, ["fingerprint", "window"])
        .groupBy("key")
        .agg(
            collect_set(struct("start", "length")).alias("windows"),
            collect_set("items").alias("items"),
        )
        .select(
            "key",
            _sorted_union(transform("windows", _positions)).alias("hit"),
            _sorted_union("items").alias("items"),
        )
    )

    hit_positions = col("hit")
    n_hit = array_size("hit").cast("long")
    return (
        join_summary(scanned.select("key", "n_words"), matches, ["key"], "left")
        .withColumns({name: coalesce(name, array()) for name in ("hit", "items")})
        .select(
            "key",
            "key.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            _to_intervals(hit_positions).alias("spans"),
            "items",
            ((n_hit > 0) & (rules.one_word_in * n_hit >= col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _to_passage_records(
    words: Words, passages: Passages, length: int
) -> pa.StructArray:
    phrases = words.phrases(passages.row, passages.start, passages.windows + length - 1)
    return records(
        fingerprint=passages.fingerprint,
        length=np.full(len(phrases), length),
        start=passages.start,
        wording=pa.array(phrases, pa.binary()).view(pa.string()),
    )


def _extract_benchmark_passages(
    rules: OverlapRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        words = Words.split(batch["text"], SPLIT_ON_PUNCTUATION_LOWER)
        lengths = np.minimum(words.counts, rules.window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            passages = words.winnow(length, min(length, rules.gram))
            passages = passages.where(lengths[passages.row] == length)
            passage_batch = pa.RecordBatch.from_struct_array(
                _to_passage_records(words, passages, length)
            )
            yield passage_batch.append_column(
                "item_id", batch["item_id"].take(passages.row)
            )


def _prefilter_passages(
    rules: OverlapRules, lengths: list[int], wanted: HashBitmap, words: Words
) -> Iterator[tuple[int, Passages]]:
    """Winnow each text once per benchmark window length and yield the passages that may match."""
    for length in lengths:
        passages = words.winnow(length, min(length, rules.gram))
        yield length, passages.where(wanted.may_hold(passages.fingerprint))


def _may_be_contaminated(
    rules: OverlapRules, screen: _Prefilter, texts: pa.Array
) -> pa.Array:
    """Flag possibly contaminated texts, using total candidate passage length as an upper bound on matching words."""
    words = Words.split(texts, SPLIT_ON_PUNCTUATION_LOWER)
    max_hits = sum(
        np.bincount(passages.row, passages.windows + length - 1, len(texts))
        for length, passages in screen(words)
    )
    return pa.array((max_hits > 0) & (rules.one_word_in * max_hits >= words.counts))


def _candidate_passages(screen: _Prefilter, texts: pa.Array) -> pa.Array:
    words = Words.split(texts, SPLIT_ON_PUNCTUATION_LOWER)
    rows, passage_records = zip(
        *(
            (hits.row, _to_passage_records(words, hits, length))
            for length, hits in screen(words)
        )
    )
    passages = lists_by_row(
        np.concatenate(rows), len(texts), pa.concat_arrays(passage_records)
    )
    return records(n_words=words.counts, passages=passages)


def _explode_windows(passages: DataFrame) -> DataFrame:
    """Explode each passage into one row per ``window``, setting ``start`` to that window's offset."""
    length = col("length").cast("int")
    return (
        passages.withColumn("words", split("wording", " "))
        .withColumn("offset", explode(sequence(lit(0), array_size("words") - length)))
        .withColumn(
            "window", array_join(F.slice("words", col("offset") + 1, length), " ")
        )
        .withColumn("start", col("start") + col("offset"))
    )


def _positions(window: Column) -> Column:
    return sequence(window["start"], window["start"] + window["length"] - 1)


def _sorted_union(arrays: Column | str) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _to_intervals(positions: Column) -> Column:
    """Collapse sorted positions into half-open intervals, one per maximal run of consecutive values."""
    starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
