"""Cluster exact and near-duplicate documents using ProbMinHash, LSH banding and exact verification.

Texts whose signatures match in a band share a *bucket*. Buckets are never expanded into candidate pairs. Instead, their
texts are assigned to *cells* of bounded size, where a task verifies them exactly and returns only a spanning forest.

1. Exact duplicates are collapsed to the document with the smallest id.
2. Buckets with the same minimum id, their *pivot*, share a cell. This fully resolves them, unless they exceed the
   cell size and have to be split across several cells.
3. Such a skewed bucket is also resolved if all its members end up in one cluster. Otherwise, members outside its
   largest cluster that cannot be pruned are compared with all others, block by block, so that no edge is missed. See
   :mod:`ranktide.llm.crowded_buckets`.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    pmod,
    struct,
    xxhash64,
)

from ranktide.llm.batches import (
    lists_by_row,
    map_batches,
    records,
    iter_sorted_groups,
    make_text_udf,
)
from ranktide.llm.bitmaps import filter_by_bitmap
from ranktide.llm.crowded_buckets import assign_cells_by_block, prune_candidates
from ranktide.llm.probminhash import Shingles
from ranktide.llm.words import SPLIT_ON_WHITESPACE_LOWER, GOLDEN_RATIO, Words, mix64
from ranktide.operators.graphs import connected_components
from ranktide.operators.skew import first_per_key, join_summary
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import materialize, scratch_folder

# Fixed per-row cost added to a text's word count. It caps the number of short texts in a cell.
_ROW_OVERHEAD_WORDS = 500
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDuplicateRules:
    """Texts are near duplicates if their shingles of ``shingle_words`` words have similarity >= ``threshold``.

    With the default ``bands`` and ``band_size``, the LSH false negative rate is 1 in 20,000 at similarity 0.8 and
    1 in five billion at 0.9. ``cell_words`` is the size of a block of texts, in words.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5
    cell_words: int = 200_000


def cluster_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the smallest id in its connected component of near duplicates.

    Words are split on ASCII whitespace, with A to Z lowercased; texts are never truncated. Texts with no words,
    including nulls, are duplicates of each other. Rows that share an id are treated as one document with the edges
    of all their texts. A row with a null id gets a null ``class_id``. Empty input returns an empty DataFrame.
    """
    ids = docs.select(col("doc_id").cast("long"))
    clusters = join_summary(ids, _find_duplicates(docs, rules), ["doc_id"], "left")
    return clusters.select("doc_id", coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(
    docs: DataFrame, rules: NearDuplicateRules = NearDuplicateRules()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each cluster found by :func:`cluster_near_duplicates`.

    Ties on id are broken by ascending text, nulls last. All rows with a null id are kept.
    """
    keyed = docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), struct("*").alias("row")
    )
    # Ids are almost always unique. Checking for duplicates is far cheaper than always shuffling and sorting the texts.
    if not keyed.groupBy("doc_id").count().where(col("count") > 1).isEmpty():
        keyed = first_per_key(keyed, ["doc_id"], [col("row.text").asc_nulls_last()])
    deduplicated = keyed.join(_find_duplicates(docs, rules), "doc_id", "left_anti")
    return deduplicated.select("row.*").union(docs.where(col("doc_id").isNull()))


def _find_duplicates(docs: DataFrame, rules: NearDuplicateRules) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for every document except the one with the smallest id in each cluster."""
    texts = docs.select(
        col("doc_id").cast("long").alias("node"), col("text").cast("string")
    ).dropna(subset="node")
    with scratch_folder(docs.sparkSession, "near-duplicates") as scratch:
        sketch = make_text_udf(
            partial(_sketch, rules), "digest binary, load long, buckets array<long>"
        )
        sketches = materialize(
            texts.select("node", sketch("text").alias("sketch")).select(
                "node", "sketch.*"
            ),
            scratch,
        )
        canonical = materialize(first_per_key(sketches, ["digest"], ["node"]), scratch)
        exact_edges = join_summary(
            sketches, canonical.select("digest", col("node").alias("a")), ["digest"]
        )
        exact_edges = exact_edges.where(col("node") != col("a")).select(
            "a", col("node").alias("b")
        )

        members = materialize(_bucket_members(canonical), scratch)
        member_cells = materialize(_distribute_bucket_members(members, rules), scratch)
        fuzzy_edges = materialize(
            _find_similarity_edges(_assign_cells_by_pivot(member_cells), texts, rules),
            scratch,
        )
        components = connected_components(exact_edges.union(fuzzy_edges), scratch)

        skewed = join_summary(
            members,
            member_cells.where(col("cells") > 1).select("pivot").distinct(),
            ["pivot"],
        )
        components = _resolve_skewed_buckets(skewed, components, texts, rules, scratch)

        min_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
        clusters = join_summary(components, min_ids, ["component"]).select(
            col("node").alias("doc_id"), "class_id"
        )
        return materialize(clusters.where(col("doc_id") != col("class_id")))


def _sketch(rules: NearDuplicateRules, texts: pa.Array) -> pa.Array:
    words = Words.split(texts, SPLIT_ON_WHITESPACE_LOWER)
    signature_size = rules.bands * rules.band_size
    nonempty_rows = np.flatnonzero(words.counts)
    signatures = Shingles.of(words, rules.shingle_words).signatures(signature_size)[
        nonempty_rows
    ]
    salted_hashes = mix64(
        signatures + GOLDEN_RATIO * np.arange(signature_size, dtype=np.uint64)
    )
    buckets = salted_hashes.reshape(-1, rules.band_size).sum(axis=1).view(np.int64)
    normalized_texts = words.phrases(np.arange(len(texts)), 0, words.counts)
    return records(
        digest=pa.array(
            [hashlib.sha256(text).digest()[:16] for text in normalized_texts],
            pa.binary(),
        ),
        load=words.counts + _ROW_OVERHEAD_WORDS,
        buckets=lists_by_row(
            np.repeat(nonempty_rows, rules.bands), len(texts), pa.array(buckets)
        ),
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``pivot``, ``node`` and ``load`` for each bucket member, skipping singleton buckets."""
    members = sketches.select(explode("buckets").alias("bucket"), "node", "load")
    pivots = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), count("*").alias("size")
    )
    return join_summary(members, pivots.where(col("size") > 1).drop("size"), ["bucket"])


def _distribute_bucket_members(
    members: DataFrame, rules: NearDuplicateRules
) -> DataFrame:
    """Assign each non-pivot ``node`` a ``cell`` per ``pivot``. ``cells`` is the number of cells for that pivot."""
    non_pivots = (
        members.where(col("node") != col("pivot"))
        .select("pivot", "node", "load")
        .distinct()
    )
    cell_counts = non_pivots.groupBy("pivot").agg(
        ceil(F.sum("load") / rules.cell_words).alias("cells")
    )
    cell = xxhash64("pivot", pmod(xxhash64("pivot", "node"), "cells"))
    return join_summary(non_pivots, cell_counts, ["pivot"]).select(
        "pivot", "node", "cells", cell.alias("cell")
    )


def _assign_cells_by_pivot(member_cells: DataFrame) -> DataFrame:
    assignments = member_cells.select(
        "cell", explode(array("pivot", "node")).alias("node")
    ).distinct()
    return assignments.withColumn("component", col("node"))


def _resolve_skewed_buckets(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    rules: NearDuplicateRules,
    scratch: SharedPath,
) -> DataFrame:
    """Update ``components`` with the edges between ``members`` of the same bucket that are not yet connected."""
    members = join_summary(members, components, ["node"], "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "node")), scratch
    )
    unresolved = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .where("mixed")
    )
    members = materialize(
        join_summary(members, unresolved, ["bucket"], "left_semi"), scratch
    )
    if members.isEmpty():
        return components

    member_texts = materialize(
        _join_texts(members.select("node", "component").distinct(), texts), scratch
    )
    threshold = rules.threshold - _FLOAT_TOLERANCE
    members = prune_candidates(
        members, member_texts, rules.shingle_words, threshold, rules.cell_words, scratch
    )
    assignments = materialize(
        assign_cells_by_block(materialize(members, scratch), rules.cell_words), scratch
    )
    merged = connected_components(
        _find_similarity_edges(assignments, member_texts.drop("component"), rules),
        scratch,
    )
    current_labels = (
        components.select("node", "component")
        .union(assignments.select("node", "component"))
        .distinct()
    )
    label_mapping = merged.select(
        col("node").alias("component"), col("component").alias("merged_into")
    )
    relabelled = join_summary(current_labels, label_mapping, ["component"], "left")
    return relabelled.select(
        "node", coalesce("merged_into", "component").alias("component")
    )


def _find_similarity_edges(
    assignments: DataFrame, texts: DataFrame, rules: NearDuplicateRules
) -> DataFrame:
    """Return edges ``a``, ``b`` of a spanning forest per cell, connecting components that contain similar texts."""

    def verify_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in iter_sorted_groups(batches, "cell"):
            cell = pa.concat_batches(list(group))
            shingles = Shingles.of_texts(cell["text"], rules.shingle_words)
            old_labels = cell["component"].to_numpy()
            new_labels = _merge_similar(
                shingles, old_labels, rules.threshold - _FLOAT_TOLERANCE
            )
            changed_labels, first_indices = np.unique(
                old_labels[new_labels != old_labels], return_index=True
            )
            if len(changed_labels):
                yield pa.record_batch(
                    {
                        "a": new_labels[new_labels != old_labels][first_indices],
                        "b": changed_labels,
                    }
                )

    cell_texts = _join_texts(assignments, texts).select("cell", "component", "text")
    return map_batches(
        cell_texts.repartition("cell").sortWithinPartitions("cell"),
        verify_cells,
        "a long, b long",
    )


def _join_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Join on ``node``. Most texts have no match, so prefilter with a bitmap to avoid shuffling them."""
    prefiltered = filter_by_bitmap(
        *(df.withColumn("hash", xxhash64("node")) for df in (texts, nodes)), "hash"
    )
    return nodes.join(prefiltered.drop("hash"), "node")


def _merge_similar(
    shingles: Shingles, labels: np.ndarray, threshold: float
) -> np.ndarray:
    """Assign each text the smallest label in its connected component, skipping pairs that already share a label."""
    labels = labels.copy()
    is_candidate = np.triu(shingles.similarity_ceilings() >= threshold, 1)
    for i in np.flatnonzero(is_candidate.any(axis=1)):
        for j in np.flatnonzero(is_candidate[i] & (labels != labels[i])):
            low, high = sorted((labels[i], labels[j]))
            if low != high and shingles.similarity(i, j) >= threshold:
                labels[labels == high] = low
    return labels
