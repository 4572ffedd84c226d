"""Prune the candidates in oversized buckets and assign the rest to block pairs for comparison.

A passage shared by many documents fills a bucket with texts that are not near-duplicates, as do heavily edited
versions of a frequently copied text. These texts differ by their *exclusive* shingles, which occur in no other
component. One linear pass finds those shingles and proves that most such texts have no match. Only the remaining
candidates are compared block by block.

``members`` has one row per ``bucket`` and ``node``, with the node's current ``component`` and its ``load`` in words.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ranktide.llm.batches import (
    chunk_batches,
    lists_by_row,
    map_batches,
    records,
    iter_sorted_groups,
    make_text_udf,
)
from ranktide.llm.probminhash import Shingles
from ranktide.operators.skew import join_summary
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import materialize

# Per-shingle statistics about the texts containing it, and the aggregate function that merges each one.
_SHINGLE_AGGREGATIONS = {
    "holders": "sum",
    "text_id": "min",
    "component": "min",
    "last_component": "max",
    "weight": "min",
}
_SHINGLE_STATS_SCHEMA = "shingle long, holders long, text_id long, component long, last_component long, weight double"


def prune_candidates(
    members: DataFrame,
    member_texts: DataFrame,
    shingle_words: int,
    threshold: float,
    partition_size: int,
    scratch: SharedPath,
) -> DataFrame:
    """Drop the ``members`` that cannot reach the similarity ``threshold`` with another component in their bucket.

    ``member_texts`` holds their ``node``, ``component`` and ``text``. If shared shingles make up fractions ``p`` and
    ``q`` of two texts' weights, their similarity is at most ``1 / (1 / p + 1 / q - 1)``. A text's exclusive shingles
    bound its own fraction. They also bound the other text's, which is at most the number of non-exclusive shingles
    divided by the other text's weight, plus the fraction of that weight due to repeated shingles.
    """
    totals_udf = make_text_udf(
        partial(_compute_shingle_totals, shingle_words), "weight double, shingles long"
    )
    member_texts = member_texts.withColumn("text_id", xxhash64("node", "text"))
    text_totals = materialize(
        member_texts.select(
            "node", "component", "text_id", totals_udf("text").alias("all")
        ),
        scratch,
    )
    num_partitions = (
        text_totals.agg(F.sum("all.shingles")).first()[0] or 0
    ) // partition_size + 1
    exclusive = materialize(
        _aggregate_exclusive_shingles(member_texts, shingle_words, num_partitions),
        scratch,
    )

    def sum_totals(name: str) -> Column:
        return struct(
            F.sum("weight").alias("weight"), F.sum("shingles").alias("shingles")
        ).alias(name)

    def subtract_exclusive(field: str) -> Column:
        return (
            col("all")[field]
            - zeroifnull(col("alone")[field])
            - zeroifnull(col("jointly")[field])
        )

    component_sizes = text_totals.groupBy("component").agg(count("*").alias("holders"))
    text_exclusive = (
        exclusive.where("holders = 1").groupBy("text_id").agg(sum_totals("alone"))
    )
    component_exclusive = (
        exclusive.where("holders > 1")
        .groupBy("component", "holders")
        .agg(sum_totals("jointly"))
    )
    component_exclusive = component_exclusive.join(
        component_sizes, ["component", "holders"]
    )
    overlap_bounds = join_summary(
        join_summary(text_totals, text_exclusive, ["text_id"], "left"),
        component_exclusive,
        ["component"],
        "left",
    ).select(
        "node",
        "all.weight",
        (1 - try_divide("all.shingles", "all.weight")).alias("repeats"),
        try_divide(subtract_exclusive("weight"), "all.weight").alias("share"),
        subtract_exclusive("shingles").alias("shareable"),
    )

    candidates = members.join(
        overlap_bounds.where(col("share") >= threshold).distinct(), "node"
    )
    bucket_stats = candidates.groupBy("bucket").agg(
        F.min("weight").alias("lightest"), F.max("repeats").alias("most_repeats")
    )
    max_other_share = least(
        col("shareable") / col("lightest") + col("most_repeats"), lit(1.0)
    )
    max_similarity = 1 / (1 / col("share") + 1 / max_other_share - 1)
    return (
        join_summary(candidates, bucket_stats, ["bucket"])
        .where(max_similarity >= threshold)
        .select(members.columns)
    )


def assign_cells_by_block(members: DataFrame, block_words: int) -> DataFrame:
    """Return ``cell``, ``node`` and ``component``, with one cell per pair of blocks in a bucket.

    Pairs in which both blocks belong to the bucket's largest component are skipped.
    """
    loads = members.groupBy("bucket", "component").agg(F.sum("load").alias("load"))
    layouts = loads.groupBy("bucket").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        ceil((F.sum("load") - F.max("load")) / block_words).alias("outer"),
        ceil(F.max("load") / block_words).alias("inner"),
    )
    in_largest = col("component") == col("largest")
    n_outer = col("outer")
    n_inner = col("inner")
    node_hash = xxhash64("node")
    return (
        join_summary(members, layouts.where(n_outer > 0), ["bucket"])
        .withColumn(
            "block",
            when(in_largest, n_outer + pmod(node_hash, n_inner)).otherwise(
                pmod(node_hash, n_outer)
            ),
        )
        .withColumn(
            "partner",
            explode(
                sequence(
                    lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
                )
            ),
        )
        .where(col("partner") != col("block"))
        .withColumn(
            "cell",
            xxhash64("bucket", least("block", "partner"), greatest("block", "partner")),
        )
        .select("cell", "node", "component")
    )


def _compute_shingle_totals(shingle_words: int, texts: pa.Array) -> pa.Array:
    shingles = Shingles.of_texts(texts, shingle_words)
    return records(weight=shingles.totals(), shingles=np.diff(shingles.bounds))


def _aggregate_exclusive_shingles(
    member_texts: DataFrame, shingle_words: int, num_partitions: int
) -> DataFrame:
    """Return partial sums over the shingles exclusive to one ``component``, grouped by text count (``holders``)."""

    def partition_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            shingles = Shingles.of_texts(batch["text"], shingle_words)
            text_ids, components = (
                batch[name].take(shingles.rows) for name in ("text_id", "component")
            )
            columns = [
                shingles.hashes.view(np.int64),
                np.ones_like(shingles.rows),
                text_ids,
                components,
                components,
                shingles.weights,
            ]
            stats = _merge_shingle_stats(
                pa.table(columns, ["shingle", *_SHINGLE_AGGREGATIONS])
            )
            partition_ids, inverse = np.unique(
                stats["shingle"].to_numpy() % num_partitions, return_inverse=True
            )
            entries = records(
                **{name: stats[name].combine_chunks() for name in stats.column_names}
            )
            yield pa.record_batch(
                {
                    "part": partition_ids,
                    "parcel": lists_by_row(inverse, len(partition_ids), entries),
                }
            )

    def reduce_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition in iter_sorted_groups(batches, "part"):
            merged = []
            for batch in partition:
                batch_stats = pa.Table.from_struct_array(batch["parcel"].flatten())
                merged = [
                    _merge_shingle_stats(pa.concat_tables([*merged, batch_stats]))
                ]
            exclusive = merged[0].filter(
                pc.field("component") == pc.field("last_component")
            )
            sums = exclusive.group_by(
                ["component", "text_id", "holders"], use_threads=False
            )
            sums = sums.aggregate([("weight", "sum"), ("shingle", "count")])
            yield from sums.rename_columns(
                {"weight_sum": "weight", "shingle_count": "shingles"}
            ).to_batches()

    partial_stats = map_batches(
        member_texts,
        partition_stats,
        f"part long, parcel array<struct<{_SHINGLE_STATS_SCHEMA}>>",
    )
    shuffled = partial_stats.repartition("part").sortWithinPartitions("part")
    return map_batches(
        shuffled,
        reduce_stats,
        "component long, text_id long, holders long, weight double, shingles long",
    )


def _merge_shingle_stats(stats: pa.Table) -> pa.Table:
    merged = stats.group_by("shingle", use_threads=False).aggregate(
        list(_SHINGLE_AGGREGATIONS.items())
    )
    return merged.rename_columns(["shingle", *_SHINGLE_AGGREGATIONS])
