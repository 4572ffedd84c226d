"""Approximate nearest neighbour search using multiprobe p-stable LSH, reranked by exact distance.

Buckets are partitioned into *cells* of bounded size, with large buckets split into several pieces. A query is routed
only to cells holding the buckets it probes. Each cell ranks its candidates exactly, and the per-cell top k are merged.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from ranktide.llm.batches import map_batches, concat_ranges, iter_sorted_groups
from ranktide.llm.stable_hashing import HashTables
from ranktide.operators.skew import join_summary, top_k
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import materialize, scratch_folder

_HASH_BATCH_SIZE = 128
_PIECES_PER_CELL = 16


@dataclass(frozen=True)
class SearchSettings:
    """A query checks up to ``probes`` buckets in each of ``tables`` hash tables with up to ``projections`` each.

    Probes and projections are tuned to the data: brute force finds the exact neighbours of ``pilots`` sampled rows, and
    buckets are made as small as the target ``recall`` allows. A cell holds about ``cell_values`` vector components.
    """

    tables: int = 4
    projections: int = 31
    probes: int = 512
    pilots: int = 200
    recall: float = 0.96
    least_recall: float = 0.9
    cell_values: int = 500_000
    seed: int = 0

    def aim(self, n_results: int) -> float:
        """Return ``recall``, raised if needed to stay five standard errors above ``least_recall`` for ``n_results``."""
        margin = 5 / math.sqrt(max(n_results, 1))
        miss_rate = (
            math.sqrt(margin**2 + 4 * (1 - self.least_recall)) - margin
        ) ** 2 / 4
        return max(self.recall, 1 - miss_rate)


def find_nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each (``vec_id``, ``embedding``) row matching ``is_query``.

    Returns ``query_id``, one-based ``rank``, ``vec_id`` and the double-precision Euclidean ``distance``. Self-matches
    are excluded and ties go to the smaller id. A query with fewer than ``k`` results falls back to brute force, so it
    returns fewer only if there are not enough rows.

    A row is ignored if its id is null, or if its vector is null, is all zeros, differs from the most common dimension,
    or has a null or non-finite component. Rows that share an id are deduplicated to their minimum distance. Empty
    input returns an empty DataFrame.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    rows = embeddings.where(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    ).select(
        col("vec_id").cast("long").alias("id"),
        vector.alias("vector"),
        is_query.alias("is_query"),
    )
    query_count = count_if("is_query")
    dim_counts = rows.groupBy(array_size("vector").alias("dimension")).agg(
        count("*").alias("count"), query_count
    )
    dimension, _, n_queries = dim_counts.orderBy(
        desc("count"), "dimension"
    ).first() or (1, 0, 0)
    rows = rows.where(array_size("vector") == dimension)
    queries = rows.where("is_query").select("id", "vector")

    with scratch_folder(embeddings.sparkSession, "neighbours") as scratch:
        rows = materialize(_limit_duplicate_vectors(rows, k), scratch)
        index = _Index(
            rows,
            rows.count(),
            max(settings.cell_values // dimension, _PIECES_PER_CELL),
            scratch,
        )
        exhaustive = HashTables.draw(dimension, 1, 0, 1, settings.seed)
        sample = materialize(
            rows.orderBy(xxhash64(lit(settings.seed), "id")).limit(settings.pilots),
            scratch,
        )
        tables = HashTables.draw(
            dimension,
            settings.tables,
            settings.projections,
            settings.probes,
            settings.seed,
        )
        tables = _tune_hash_tables(
            tables,
            settings.aim(k * n_queries),
            sample,
            index.search(sample, exhaustive, k),
            rows,
        )

        neighbours = index.search(queries, tables, k)
        complete_ids = neighbours.where(col("rank") == k).select(
            col("query_id").alias("id")
        )
        incomplete_queries = materialize(
            queries.join(complete_ids, "id", "left_anti"), scratch
        )
        if not incomplete_queries.isEmpty():
            neighbours = _merge_top_k(
                neighbours.union(index.search(incomplete_queries, exhaustive, k)), k
            )
        return materialize(neighbours)


def _limit_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per vector: identical vectors always tie, and one may be the query itself."""
    id_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    return (
        rows.withColumn("place", id_rank)
        .where(col("place") <= k + 1)
        .select("id", "vector")
    )


def _tune_hash_tables(
    tables: HashTables,
    recall: float,
    sample: DataFrame,
    ground_truth: DataFrame,
    rows: DataFrame,
) -> HashTables:
    """Tune ``tables`` to reach ``recall`` on the sampled queries.

    ``ground_truth`` has at most ``k`` rows per query, so it is safe to broadcast it and collect its vectors.
    """
    neighbours = (
        broadcast(ground_truth)
        .join(rows, col("vec_id") == col("id"))
        .dropDuplicates(["query_id", "vec_id"])
    )
    neighbours = dict(
        neighbours.groupBy("query_id").agg(collect_list("vector")).collect()
    )
    if not neighbours:
        return tables
    vectors_by_id = dict(sample.collect())
    queries = np.array([vectors_by_id[query_id] for query_id in neighbours], float)
    return tables.fitted_to(
        recall, queries, [np.array(vectors, float) for vectors in neighbours.values()]
    )


@dataclass(frozen=True)
class _Index:
    """Search index over ``size`` rows of ``id`` and ``vector``, with about ``cell_rows`` rows per cell."""

    rows: DataFrame
    size: int
    cell_rows: int
    scratch: SharedPath

    def search(self, queries: DataFrame, tables: HashTables, k: int) -> DataFrame:
        entries = self.rows.withColumn(
            "bucket", explode(_make_keys_udf(tables.buckets)("vector"))
        )
        n_pieces = ceil(count("*") / (self.cell_rows // _PIECES_PER_CELL)).alias(
            "pieces"
        )
        piece_counts = materialize(
            entries.groupBy("bucket").agg(n_pieces), self.scratch
        )
        n_cells = self.size * len(tables.table_keys) // self.cell_rows + 1
        cell = pmod(xxhash64("bucket", col("piece").cast("long")), lit(n_cells)).alias(
            "cell"
        )

        entries = (
            join_summary(
                entries, piece_counts.where(col("pieces") > 1), ["bucket"], "left"
            )
            .withColumn("piece", pmod(xxhash64("id"), coalesce("pieces", lit(1))))
            .select(
                cell,
                lit(0).alias("asks"),
                "id",
                "vector",
                array("bucket").alias("buckets"),
            )
        )
        probes = queries.select(
            "id",
            explode(_make_keys_udf(tables.probe_sequences)("vector")).alias("bucket"),
        )
        routed_queries = (
            join_summary(probes, piece_counts, ["bucket"])
            .withColumn("piece", explode(sequence(lit(0), col("pieces") - 1)))
            .groupBy("id", cell)
            .agg(collect_set("bucket").alias("buckets"))
            .join(queries, "id")
            .withColumn("asks", lit(1))
        )
        partitioned = (
            entries.unionByName(routed_queries)
            .repartition("cell")
            .sortWithinPartitions("cell", "asks")
        )
        scored = map_batches(
            partitioned,
            partial(_search_cells, k),
            "query_id long, vec_id long, distance double",
        )
        return materialize(_merge_top_k(scored, k), self.scratch)


def _merge_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Deduplicate candidates across cells and hash tables, and keep the ``k`` nearest per query."""
    deduplicated = scored.groupBy("query_id", "vec_id").agg(
        F.min("distance").alias("distance")
    )
    ranked = top_k(deduplicated, ["query_id"], ["distance", "vec_id"], k)
    return ranked.select(
        "query_id", col("position").alias("rank"), "vec_id", "distance"
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _make_keys_udf(
    hash_fn: Callable[[np.ndarray], np.ndarray],
) -> Callable[[str], Column]:
    """Build an Arrow UDF that returns the bucket keys ``hash_fn`` computes for each vector."""

    @arrow_udf("array<long>")
    def compute_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _HASH_BATCH_SIZE):
                keys = hash_fn(_to_matrix(vectors.slice(start, _HASH_BATCH_SIZE)))
                yield pa.FixedSizeListArray.from_arrays(
                    keys.ravel(), keys[0].size
                ).cast(pa.list_(pa.int64()))

    return compute_keys


def _search_cells(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's index entries, which must sort first, then stream any number of queries against them."""
    for cell in iter_sorted_groups(batches, "cell"):
        entries = None
        for group in iter_sorted_groups(cell, "asks"):
            first_batch = next(group)
            if not first_batch["asks"][0].as_py():
                entries = pa.concat_batches([first_batch, *group])
            elif entries is not None:
                yield from _rerank(entries, chain([first_batch], group), k)


def _rerank(
    entries: pa.RecordBatch, query_batches: Iterable[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    buckets = entries["buckets"].flatten().to_numpy()
    order = np.argsort(buckets)
    buckets = buckets[order]
    ids = entries["id"].to_numpy()[order]
    vectors = _to_matrix(entries["vector"])[order]
    for batch in query_batches:
        results = []
        for query_id, query, probes in zip(
            batch["id"].to_numpy(), _to_matrix(batch["vector"]), batch["buckets"]
        ):
            probes = probes.values.to_numpy()
            starts = np.searchsorted(buckets, probes)
            candidates = concat_ranges(
                starts, np.searchsorted(buckets, probes, "right") - starts
            )
            candidates = candidates[ids[candidates] != query_id]
            diffs = vectors[candidates]
            diffs -= query
            distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            ranking = np.lexsort((ids[candidates], distances))
            nearest = ranking[
                np.sort(np.unique(ids[candidates[ranking]], return_index=True)[1])[:k]
            ]
            results.append(
                (
                    np.full(len(nearest), query_id),
                    ids[candidates[nearest]],
                    distances[nearest],
                )
            )
        yield pa.record_batch(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "distance"],
        )
