"""Estimate title strengths on a common scale from pairwise rank comparisons.

Two titles with different ranks in a run count as one comparison. Strengths follow the Bradley-Terry model, fitted with
the update from Hunter, "MM algorithms for generalized Bradley-Terry models" (Annals of Statistics, 2004):

    new strength = (wins + 1) / (2 / (strength + 1) + sum over comparisons of 1 / (strength + opponent's strength))

The two extra terms add a win and a loss against an opponent of strength 1, which keeps every strength finite.

Comparisons far outnumber titles, so they are partitioned into *blocks* once and never reshuffled. Titles are grouped
into *shards* of consecutive ids (the ``shelf`` column). Each iteration shuffles only arrays: strengths from shards to
blocks, and partial sums of the denominator terms back to shards.
"""

import math
import sys
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    lit,
    log10,
    pmod,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from ranktide.operators.listings import filter_ranked_rows
from ranktide.operators.pairs import MAX_SHORT_LIST, IndexedListings
from ranktide.operators.shares import estimate_task_count
from ranktide.operators.skew import join_summary, with_running_aggregate
from ranktide.schemas import RUN_KEY
from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import cached, materialize, scratch_folder

# Pickle this module's Arrow functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RANKS_PER_STRETCH = 4096
_SHELF_BITS = 15
_BLOCKS_PER_TASK = 2

_SHELF = "shelf bigint, id array<bigint>, wins array<bigint>, strength array<double>"
_BLOCK = (
    "block bigint, id array<bigint>, contests array<bigint>, wins array<bigint>, "
    "a array<int>, b array<int>, met array<bigint>"
)
_STRENGTHS = "block bigint, shelf bigint, strength array<double>"
_TERMS = "shelf bigint, id array<bigint>, term array<double>"


def estimate_title_strength(
    history: DataFrame, iterations: int = 20, max_short_list: int = MAX_SHORT_LIST
) -> DataFrame:
    """Return ``contests``, ``wins`` and ``strength`` for each title with at least one comparison."""
    with scratch_folder(
        history.sparkSession, "strength"
    ) as scratch, ExitStack() as cache_stack:
        indexed_listings = IndexedListings(
            filter_ranked_rows(history), max_short_list, scratch
        )
        comparisons = [
            _PairwiseComparisons(indexed_listings.in_short_lists(), cache_stack)
        ]
        if indexed_listings.has_long_lists:
            comparisons.append(
                _PooledComparisons(indexed_listings.in_long_lists(), scratch)
            )

        partial_counts = reduce(
            DataFrame.unionByName, (part.records() for part in comparisons)
        )
        totals = partial_counts.groupBy("id").agg(
            F.sum("contests").alias("contests"), F.sum("wins").alias("wins")
        )
        totals = materialize(totals.where("contests > 0"), scratch)
        shards = materialize(
            _pack_shards(totals.withColumn("strength", lit(1.0)), "wins", "strength"),
            scratch,
        )
        for _ in range(iterations):
            terms = reduce(
                DataFrame.unionByName, (part.terms(shards) for part in comparisons)
            )
            shards = materialize(
                _apply_cogrouped(shards, terms, "shelf", _update_strengths, _SHELF),
                scratch,
            )
        return materialize(
            indexed_listings.titles.join(totals.hint("merge"), "id")
            .join(_unpack_strengths(shards), "id")
            .drop("id")
        )


def reciprocal_as_exponentials(low: float, high: float) -> list[tuple[float, float]]:
    """Return ``(weight, rate)`` pairs whose sum of ``weight * exp(-rate * x)`` approximates ``1 / x`` on [low, high].

    Applies the trapezoidal rule to the integral of ``exp(-t * x)`` with ``t = exp(u - exp(-u)) / high``. The
    relative error is below 1e-13, comparable to the rounding error in any long sum of doubles.
    """
    step = 0.29
    u_min = -3.5
    u_max = math.log(40 * high / low)
    nodes = (
        u_min + step * index for index in range(math.ceil((u_max - u_min) / step) + 1)
    )
    rates = {u: math.exp(u - math.exp(-u)) / high for u in nodes}
    return [(step * rate * (1 + math.exp(-u)), rate) for u, rate in rates.items()]


def _shard_id() -> Column:
    return shiftright("id", _SHELF_BITS).alias("shelf")


def _pack_shards(titles: DataFrame, *value_columns: str) -> DataFrame:
    """Aggregate to one row per shard, collecting ``id`` and each of ``value_columns`` into arrays sorted by id."""
    shards = titles.groupBy(_shard_id()).agg(
        sort_array(collect_list(struct("id", *value_columns))).alias("titles")
    )
    return shards.select(
        "shelf", *(col("titles")[name].alias(name) for name in ("id", *value_columns))
    )


def _unpack_strengths(shards: DataFrame) -> DataFrame:
    return shards.select(inline(arrays_zip("id", "strength")))


def _apply_cogrouped(
    left: DataFrame, right: DataFrame, key: str, func, schema: str
) -> DataFrame:
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(func, schema)


def _flatten_column(rows: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return rows[name].combine_chunks().flatten().to_numpy()


def _to_list_array(values: np.ndarray, lengths) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _pack_block(pairs: pa.Table) -> pa.Table:
    """Pack a block into one row: title ids, their comparison and win counts, and pairs as indices into the ids."""
    a, b, pair_counts, wins_a = (
        pairs[name].to_numpy() for name in ("a", "b", "met", "wins_a")
    )
    ids, indices = np.unique(np.append(a, b), return_inverse=True)
    columns = {
        "id": ids,
        "contests": np.bincount(indices, np.append(pair_counts, pair_counts)).astype(
            np.int64
        ),
        "wins": np.bincount(indices, np.append(wins_a, pair_counts - wins_a)).astype(
            np.int64
        ),
        "a": indices[: len(a)].astype(np.int32),
        "b": indices[len(a) :].astype(np.int32),
        "met": pair_counts,
    }
    arrays = {
        name: _to_list_array(values, [len(values)]) for name, values in columns.items()
    }
    return pa.table({"block": pairs["block"][:1], **arrays})


def _lookup_strengths(requests: pa.Table, shelf: pa.Table) -> pa.Table:
    """Look up the title strengths that each block requests from this shard."""
    strengths = _flatten_column(shelf, "strength")[
        np.searchsorted(_flatten_column(shelf, "id"), _flatten_column(requests, "id"))
    ]
    lengths = requests["id"].combine_chunks().value_lengths().to_numpy()
    return requests.select(["block", "shelf"]).append_column(
        "strength", _to_list_array(strengths, lengths)
    )


def _sum_block_terms(block: pa.Table, looked_up: pa.Table) -> pa.Table:
    """Sum each title's denominator terms within this block, returning one row per shard."""
    ids, a, b, pair_counts = (
        _flatten_column(block, name) for name in ("id", "a", "b", "met")
    )
    looked_up = looked_up.sort_by("shelf")
    strengths = _flatten_column(looked_up, "strength")
    terms = pair_counts / (strengths[a] + strengths[b])
    sums = np.bincount(a, terms, len(ids)) + np.bincount(b, terms, len(ids))
    lengths = looked_up["strength"].combine_chunks().value_lengths().to_numpy()
    return pa.table(
        {
            "shelf": looked_up["shelf"],
            "id": _to_list_array(ids, lengths),
            "term": _to_list_array(sums, lengths),
        }
    )


def _update_strengths(shelf: pa.Table, terms: pa.Table) -> pa.Table:
    ids, wins, strengths = (
        _flatten_column(shelf, name) for name in ("id", "wins", "strength")
    )
    sums = np.bincount(
        np.searchsorted(ids, _flatten_column(terms, "id")),
        _flatten_column(terms, "term"),
        len(ids),
    )
    updated = (wins + 1) / (2 / (strengths + 1) + sums)
    return shelf.drop_columns("strength").append_column(
        "strength", _to_list_array(updated, [len(ids)])
    )


class _PairwiseComparisons:
    """Comparisons within short lists, pre-aggregated by block and title pair. Blocks are hashed on feed and date."""

    def __init__(self, listings: DataFrame, cache_stack: ExitStack):
        num_tasks = estimate_task_count(listings.sparkSession, listings.count())
        block = pmod(
            xxhash64("feed_id", col("run_ts").cast("date")),
            lit(num_tasks * _BLOCKS_PER_TASK),
        )
        blocks = (
            listings.withColumn("block", block)
            .repartition(num_tasks, "block")
            .groupBy("block", *RUN_KEY)
            .agg(collect_list(struct("id", "rank_num")).alias("entries"))
            .withColumn("a", explode("entries"))
            .withColumn("b", explode("entries"))
            .where("a.id < b.id AND a.rank_num <> b.rank_num")
            .selectExpr(
                "block", "a.id AS a", "b.id AS b", "a.rank_num < b.rank_num AS a_won"
            )
            .groupBy("block", "a", "b")
            .agg(count("*").alias("met"), count_if("a_won").alias("wins_a"))
            .groupBy("block")
            .applyInArrow(_pack_block, _BLOCK)
        )
        self._blocks = cache_stack.enter_context(
            cached(blocks.repartition(num_tasks, "block"))
        )
        block_titles = self._blocks.select("block", explode("id").alias("id"))
        requests = block_titles.groupBy("block", _shard_id()).agg(
            sort_array(collect_list("id")).alias("id")
        )
        requests = requests.repartition(
            estimate_task_count(listings.sparkSession, block_titles.count()), "shelf"
        )
        self._requests = cache_stack.enter_context(cached(requests))
        # Spark only reuses a cached table's partitioning once the cache is materialized.
        self._requests.count()

    def records(self) -> DataFrame:
        return self._blocks.select(inline(arrays_zip("id", "wins", "contests")))

    def terms(self, shards: DataFrame) -> DataFrame:
        block_strengths = _apply_cogrouped(
            self._requests, shards.drop("wins"), "shelf", _lookup_strengths, _STRENGTHS
        )
        return _apply_cogrouped(
            self._blocks.drop("contests", "wins"),
            block_strengths,
            "block",
            _sum_block_terms,
            _TERMS,
        )


class _PooledComparisons:
    """Comparisons within long lists, computed in time linear in the list length.

    Approximated as a sum of exponentials, ``1 / (s + t)`` separates into products of a factor in ``s`` and one in
    ``t``. The opponents' factors can then be summed once per group of titles. The sum over a title's opponents
    is the total for its list minus the total for the titles tied at its rank.
    """

    def __init__(self, listings: DataFrame, scratch: SharedPath):
        self._listed = materialize(listings, scratch)

    def records(self) -> DataFrame:
        rank_counts = with_running_aggregate(
            self._listed.groupBy(*RUN_KEY, "rank_num").agg(count("*").alias("tied")),
            "wins",
            F.sum,
            col("tied"),
            keys=RUN_KEY,
            order=["rank_num"],
            backwards=True,
            stretch=floor(col("rank_num") / _RANKS_PER_STRETCH),
        )
        listings_with_counts = join_summary(
            self._listed, rank_counts.fillna(0, "wins"), [*RUN_KEY, "rank_num"]
        )
        return listings_with_counts.select(
            "id", "wins", (col("size") - col("tied")).alias("contests")
        )

    def terms(self, shards: DataFrame) -> DataFrame:
        strengths = _unpack_strengths(shards)
        # Bounds rounded to powers of ten rarely change between iterations, so Spark can reuse its generated code.
        magnitude = log10(2 * col("strength"))
        min_exp, max_exp = strengths.agg(
            floor(F.min(magnitude)), ceil(F.max(magnitude))
        ).first()
        series = list(
            enumerate(
                reciprocal_as_exponentials(10 ** (min_exp or 0), 10 ** (max_exp or 0))
            )
        )
        factor_sql = "exp(-{!r}D * strength)".format

        rank_key = [*RUN_KEY, "rank_num"]
        listing_strengths = self._listed.join(strengths, "id")
        rank_sums = listing_strengths.groupBy(*rank_key).agg(
            *(expr(f"sum({factor_sql(rate)}) AS tie_{k}") for k, (_, rate) in series)
        )
        list_sums = rank_sums.groupBy(*RUN_KEY).agg(
            *(expr(f"sum(tie_{k}) AS list_{k}") for k, _ in series)
        )
        opponent_exprs = (f"list_{k} - tie_{k} AS pool_{k}" for k, _ in series)
        opponent_sums = join_summary(rank_sums, list_sums, RUN_KEY).selectExpr(
            *rank_key, *opponent_exprs
        )
        term_sql = " + ".join(
            f"{weight!r}D * {factor_sql(rate)} * pool_{k}"
            for k, (weight, rate) in series
        )
        terms = join_summary(listing_strengths, opponent_sums, rank_key).selectExpr(
            "id", f"{term_sql} AS term"
        )
        return _pack_shards(
            terms.groupBy("id").agg(F.sum("term").alias("term")), "term"
        )
