"""Title co-occurrence analysis, based on the Jaccard similarity of the sets of runs that titles appear in."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from ranktide.functions.times import timestamp_ntz_lit
from ranktide.operators.graphs import connected_components
from ranktide.operators.pairs import (
    MAX_SHORT_LIST,
    IndexedListings,
    long_list_pairs,
    short_list_pairs,
)
from ranktide.operators.sets import group_identical_sets, similarity_edges
from ranktide.operators.skew import join_summary, prefilter_with_bloom, top_k
from ranktide.schemas import RUN_KEY
from ranktide.sources.workspace import materialize, scratch_folder

# One hour of runs. Fewer co-occurrences than this are treated as noise.
MIN_COOCCURRENCES = 6

_MASK_BITS = 62


def related_titles(
    history: DataFrame,
    size: int = 5,
    min_together: int = MIN_COOCCURRENCES,
    max_short_list: int = MAX_SHORT_LIST,
) -> DataFrame:
    """Return each title's nearest neighbors among the titles it co-occurs with in at least ``min_together`` runs.

    Long lists only generate pairs when a title enters the list. Three lossless optimizations prune them first:

    - Titles with fewer than ``min_together`` runs cannot qualify and are dropped.
    - Titles with identical run sets are paired once, through their ``representative``. Ties are broken by title,
      so only the first few in each group can be selected as neighbors.
    - A qualifying pair must also co-occur outside the ``min_together - 1`` longest lists. Membership in those lists
      is stored as a bitmask per title, and the number of shared ``bits`` is added to each pair's count.
    """
    with scratch_folder(history.sparkSession, "related-titles") as scratch_dir:
        index = IndexedListings(
            _with_constant_rank(history), max_short_list, scratch_dir
        )
        list_bit = _longest_list_bitmask(
            index.long_lists, min(min_together - 1, _MASK_BITS)
        )
        titles = _frequent_titles(index, min_together, list_bit)
        if index.has_long_lists:
            identical_sets = group_identical_sets(
                _long_list_title_runs(index), scratch_dir
            ).selectExpr("set_id AS id", "representative")
            titles = titles.join(identical_sets, "id", "left").withColumn(
                "representative", coalesce("representative", "id")
            )
        else:
            titles = titles.withColumn("representative", col("id"))
        titles = materialize(titles.join(index.titles, "id"), scratch_dir)
        representatives = titles.where("id = representative")

        cooccurrences = _short_list_pairs_among(index, representatives)
        if index.has_long_lists:
            long_list_rows = (
                index.in_long_lists()
                .where(list_bit == 0)
                .join(representatives, "id", "left_semi")
            )
            cooccurrences = cooccurrences.union(
                long_list_pairs(long_list_rows, folder=scratch_dir)
            )
        pairs = _aggregate_pair_counts(
            cooccurrences,
            index,
            min_together - min(index.long_lists.count(), _MASK_BITS),
        )
        neighbors = (
            _compute_similarities(pairs, representatives, min_together)
            .selectExpr(
                "stack(2, a, b, b, a) AS (representative, other)",
                "together",
                "similarity",
            )
            .union(representatives.select("id", "id", "runs", lit(1.0)))
        )
        return materialize(
            _top_similar_titles(
                neighbors, titles.select("representative", "title"), size
            )
        )


def story_groups(
    history: DataFrame,
    min_similarity: float = 0.5,
    min_together: int = MIN_COOCCURRENCES,
    max_short_list: int = MAX_SHORT_LIST,
) -> DataFrame:
    """Cluster titles into stories: connected components of the similarity graph, labeled by their minimum title.

    Co-occurrence counts from short lists find every edge except those between two titles that both appear on long
    lists. A similarity join restricted to those titles finds the remaining edges.
    """
    with scratch_folder(history.sparkSession, "stories") as scratch_dir:
        index = IndexedListings(
            _with_constant_rank(history), max_short_list, scratch_dir
        )
        frequent = materialize(
            _frequent_titles(index, min_together, lit(0)), scratch_dir
        )
        cooccurrences = _short_list_pairs_among(index, frequent)
        pairs = _compute_similarities(
            _aggregate_pair_counts(cooccurrences, index, min_together),
            frequent,
            min_together,
        )
        edges = pairs.where(col("similarity") >= min_similarity).select("a", "b")
        if index.has_long_lists:
            edges = edges.union(
                similarity_edges(
                    _long_list_title_runs(index),
                    min_similarity,
                    min_together,
                    scratch_dir,
                )
            )

        members = index.titles.join(
            connected_components(edges, scratch_dir), col("id") == col("node"), "left"
        ).select("title", coalesce("component", "id").alias("component"))
        stories = members.groupBy("component").agg(
            F.min("title").alias("story"), count("*").alias("story_size")
        )
        return materialize(
            join_summary(members, stories, ["component"]).drop("component")
        )


def _with_constant_rank(history: DataFrame) -> DataFrame:
    """Replace the unused rank with a constant to reduce shuffle size."""
    return history.withColumn("rank_num", lit(0))


def _frequent_titles(
    index: IndexedListings, min_runs: int, list_bit: Column
) -> DataFrame:
    title_stats = index.listed.groupBy("id").agg(
        count("*").alias("runs"), bit_or(list_bit).alias("bits")
    )
    return title_stats.where(col("runs") >= min_runs)


def _long_list_title_runs(index: IndexedListings) -> DataFrame:
    """Return all runs of each title that appears on any long list, as ``(set_id, item)`` rows."""
    title_runs = join_summary(
        index.listed, index.in_long_lists().select("id").distinct(), ["id"], "left_semi"
    )
    return title_runs.select("id", struct(*RUN_KEY)).toDF("set_id", "item")


def _short_list_pairs_among(index: IndexedListings, titles: DataFrame) -> DataFrame:
    """Return short-list pairs among ``titles``, using a Bloom filter to prefilter without a shuffle.

    False positives are dropped later by :func:`_compute_similarities`.
    """
    return short_list_pairs(
        prefilter_with_bloom(index.short_list_hours(), titles.select("id")), index.tasks
    )


def _aggregate_pair_counts(
    cooccurrences: DataFrame, index: IndexedListings, min_runs: int
) -> DataFrame:
    """Return one row per pair that co-occurs in at least ``min_runs`` runs."""
    pairs = (
        cooccurrences.repartition(index.tasks, "a", "b")
        .groupBy("a", "b")
        .agg(F.sum("runs").alias("runs"))
    )
    return pairs.where(col("runs") >= min_runs)


def _compute_similarities(
    pairs: DataFrame, titles: DataFrame, min_together: int
) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(
            titles.select("id", "runs", "bits").toDF(
                side, f"runs_{side}", f"bits_{side}"
            ),
            side,
        )
    return (
        pairs.withColumn("together", expr("runs + bit_count(bits_a & bits_b)"))
        .where(col("together") >= min_together)
        .selectExpr(
            "a",
            "b",
            "together",
            "together / (runs_a + runs_b - together) AS similarity",
        )
    )


def _top_similar_titles(
    neighbors: DataFrame, titles: DataFrame, size: int
) -> DataFrame:
    """Return the top ``size`` neighbors of each title.

    Titles with the same representative share a shortlist, with one extra entry to allow for the self-match. Title
    text only breaks ties, so it is joined only to candidates that make a shortlist or tie with its last entry.
    """
    similarity_order = [desc("similarity"), desc("together")]
    rank = F.rank().over(
        Window.partitionBy("representative").orderBy(*similarity_order)
    )
    candidates = (
        neighbors.withColumn("place", rank)
        .where(col("place") <= size + 1)
        .drop("place")
    )
    eligible_titles = (
        top_k(titles, ["representative"], ["title"], size + 1)
        .drop("position")
        .toDF("other", "related_title")
    )
    candidate_titles = join_summary(candidates, eligible_titles, ["other"])
    entry = struct("position", "related_title", "together", "similarity")
    shortlists = (
        top_k(
            candidate_titles,
            ["representative"],
            [*similarity_order, "related_title"],
            size + 1,
        )
        .groupBy("representative")
        .agg(sort_array(collect_list(entry)).alias("shortlist"))
    )
    top_neighbors = F.slice(
        F.filter("shortlist", lambda x: x["related_title"] != col("title")), 1, size
    )
    return (
        join_summary(titles, shortlists, ["representative"])
        .select("title", posexplode(top_neighbors).alias("at", "other"))
        .selectExpr(
            "title",
            "at + 1 AS position",
            "other.related_title",
            "other.together",
            "other.similarity",
        )
    )


def _longest_list_bitmask(long_lists: DataFrame, num_lists: int) -> Column:
    """Return a column with a unique bit for each of the ``num_lists`` longest lists, and 0 for all other rows."""
    bits = (
        when(
            (col("feed_id") == run["feed_id"])
            & (col("run_ts") == timestamp_ntz_lit(run["run_ts"])),
            1 << i,
        )
        for i, run in enumerate(long_lists.orderBy(desc("size")).take(num_lists))
    )
    return coalesce(*bits, lit(0)).cast("bigint")
