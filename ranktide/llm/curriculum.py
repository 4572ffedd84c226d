"""Mix sources into one training sequence whose proportions change over the course of training.

Training runs from time 0 to 1. A source's *schedule* gives its weight at evenly spaced times, with linear
interpolation in between. Its integral is the source's demand: the cumulative tokens it must supply by each time. The
source's documents are queued in a seeded order, for several epochs if needed, and each is scheduled when the demand
reaches its middle token. Its *position* is the total number of tokens supplied by all sources at that time.

A source's last epoch ends partway through its queue. Documents near that boundary may be reordered to fit the target.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_min,
    array_size,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    flatten,
    floor,
    forall,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from ranktide.functions.arrays import let
from ranktide.operators.skew import (
    join_summary,
    with_bucketed_row_number,
    top_k,
    with_running_aggregate,
)
from ranktide.sources.workspace import materialize, scratch_folder

# Each source's running total is split into range buckets to spread it across tasks.
# These set the minimum number of buckets and the approximate tokens per bucket.
_MIN_RANGE_BUCKETS = 256
_TOKENS_PER_RANGE_BUCKET = 2_000_000

_EXACT = "decimal(30, 12)"
_BEST_FIT_STATE_SCHEMA = "struct<filled long, taken array<struct<ahead long, offset long>>, passed struct<size long, ahead long>>"

Schedule = Callable[[Column, Column], Sequence[Column]]


@dataclass(frozen=True)
class Mixture:
    """Data mixture settings. ``schedule`` maps a source's number and name to two or more weights.

    Sources are numbered from 0 in code point order, with a null source last. The mixture uses ``budget`` times the
    corpus token count, allocated by mean weight. No source is used for more than ``max_epochs``; any shortfall is
    redistributed among the others, also by weight. Up to ``leeway`` documents on either side of a target may be
    reordered to meet it.
    """

    schedule: Schedule
    budget: float = 1.0
    max_epochs: int = 3
    leeway: int = 128
    seed: int = 0


def diverging_tiers(number: Column, _name: Column) -> Sequence[Column]:
    """Start all sources at equal weight, then diverge so that mean weights cycle through 1, 2 and 3 by source."""
    return lit(1), 1 + 2 * (number % 3)


def plan_mixture(docs: DataFrame, size: Column, mixture: Mixture) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size`` in tokens, and ``positions`` in the training sequence.

    ``source_size`` and ``target`` are the source's available and target token counts. Documents are never split, so
    a source misses its target by at most half a document, and by only a few tokens if it has short documents. A null
    size counts as 0, and such a document is never selected. Duplicate rows count as separate documents, and ids may
    be null. Empty input gives an empty result. The output is deterministic regardless of partitioning.
    """
    sizes = materialize(_with_source_and_size(docs, size).drop("row"))
    plan = _with_positions(sizes, sizes, mixture)
    return plan.select("doc_id", "source", "size", "source_size", "target", "positions")


def training_order(docs: DataFrame, size: Column, mixture: Mixture) -> DataFrame:
    """Return each row of ``docs`` once per position from :func:`plan_mixture`, range-sorted by ``position``.

    ``position`` and ``epoch`` replace any existing columns with those names. Output files are in training order.
    """
    sized_docs = _with_source_and_size(docs, size)
    with scratch_folder(docs.sparkSession, "training-order") as scratch:
        plan = _with_positions(
            sized_docs, materialize(sized_docs.drop("row"), scratch), mixture
        )
    exploded = plan.select("row", posexplode("positions").alias("epoch", "position"))
    doc_columns = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("epoch", "position")
    ]
    return exploded.select(*doc_columns, "epoch", "position").orderBy(
        "position", "doc_id"
    )


def capped_share(
    sources: DataFrame, total: float, weight: Column, cap: Column
) -> Column:
    """Allocate ``total`` across sources by weight, redistributing any excess until no source exceeds its cap."""
    scale = 0.0
    while True:
        is_capped = scale * weight >= cap
        capped_total, uncapped_weight, next_cap_scale = sources.agg(
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
            F.min(when(~is_capped, try_divide(cap, weight))),
        ).first()
        new_scale = (
            (total - (capped_total or 0)) / float(uncapped_weight)
            if uncapped_weight
            else scale
        )
        if new_scale <= scale or new_scale <= next_cap_scale:
            return least(max(new_scale, scale) * weight, cap.cast("double"))
        scale = new_scale


def _with_source_and_size(docs: DataFrame, size: Column) -> DataFrame:
    source = col("source").cast("string")
    size = greatest(size.cast("long"), lit(0))
    # Wrap the source in a struct to get a null-safe join key that sorts nulls last.
    source_key = struct(source.isNull().alias("unnamed"), source.alias("name"))
    return docs.select(
        "doc_id",
        source,
        source_key.alias("origin"),
        size.alias("size"),
        struct("*").alias("row"),
    )


def _with_positions(docs: DataFrame, sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``positions``. Planning runs on ``sizes``, a narrow projection of ``docs``; the result reads only ``docs``."""
    demands, total_rate, total_demand = _compute_source_demands(sizes, mixture)
    boundary_docs = materialize(
        _epoch_boundary_docs(
            _with_queue_offsets(sizes, demands, mixture.seed), mixture.leeway
        )
    )
    queued = join_summary(
        _with_queue_offsets(docs, demands, mixture.seed),
        boundary_docs,
        ["origin", "ahead"],
        "left",
    )

    queue_offset = col("ahead")
    size = col("size")
    full_epochs = col("full_epochs")
    last_epoch_offset = when(col("closes"), col("offset")).when(
        queue_offset < col("rest"), queue_offset
    )

    def get_midpoint(epoch: int) -> Column:
        offset = when(full_epochs > epoch, queue_offset).when(
            full_epochs == epoch, last_epoch_offset
        )
        return when(size > 0, epoch * col("source_size") + offset + size / 2)

    midpoints = array_compact(array(*map(get_midpoint, range(mixture.max_epochs))))
    return queued.withColumn(
        "positions",
        transform(midpoints, lambda token: _position(token, total_rate, total_demand)),
    )


def _with_queue_offsets(docs: DataFrame, demands: DataFrame, seed: int) -> DataFrame:
    """Add each row's token offset in its queue (``ahead``) and split the target into ``full_epochs`` and ``rest``."""
    num_buckets = greatest(
        ceil(col("source_size") / _TOKENS_PER_RANGE_BUCKET), lit(_MIN_RANGE_BUCKETS)
    )
    queued = with_running_aggregate(
        join_summary(docs, demands, ["origin"]).withColumn(
            "lot", xxhash64(lit(seed), "doc_id")
        ),
        "ahead",
        F.sum,
        col("size"),
        keys=["source"],
        order=["lot", "doc_id", "size"],
        stretch=floor(col("lot") / 2.0**64 * num_buckets),
    )
    full_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    remainder = col("target") - full_epochs * col("source_size")
    return queued.withColumns(
        {"ahead": zeroifnull("ahead"), "full_epochs": full_epochs, "rest": remainder}
    )


def _epoch_boundary_docs(queued: DataFrame, leeway: int) -> DataFrame:
    """Return the documents near the end of each source's last epoch, keyed by ``origin`` and ``ahead``.

    ``offset`` is set for those included in that epoch. Only documents within the source's ``reach`` of the boundary
    are shuffled, so a hot source shuffles no more data than any other.
    """
    distance = F.abs(col("ahead") - col("rest"))
    candidates = queued.where((col("size") > 0) & (distance <= col("reach"))).select(
        "origin", "rest", "ahead", "size"
    )
    return (
        top_k(
            candidates.withColumn("beyond", col("ahead") >= col("rest")),
            ["origin", "beyond"],
            [distance],
            leeway,
        )
        .groupBy("origin", "rest")
        .agg(sort_array(collect_list(struct("ahead", "size"))).alias("queue"))
        .withColumn("offsets", map_from_entries(_best_fit(col("queue"), col("rest"))))
        .select("origin", "offsets", explode("queue.ahead").alias("ahead"))
        .select(
            "origin",
            "ahead",
            try_element_at("offsets", "ahead").alias("offset"),
            lit(True).alias("closes"),
        )
    )


def _best_fit(queue: Column, target: Column) -> Column:
    """Pack documents from a queue slice to end closest to ``target``; return their ``ahead`` and new ``offset``.

    Greedily add every document that fits, then the shortest skipped one if that gets closer to the target. A second
    pass adds that skipped document first, so it can displace shorter ones.
    """

    def add_doc(state: Column, doc: Column) -> Column:
        entry = struct(doc["ahead"].alias("ahead"), state["filled"].alias("offset"))
        updated = state.withField("filled", state["filled"] + doc["size"])
        return updated.withField("taken", array_append(state["taken"], entry))

    def add_if_fits(state: Column, doc: Column) -> Column:
        shortest = least(
            state["passed"],
            struct(doc["size"].alias("size"), doc["ahead"].alias("ahead")),
        )
        fits = state["filled"] + doc["size"] <= target
        return when(fits, add_doc(state, doc)).otherwise(
            state.withField("passed", shortest)
        )

    def bracket_target(state: Column) -> Column:
        return array_compact(
            array(
                state,
                when(state["passed"].isNotNull(), add_doc(state, state["passed"])),
            )
        )

    def select_closest(first_pass: Column) -> Column:
        skipped = first_pass["passed"]
        second_pass = aggregate(
            F.filter(queue, lambda doc: doc["ahead"] != skipped["ahead"]),
            add_doc(initial, skipped),
            add_if_fits,
        )
        candidates = flatten(transform(array(first_pass, second_pass), bracket_target))
        scored = transform(
            candidates,
            lambda state, i: struct(
                F.abs(state["filled"] - target), i, state.alias("result")
            ),
        )
        return when(skipped.isNull(), first_pass).otherwise(
            array_min(scored)["result"]
        )["taken"]

    initial = struct(queue[0]["ahead"], array(), lit(None)).cast(_BEST_FIT_STATE_SCHEMA)
    return aggregate(queue, initial, add_if_fits, select_closest)


def _compute_source_demands(
    sizes: DataFrame, mixture: Mixture
) -> tuple[DataFrame, Column, Column]:
    """Return each source's ``rate`` (tokens per step) and cumulative ``demand`` at each knot, plus both totals."""
    # Decimal sums are order-independent, so reruns give identical results.
    weights = [
        weight.cast(_EXACT)
        for weight in mixture.schedule(col("position") - 1, col("origin.name"))
    ]
    if len(weights) < 2:
        raise ValueError("a schedule needs two or more weights")
    integrals = list(
        accumulate(
            ((start + end) / 2 for start, end in pairwise(weights)), initial=lit(0)
        )
    )

    with scratch_folder(sizes.sparkSession, "mixture") as scratch:
        search_radius = ceil(F.max("size") + mixture.leeway * avg("size")).alias(
            "reach"
        )
        sources = sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), search_radius, lit(0).alias("corpus")
        )
        sources = materialize(
            with_bucketed_row_number(
                materialize(sources, scratch), ["corpus"], col("origin")
            ),
            scratch,
        )
        is_valid = forall(
            array(*weights), lambda weight: coalesce(weight >= 0, lit(False))
        )
        total_tokens, invalid_count = sources.agg(
            F.sum("source_size"), count_if(~is_valid)
        ).first()
        if invalid_count:
            raise ValueError(
                f"the schedules of {invalid_count} sources have weights that are null or negative"
            )

        cap = mixture.max_epochs * col("source_size")
        target = capped_share(
            sources, mixture.budget * (total_tokens or 0), integrals[-1], cap
        )
        scale = coalesce(try_divide(target, integrals[-1]), lit(0.0))
        curves = {
            "rate": [scale * weight for weight in weights],
            "demand": [scale * integral for integral in integrals],
        }
        arrays = (array(*curve).alias(name) for name, curve in curves.items())
        sums = (
            array(*(F.sum(point.cast(_EXACT)).cast("double") for point in curve))
            for curve in curves.values()
        )
        demands = sources.select(
            "origin", "source_size", "reach", target.alias("target"), *arrays
        )
        return materialize(demands), *map(lit, sources.agg(*sums).first())


def _position(token: Column, total_rate: Column, total_demand: Column) -> Column:
    """Convert a source's token offset to a position in the training sequence.

    Demand is quadratic in time within a step. Solve for the time at which the source's demand reaches ``token``,
    then evaluate the total demand at that time.
    """

    def interpolate(step: Column) -> Column:
        rate = col("rate")
        remainder = token - col("demand")[step]
        root = sqrt(
            greatest(
                rate[step] * rate[step] + 2 * (rate[step + 1] - rate[step]) * remainder,
                lit(0.0),
            )
        )
        time = coalesce(try_divide(2 * remainder, rate[step] + root), lit(0.0))
        return total_demand[step] + time * (
            total_rate[step] + time * (total_rate[step + 1] - total_rate[step]) / 2
        )

    knots_before = array_size(F.filter("demand", lambda demand: demand < token))
    return let(least(knots_before, array_size("demand") - 1) - 1, interpolate)
