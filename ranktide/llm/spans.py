"""Text spans as arrays of ``(kind, start, end)`` structs, with zero-based, end-exclusive code point offsets."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    array_sort,
    call_function,
    coalesce,
    concat,
    concat_ws,
    floor,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
)

from ranktide.functions.arrays import let

MASK = "[REDACTED]"


@dataclass(frozen=True)
class Detector:
    """Detects spans of one ``kind``: matches of ``pattern`` that pass the ``valid`` check.

    ``hint`` is a substring used as a prefilter, so every match must contain it.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = lambda _: lit(True)
    hint: str = ""

    def find(self, text: Column) -> Column:
        valid_matches = F.filter(
            matches(text, self.pattern), lambda match: self.valid(match["value"])
        )
        return when(
            text.contains(self.hint), as_spans(valid_matches, self.kind)
        ).otherwise(F.array())


def matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches. Null text has none.

    ``before`` holds the text since the previous match. Spark does not return match offsets, so they are computed
    as a cumulative sum of match and gap lengths. ``pattern`` must not match an empty string.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = _prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            operator.add,
        )
        return transform(
            ends,
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
            ),
        )

    def with_offsets(values: Column) -> Column:
        match_structs = let(
            split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return when(array_size(values) > 0, match_structs).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), with_offsets)


def as_spans(intervals: Column, kind: str) -> Column:
    """Convert structs with ``start`` and ``end`` fields to spans of the given kind."""
    return transform(
        intervals,
        lambda x: struct(
            lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")
        ),
    )


def find_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all detectors, ordered by detector and then by start offset."""
    return concat(*(detector.find(text) for detector in detectors))


def sort_by_start(spans: Column) -> Column:
    """Sort spans by start offset. The sort is stable."""
    return array_sort(spans, lambda left, right: left["start"] - right["start"])


def count_kind(spans: Column | str, kind: str) -> Column:
    return array_size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def format_spans(spans: Column | str) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def redact(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span in ``text`` with ``mask``. Overlapping or adjacent spans are merged into one mask."""

    def apply_mask(sorted_spans: Column, characters: Column) -> Column:
        gap_starts = _prefix_scan(
            concat(F.array(lit(0)), sorted_spans["end"]), greatest
        )

        def extract_gap(start: Column, i: Column) -> Column:
            is_last = i == array_size(sorted_spans)
            stop = when(is_last, array_size(characters)).otherwise(
                sorted_spans[i]["start"]
            )
            gap = array_join(F.slice(characters, start + 1, stop - start), "")
            return when((i == 0) | is_last | (stop > start), gap)

        return array_join(transform(gap_starts, extract_gap), mask)

    def mask_if_any(sorted_spans: Column) -> Column:
        return when(
            array_size(sorted_spans) > 0,
            let(split(text, ""), lambda xs: apply_mask(sorted_spans, xs)),
        )

    return coalesce(let(sort_by_start(spans), mask_if_any), text)


def _prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride avoids copying a growing array once per element."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: when(i >= stride, merge(acc[i - stride], x)).otherwise(x)
        )

    def scan(array: Column) -> Column:
        max_level = floor(log2(greatest(array_size(array), lit(1)))).cast("int")
        return aggregate(sequence(lit(0), max_level), array, scan_step)

    return let(values, scan)
