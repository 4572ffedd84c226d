"""Parse stored ranking pages into snapshots.

A *capture* is one fetched page; a run can have several. A *snapshot* is a run's list as one row:
``feed_id``, ``run_ts``, ``hour_key``, ``loaded_at`` and the array ``entries`` of ``page_time``, ``rank_num``
and ``title``. Parsing a page requires no shuffle, and only the extracted entries are ever shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    get,
    least,
    size,
    struct,
    transform,
    when,
)

from ranktide.functions.captions import parse_caption_fields, caption_to_timestamp
from ranktide.functions.fields import null_if_empty, to_integer
from ranktide.functions.markup import extract_texts_by_class, outline
from ranktide.functions.times import hour_key
from ranktide.operators.skew import first_per_key
from ranktide.schemas import RUN_KEY

FETCH_ORDER = ("fetched_at", "capture_id")


@dataclass(frozen=True)
class PageFormat:
    """The HTML classes of a page's date caption, ranks and titles, and whether Korean "12 AM" parses as midnight."""

    caption_class: str = "caption"
    rank_class: str = "rank-num"
    title_class: str = "rank-text"
    fix_midnight: bool = True


DEFAULT_FORMAT = PageFormat()


def extract_texts(
    pages: DataFrame, page_format: PageFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Add each page's raw ``caption``, ``ranks`` and ``titles`` without validating them."""
    page_outline = col("outline")
    text_columns = {
        "caption": get(
            extract_texts_by_class(
                page_outline, page_format.caption_class, first_only=True
            ),
            0,
        ),
        "ranks": extract_texts_by_class(page_outline, page_format.rank_class),
        "titles": extract_texts_by_class(page_outline, page_format.title_class),
    }
    return (
        pages.withColumn("outline", outline(col("html")))
        .withColumns(text_columns)
        .drop("outline")
    )


def with_page_times(texts: DataFrame) -> DataFrame:
    """Parse the caption into ``page_time`` and ``legacy_time``, which omits the midnight fix to match old loaders."""
    fields = col("fields")
    time_columns = {
        "page_time": caption_to_timestamp(fields),
        "legacy_time": caption_to_timestamp(fields, fix_midnight=False),
    }
    return (
        texts.withColumn("fields", parse_caption_fields(col("caption")))
        .withColumns(time_columns)
        .drop("fields")
    )


def zip_entries(page_time: Column, ranks: Column, titles: Column) -> Column:
    """Zip ranks and titles into entry structs, truncating to the shorter array."""
    return transform(
        F.slice(ranks, 1, size(titles)),
        lambda rank, index: struct(
            page_time.alias("page_time"),
            rank.alias("rank_num"),
            null_if_empty(titles[index]).alias("title"),
        ),
    )


def parse_captures(
    pages: DataFrame, page_format: PageFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse and validate captures, adding ``entries`` and a failure ``reason`` (null if valid).

    Only invalid captures keep their ``html``. Cache or materialize the result before filtering it, otherwise
    predicate pushdown duplicates the whole extraction in the filter.
    """
    typed_columns = {
        "page_time": col("page_time" if page_format.fix_midnight else "legacy_time"),
        "ranks": transform("ranks", lambda text: to_integer(text)),
    }
    parsed = with_page_times(extract_texts(pages, page_format)).withColumns(
        typed_columns
    )
    reason = (
        when(col("html").isNull(), "no_page")
        .when(col("page_time").isNull(), "bad_caption")
        .when(exists("ranks", lambda rank: rank.isNull()), "bad_rank")
        .when(least(size("ranks"), size("titles")) == 0, "no_entries")
    )
    return parsed.select(
        *pages.columns,
        hour_key(col("run_ts")).alias("hour_key"),
        zip_entries(col("page_time"), col("ranks"), col("titles")).alias("entries"),
        reason.alias("reason"),
    ).withColumn("html", when(col("reason").isNotNull(), col("html")))


def invalid_captures(captures: DataFrame) -> DataFrame:
    """Return the captures that failed validation and should be quarantined."""
    return captures.where(col("reason").isNotNull())


def capture_snapshots(captures: DataFrame) -> DataFrame:
    """Build a snapshot from each run's earliest valid capture, identified by ``source_id``."""
    earliest = first_per_key(
        captures.where(col("reason").isNull()), RUN_KEY, FETCH_ORDER
    )
    return earliest.select(
        *RUN_KEY,
        "hour_key",
        col("fetched_at").alias("loaded_at"),
        col("capture_id").alias("source_id"),
        "entries",
    )


def failed_runs(captures: DataFrame) -> DataFrame:
    """Return the runs with no valid capture, with their ``captures`` count and latest failure ``reason``."""
    return (
        captures.groupBy(*RUN_KEY)
        .agg(
            count("*").alias("captures"),
            count("reason").alias("failures"),
            F.max(struct(*FETCH_ORDER, "reason")).alias("last"),
        )
        .where(col("failures") == col("captures"))
        .select(
            *RUN_KEY,
            "captures",
            "last.reason",
            col("last.capture_id").alias("source_id"),
        )
    )
