"""Format a leaderboard as a chat message: two heading lines followed by the numbered titles."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    format_string,
    lit,
    regexp_replace,
    split,
    transform,
)

from ranktide.functions.times import display_time


@dataclass(frozen=True)
class DigestTemplate:
    """``printf`` format strings: ``heading`` takes the run timestamp, and ``line`` takes a position and a title."""

    heading: str
    line: str


# User-facing message templates. The spaces before the line breaks are intentional.
ONE_HOUR_DIGEST = DigestTemplate(
    heading="[최근 1시간 인기 검색어] \n기준시간: %s \n", line="%2s.  %s"
)
TWO_HOUR_DIGEST = DigestTemplate(
    heading="[최근 2시간 내 인기 검색어 순위] \n%s \n", line="%s.  %s"
)
ALERT_TEXT = "Failure occurs"

_HEADING_LINES = 2
_LINE_NUMBER = r"\A *\d+\.  "


def format_line(
    position: Column, title: Column, template: DigestTemplate = ONE_HOUR_DIGEST
) -> Column:
    """Format one numbered line. A null title is rendered as an empty string."""
    return format_string(template.line, position, coalesce(title, lit("")))


def format_digest_body(
    titles: Column, template: DigestTemplate = ONE_HOUR_DIGEST
) -> Column:
    """Format an array of titles as numbered lines, with no trailing newline."""
    return array_join(
        transform(titles, lambda title, index: format_line(index + 1, title, template)),
        "\n",
    )


def render_digest(
    run_ts: Column, titles: Column, template: DigestTemplate = ONE_HOUR_DIGEST
) -> Column:
    """Render the digest for a run. If ``titles`` is empty, only the heading is returned."""
    return concat(
        format_string(template.heading, display_time(run_ts)),
        format_digest_body(titles, template),
    )


def parse_digest_titles(text: Column) -> Column:
    """Extract the titles from a digest's numbered lines. This is the inverse of :func:`render_digest`."""
    lines = split(text, "\n")
    numbered_lines = F.filter(
        lines, lambda line, index: (index >= _HEADING_LINES) & line.rlike(_LINE_NUMBER)
    )
    return transform(
        numbered_lines, lambda line: regexp_replace(line, _LINE_NUMBER, "")
    )
