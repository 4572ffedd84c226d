"""Parse a page's Korean date caption, such as ``2024년 3월 2일 토요일 오후 3:10``, into a timestamp."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    struct,
    try_add,
    try_make_timestamp_ntz,
    when,
)

# The caption regex, the names of its capture groups, and the Korean AM marker.
CAPTION_PATTERN = r"\A(\d+)년 (\d+)월 (\d+)일 \D요일 (\D{2}) (\d+):(\d+)\z"
CAPTION_FIELDS = ("year", "month", "day", "meridiem", "hour", "minute")
MORNING = "오전"


def parse_caption_fields(caption: Column) -> Column:
    """Parse a caption into a struct of :data:`CAPTION_FIELDS`, all null if it does not match the pattern."""
    fields = []
    for group, name in enumerate(CAPTION_FIELDS, start=1):
        text = regexp_extract(caption, CAPTION_PATTERN, group)
        fields.append(
            (
                nullif(text, lit("")) if name == "meridiem" else text.try_cast("int")
            ).alias(name)
        )
    return struct(*fields)


def hour_of_day(meridiem: Column, hour: Column, fix_midnight: bool = True) -> Column:
    """Convert an hour from the 12-hour clock to the 24-hour clock.

    Legacy loaders stored ``오전 12:05`` (12:05 AM) as 12:05 PM; ``fix_midnight=False`` reproduces that.
    """
    is_am = meridiem == MORNING
    return (
        when(is_am & (hour == 12), 0 if fix_midnight else 12)
        .when(is_am | (hour == 12), hour)
        .otherwise(try_add(hour, lit(12)))
    )


def caption_to_timestamp(fields: Column, fix_midnight: bool = True) -> Column:
    """Build a timestamp from the output of :func:`parse_caption_fields`, or null if the date or time is invalid."""
    year = when(fields["year"].between(1, 9999), fields["year"])
    hour = hour_of_day(fields["meridiem"], fields["hour"], fix_midnight)
    return try_make_timestamp_ntz(
        year, fields["month"], fields["day"], hour, fields["minute"], lit(0)
    )
