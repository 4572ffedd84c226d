"""Test data builders and assertion helpers."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from html import escape
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ranktide import schemas

BASE_DATE = datetime(2023, 9, 2)


def at(time_str: str) -> datetime:
    """Parse ``HH:MM`` or ``HH:MM:SS`` as a datetime on ``BASE_DATE``."""
    return datetime.fromisoformat(f"{BASE_DATE:%Y-%m-%d} {time_str}")


def minutes(count: float) -> timedelta:
    return timedelta(minutes=count)


def create_df(spark, schema: str, rows):
    """Create a DataFrame from tuples, using Arrow so that no Python workers are needed."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_run_rows(
    run_ts: datetime, titles, feed: int = 1, delay: float = 3
) -> list[tuple]:
    """Build the history rows for one run, ranked in the given order and loaded ``delay`` minutes after ``run_ts``."""
    page_time = run_ts + timedelta(hours=9)
    hour_key = f"{run_ts:%Y-%m-%d_%H-00-00}"
    loaded_at = run_ts + minutes(delay)
    return [
        (feed, run_ts, page_time, rank, title, hour_key, loaded_at)
        for rank, title in enumerate(titles, start=1)
    ]


def create_history_df(spark, *runs):
    return create_df(spark, schemas.HISTORY, [row for run in runs for row in run])


def make_snapshot_file_row(
    file_id: int, run_ts: datetime, titles, feed: int = 1, delay: float = 3
) -> tuple:
    lines = [
        f"{run_ts + timedelta(hours=9)},{rank},{title}\n"
        for rank, title in enumerate(titles, start=1)
    ]
    path = f"input/topics/{run_ts:%Y-%m-%d_%H-%M-%S}.csv"
    return (
        file_id,
        feed,
        path,
        run_ts + minutes(delay),
        "time,rank,title\n" + "".join(lines),
    )


def make_page_html(run_ts: datetime, titles) -> str:
    page_time = run_ts + timedelta(hours=9)
    am_pm = "오전" if page_time.hour < 12 else "오후"
    caption = f"{page_time.year}년 {page_time.month}월 {page_time.day}일 토요일 {am_pm} {page_time.hour % 12 or 12}:{page_time:%M}"
    entries = (
        f'<li><b class="rank-num">{rank}</b><a class="rank-text">{escape(title)}</a></li>'
        for rank, title in enumerate(titles, start=1)
    )
    return f'<p class="caption">{caption}</p><ol>{"".join(entries)}</ol>'


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance of 1e-9."""

    def sort_key(row):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    actual = collect_rows(actual) if hasattr(actual, "collect") else list(actual)
    expected = list(expected)
    actual_counts, expected_counts = (
        Counter(sort_key(row)[0] for row in rows) for rows in (actual, expected)
    )
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}, absent: {list(expected_counts - actual_counts)[:3]}"
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


def assert_matches_sql(df, data_dir: str, query: str) -> int:
    """Assert that ``df`` matches DuckDB's columns, types and rows for ``query``, and return the row count."""
    with duckdb.connect() as conn:
        for table_name in schemas.INPUT_TABLES:
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        actual = conn.from_arrow(df.toArrow())
        expected = conn.sql(query)
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        rows = actual.fetchall()
        assert_same_rows(rows, expected.fetchall())
    return len(rows)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping_at(owner, method: str, call: int = 1):
    """Inject a ``SimulatedCrash`` just before the given call (1-based) of ``method`` and expect the block to raise it."""
    original = getattr(owner, method)
    remaining_calls = iter(range(1, call))

    def call_or_crash(*args, **kwargs):
        if next(remaining_calls, None) is None:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, call_or_crash), pytest.raises(SimulatedCrash):
        yield
