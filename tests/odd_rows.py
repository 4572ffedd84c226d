"""Edge-case rows for every input table. All data is synthetic, including the malformed texts and messages."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import minutes, make_page_html, make_run_rows

SINGLE_LINE_TITLES = [
    *"ABCDEFGH",
    *(
        "a",
        " a",
        "Ａ",
        "가",
        "\u1100\u1161",
        "🎉",
        "\ufb01n",
        "fin",
        "NA",
        "null",
        "007",
    ),
    *("a,b", 'say "hi"', '"', "\\", '\\"', "<&>", "#1", "100%s", "long " * 300),
]
STORED_TITLES = [*SINGLE_LINE_TITLES, "", "two\nlines", "carriage\r\nreturn", None]

# The runs span the main query's hour, a year boundary, and the spring DST gap in Los Angeles.
START_TIMES = (
    datetime(2024, 2, 29, 23),
    datetime(2023, 12, 31, 23),
    datetime(2024, 3, 10, 1, 30),
)
FEED_IDS = range(101, 110)


def write_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables from ``source_dir`` to ``target_dir``, appending the edge-case rows."""
    history_builders = topic_history, single_feed_history
    for build_rows in (
        feeds,
        *history_builders,
        snapshot_files,
        ranking_pages,
        result_files,
        message_log,
        consumer_commits,
    ):
        table = pq.read_table(source_dir / f"{build_rows.__name__}.parquet")
        edge_case_rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in build_rows(random.Random(5))
        ]
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows, table.schema)]
        )
        pq.write_table(combined, target_dir / f"{build_rows.__name__}.parquet")


def runs(rng):
    """Yield ``(feed, run_ts)`` pairs on a 10-minute schedule, with gaps and sub-minute bursts."""
    for feed in FEED_IDS:
        for step in range(16):
            run_ts = START_TIMES[feed % 3] + minutes(10 * step + 200 * (step > 13))
            if rng.random() < 0.85:
                yield feed, run_ts
            if rng.random() < 0.2:
                yield from (
                    (feed, run_ts + timedelta(seconds=second)) for second in (7, 31, 59)
                )


def feeds(rng):
    return [
        (feed, "https://example.org", rng.choice(["east", "*", "unknown", None]), None)
        for feed in FEED_IDS[1:]
    ]


def topic_history(rng):
    titles = []
    for feed, run_ts in runs(rng):
        if rng.random() < 0.5 or not titles:
            titles = rng.choices(
                STORED_TITLES, k=rng.choice([1, 9, 10, 10, 10, 25, 70])
            )
        page_time = run_ts.replace(second=0) + timedelta(
            hours=rng.choice([9, 9, 9, 9, 8.5, 21, -2])
        )
        partition_ts = run_ts + timedelta(hours=rng.choice([0] * 12 + [-1, 1, 5]))
        for delay in rng.choices(
            [3, 3, 4, 30, 30.5, 63, 200, -45], k=rng.choice([1, 1, 1, 2, 3])
        ):
            for rank, title in enumerate(titles, start=1):
                rank = rng.choice([rank] * 12 + [None, 1, 0, -3, 999])
                row_page_time = rng.choice([page_time] * 15 + [None])
                yield feed, run_ts, row_page_time, rank, title, f"{partition_ts:%Y-%m-%d_%H-00-00}", run_ts + minutes(
                    delay
                )
    for step in range(8):
        yield from make_run_rows(START_TIMES[0] + minutes(10 * step), [None], feed=110)
        for feed in (111, 112):
            yield from make_run_rows(
                START_TIMES[0] + minutes(10 * step),
                [f"wide {n}" for n in range(140)][: 140 - step],
                feed,
            )


def single_feed_history(rng):
    invalid_hours = [
        None,
        "",
        "2024-02-30_05-00-00",
        "2024-03-01_24-00-00",
        "2024-03-01_05-10-00",
        "2024-03-01 05:00:00",
    ]
    for feed, _, page_time, rank, title, hour, _ in topic_history(rng):
        yield feed, page_time, rank, title, rng.choice([hour] * 50 + invalid_hours)


def snapshot_files(rng):
    ids = count(10**6)
    malformed_lines = ["", " ", "time,rank,title", "NaT,x,", ",,b,c"]
    malformed_lines += ["2024-02-30 10:00:00,2147483648,a", "2024-03-01 10:00,1.0"]
    for feed, run_ts in runs(rng):
        run_ts += minutes(rng.choice([0, 120]))
        for _ in range(rng.choice([1, 1, 2, 3])):
            titles = rng.choices(SINGLE_LINE_TITLES, k=rng.choice([0, 3, 10, 10, 65]))
            lines = [
                _format_csv_line(run_ts + timedelta(hours=9), rank, title)
                for rank, title in enumerate(titles, start=1)
            ]
            lines += rng.sample(malformed_lines, rng.choice([0, 0, 2]))
            text = rng.choice(["\n", "\r\n"]).join(
                [rng.choice(["time,rank,title", "\ufeffx", ""]), *lines, ""]
            )
            name = rng.choice(
                [f"{run_ts:%Y-%m-%d_%H-%M-%S}.csv"] * 9
                + ["2024-02-30_00-00-00.csv", "a.csv.tmp"]
            )
            arrived_at = run_ts + minutes(rng.choice([2, 2, 2, 45]))
            yield next(ids), feed, f"input/topics/{name}", arrived_at, rng.choice(
                [text] * 9 + [None, ""]
            )


def ranking_pages(rng):
    ids = count(10**6)
    corruptions = [
        ("년", " 년"),
        (">1<", ">첫째<"),
        ("rank-text", "rank-texts"),
        ("월 ", "월 9"),
    ]
    for feed, run_ts in runs(rng):
        for attempt in rng.choice([[1], [1], [1, 2], [1, 2, 2, 2]]):
            html = make_page_html(
                run_ts,
                rng.choices(
                    [*SINGLE_LINE_TITLES, ""], k=rng.choice([0, 4, 10, 10, 70])
                ),
            )
            html = rng.choice(
                [html, html, html, html.replace(*rng.choice(corruptions)), None]
            )
            yield next(ids), feed, run_ts, attempt, run_ts + minutes(
                rng.choice([1, 1, 6, 35])
            ), html


def result_files(rng):
    ids = count(10**6)
    titles = []
    for feed, run_ts in runs(rng):
        for folder in rng.choices(
            ["output/recent_topics", "result/popular_topic", "x/output/recent_topics"],
            k=3,
        ):
            if rng.random() < 0.3:
                titles = rng.choices(
                    [*SINGLE_LINE_TITLES, ""], k=rng.choice([0, 1, 10, 101])
                )
            lines = [
                _format_csv_line(
                    title, rng.choice(["7", "116.7", "", "x"]), rng.choice(["2.5", ""])
                )
                for title in titles
            ]
            text = rng.choice(["\n", "\r\n", "\n\n"]).join(["a,b,c", *lines])
            name = rng.choice(
                ["part-0.csv"] * 6 + ["_SUCCESS", "_temporary/0/part-0.csv"]
            )
            path = f"{folder}/{run_ts:%Y-%m-%d_%H-%M-%S}/{name}"
            yield next(ids), feed, path, run_ts + minutes(
                rng.choice([4, 4, 4, 50])
            ), rng.choice([text] * 9 + [None])


def message_log(rng):
    offsets = count(3000, 37)
    invalid_payloads = [None, b"", b"\xff", b"{}", b"[]", b"null", b'{"te']
    invalid_payloads += [b'{"text": "a"}', b'{"text": 1, "output_path": null}']
    alert = b'{"output_path":null , "text":"Failure occurs"}'
    for feed, run_ts in runs(rng):
        for _ in range(rng.choice([1, 2, 3])):
            lines = [
                f"{n:2}.  {title}"
                for n, title in enumerate(
                    rng.choices([*SINGLE_LINE_TITLES, "", "1.  x"], k=4)
                )
            ]
            path = rng.choice(
                [f"output/recent_topics/{run_ts:%Y-%m-%d_%H-%M-%S}"] * 5
                + ["elsewhere", ""]
            )
            envelope = {
                "text": "\n".join(["1.  heading", "time", *lines, "footer"]),
                "output_path": path,
            }
            digest = json.dumps(envelope, ensure_ascii=rng.random() < 0.5).encode()
            value = rng.choice(
                [
                    digest,
                    digest,
                    alert,
                    alert,
                    alert + b" x",
                    rng.choice(invalid_payloads),
                ]
            )
            topic = rng.choice(["recent_topics"] * 8 + ["kakao_alarm", "other"])
            source_feed = rng.choice([feed] * 9 + [None])
            record = (
                topic,
                rng.choice([50, 51, 52]),
                next(offsets),
                run_ts + minutes(rng.choice([5, 40])),
                source_feed,
            )
            yield from [(*record, None, value)] * rng.choice([1, 1, 2])


def consumer_commits(rng):
    commits = [(50, 9000, 0), (50, 5000, 1), (51, 4096, 0), (51, 10**9, 0)]
    for commit_id, (partition, offset, minute) in enumerate(commits, start=10**6):
        yield commit_id, "kakao_message_server", "recent_topics", partition, offset, START_TIMES[
            0
        ] + minutes(
            minute
        )


def _format_csv_line(*fields) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()
