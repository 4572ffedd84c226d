"""Pure Python reference implementations of page parsing and leaderboards, written for clarity and independent of the library."""

import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser

CAPTION_PATTERN = re.compile(
    r"([0-9]+)년 ([0-9]+)월 ([0-9]+)일 [^0-9]요일 ([^0-9]{2}) ([0-9]+):([0-9]+)"
)


class _ElementParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.all, self.open = [], []

    def handle_starttag(self, tag, attrs):
        element = {
            "tag": tag,
            "classes": (dict(reversed(attrs)).get("class") or "").split(),
            "text": "",
        }
        self.all.append(element)
        self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element["tag"] == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        if not self.open or self.open[-1]["tag"] not in ("script", "style"):
            for element in self.open:
                element["text"] += data


def extract_page_texts(html: str | None) -> tuple[str | None, list[str], list[str]]:
    """Extract the caption, rank texts and title texts from a page's HTML."""
    parser = _ElementParser()
    parser.feed(html or "")
    captions, ranks, titles = (
        [
            re.sub("[ \t\n\r\f\v\xa0]+", " ", e["text"]).strip(" ")
            for e in parser.all
            if css_class in e["classes"]
        ]
        for css_class in ("caption", "rank-num", "rank-text")
    )
    return next(iter(captions), None), ranks, titles


def parse_caption_parts(caption: str | None) -> tuple:
    match = CAPTION_PATTERN.fullmatch(caption or "")
    return (
        tuple(int(part) if part.isdigit() else part for part in match.groups())
        if match
        else (None,) * 6
    )


def hour_of_day(
    am_pm: str | None, hour: int | None, fix_midnight: bool = True
) -> int | None:
    if hour == 12:
        return 0 if am_pm == "오전" and fix_midnight else 12
    return hour if am_pm in ("오전", None) else hour + 12


def parse_caption_time(
    caption: str | None, fix_midnight: bool = True
) -> datetime | None:
    year, month, day, am_pm, hour, minute = parse_caption_parts(caption)
    try:
        return datetime(
            year, month, day, hour_of_day(am_pm, hour, fix_midnight), minute
        )
    except (TypeError, ValueError):
        return None


def integer(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def parse_capture(page: dict) -> dict:
    """Parse a ``ranking_pages`` row, adding its extracted texts, ``entries`` and rejection ``reason`` (None if valid)."""
    caption, ranks, titles = extract_page_texts(page["html"])
    page_time = parse_caption_time(caption)
    entries = [
        (page_time, integer(rank), title or None)
        for rank, title in zip(ranks, titles, strict=False)
    ]
    failure_checks = {
        "no_page": page["html"] is None,
        "bad_caption": page_time is None,
        "bad_rank": None in map(integer, ranks),
        "no_entries": not entries,
    }
    reason = next((name for name, failed in failure_checks.items() if failed), None)
    return page | {
        "caption": caption,
        "ranks": ranks,
        "titles": titles,
        "entries": entries,
        "reason": reason,
    }


def compute_board(
    entries_by_run: dict[datetime, list[tuple]], run_ts: datetime
) -> list[tuple]:
    """Return ranked ``(title, appearance_pct, avg_rank)`` rows for one feed. Every entry must have a time and a rank."""
    window_start = run_ts.replace(minute=0, second=0) - timedelta(hours=1)
    window_entries = [
        entry
        for ts, entries in entries_by_run.items()
        if window_start <= ts <= run_ts
        for entry in entries
    ]
    ranks_by_title = defaultdict(list)
    for _, rank, title in sorted(
        window_entries,
        key=lambda e: (datetime.max - e[0], e[1], e[2] is not None, e[2] or ""),
    )[:60]:
        ranks_by_title[title].append(rank)
    rows = [
        (
            title,
            _divide_to_tenths(100 * len(ranks) * (title is not None), 6),
            _divide_to_tenths(sum(ranks), len(ranks)),
        )
        for title, ranks in ranks_by_title.items()
    ]
    return sorted(rows, key=lambda row: (-row[1], row[2], row[0] or ""))[:10]


def build_message(
    entries_by_run: dict[datetime, list[tuple]], run_ts: datetime
) -> tuple[str, str]:
    """Return the digest text and output path for a run's leaderboard."""
    lines = [
        f"{position:2}.  {row[0] or ''}"
        for position, row in enumerate(compute_board(entries_by_run, run_ts), start=1)
    ]
    heading = f"[최근 1시간 인기 검색어] \n기준시간: {run_ts:%y/%m/%d %H:%M:%S} \n"
    return (
        heading + "\n".join(lines),
        f"output/recent_topics/{run_ts:%Y-%m-%d_%H-%M-%S}",
    )


def _divide_to_tenths(numerator: int, denominator: int) -> float:
    return float(
        (Decimal(numerator) / denominator).quantize(Decimal("0.1"), ROUND_HALF_UP)
    )
