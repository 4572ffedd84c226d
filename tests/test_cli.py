"""End-to-end CLI tests using real files, from page extraction to reporting."""

import pytest

from ranktide import cli, schemas
from ranktide.plans.expiry import daily_summary
from ranktide.sources.csv_reports import CsvReportStore
from ranktide.sources.outputs import Outputs
from tests.support import assert_same_rows, at, create_df, make_page_html, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Write sample pages and return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    rows = [
        (n, 7, at(time_str), 1, at(time_str), make_page_html(at(time_str), "ab"))
        for n, time_str in enumerate(["05:00", "05:10"])
    ]
    create_df(spark, schemas.RANKING_PAGES, rows).write.parquet(str(tmp_path / "pages"))
    return lambda command: cli.main(
        [
            arg.replace("@", f"{tmp_path}/")
            for arg in f"--warehouse @tables {command}".split()
        ]
    )


@pytest.mark.parametrize("arguments", [[], ["db.table"], ["db.table", "out", "more"]])
def test_report_rejects_wrong_argument_count(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.parse_arguments(["report", *arguments])
    assert exc_info.value.code == 2


def test_extract_load_and_report(run, tmp_path, capsys):
    run("extract @pages @landing @out")
    run("load @landing stepwise.history @out")
    run("upsert @landing stepwise.history")
    run("compact stepwise.history @removed")
    run("report stepwise.history @reports/2023-09-02_05-10-00")
    (report_path,) = tmp_path.glob("reports/2023-09-02_05-10-00/*.csv")
    assert [line.split(",")[2:] for line in report_path.read_text().splitlines()] == [
        ["position", "최근 1시간 인기 검색어", "출현비율(%)", "평균순위"],
        ["1", "a", "33.3", "1.0"],
        ["2", "b", "33.3", "2.0"],
    ]
    assert "33.3" in capsys.readouterr().out
    with pytest.raises(FileExistsError):
        run("report stepwise.history @reports/2023-09-02_05-10-00")
    with pytest.raises(ValueError, match="run id"):
        run("report stepwise.history @reports/latest")


@pytest.mark.parametrize("command", ["workflow", "watch-pages"])
def test_processing_pages_publishes_messages(run, folder, command):
    run(f"{command} @pages {command.replace('-', '_')}.history @out")
    assert sorted(collect_rows(Outputs(folder / "out").published(), "run_ts")) == [
        (at("05:00"),),
        (at("05:10"),),
    ]


@pytest.mark.parametrize(
    ("database", "layout"), [("watched", ""), ("watched_singly", "--file-per-run")]
)
def test_watch_files_builds_leaderboards_from_landing_directory(
    run, folder, database, layout
):
    run(f"extract @pages @landing @out {layout}")
    run(f"watch-files @landing {database}.history @out")
    run(f"load @landing {database}.history @out")
    run(f"backfill {database}.history @backfill")
    assert (
        Outputs(folder / "out").boards.read().count()
        == CsvReportStore(folder / "backfill").read().count()
        == 4
    )


def test_publishes_reports_from_directory(run, folder, tmp_path):
    for layout in ("output/recent_topics", "result/popular_topic"):
        report_path = tmp_path / f"reports/7/{layout}/2023-09-02_05-00-00/part-0.csv"
        report_path.parent.mkdir(parents=True)
        report_path.write_text("a,b,c\nNA,1,1\n")
    run("publish @reports @out")
    run("send-changed @reports @out")
    published = sorted(
        collect_rows(Outputs(folder / "out").published(), "kind", "text")
    )
    assert [(kind, text.splitlines()[2]) for kind, text in published] == [
        ("digest", " 1.  NA"),
        ("legacy", "1.  NA"),
    ]


def test_publish_accepts_report_and_backfill_output_and_rejects_other_paths(
    run, folder
):
    run("extract @pages @landing @out")
    run("load @landing written.history @out")
    run("report written.history @2023-09-02_05-10-00")
    run("publish @2023-09-02_05-10-00 @out")
    expected_text = (
        "[최근 1시간 인기 검색어] \n기준시간: 23/09/02 05:10:00 \n 1.  a\n 2.  b"
    )
    assert collect_rows(
        Outputs(folder / "out").published(), "feed_id", "key", "text"
    ) == [(7, None, expected_text)]
    run("report written.history @all/2023-09-02_05-10-00")
    run("publish @all @other")
    assert collect_rows(Outputs(folder / "other").published(), "text") == [
        (expected_text,)
    ]
    run("backfill written.history @backfill")
    run("publish @backfill @out")
    run("report written.history @2001-01-01_00-00-00")
    run("publish @2001-01-01_00-00-00 @out")
    assert sorted(collect_rows(Outputs(folder / "out").published(), "run_ts")) == [
        (at("05:00"),),
        (at("05:10"),),
    ]
    with pytest.raises(FileNotFoundError):
        run("publish @mistyped @out")
    for non_report_dir in "landing", "pages":
        with pytest.raises(ValueError, match="no leaderboard reports"):
            run(f"publish @{non_report_dir} @out")


def test_expire_summarizes_and_drops_old_partitions(run, spark, folder):
    run("workflow @pages aged.history @out")
    run("expire aged.history 2023-09-02_06-00-00 @summary")
    assert spark.table("aged.history").isEmpty()
    assert sorted(
        collect_rows(daily_summary(folder / "summary").read(), "title", "row_count")
    ) == [("a", 2), ("b", 2)]


def test_query_saves_result_as_parquet(run, spark, odd_dir, tmp_path):
    run(f"query consumer_lag {odd_dir} --save @lag")
    assert "pending" in spark.read.parquet(str(tmp_path / "lag")).columns


def test_legacy_single_feed_import_is_idempotent(run, spark, folder):
    hour = "2023-09-02_05-00-00"
    rows = [
        (at("14:12"), 1, "a", hour),
        (at("14:12"), 1, "a", hour),
        (None, 2, "b", hour),
    ]
    invalid_hours = [
        None,
        None,
        "",
        "2023-09-02_05-10-00",
        "2023-02-30_05-00-00",
        "2023-09-02_24-00-00",
    ]
    rows += [(at("14:12"), 1, "c", invalid_hour) for invalid_hour in invalid_hours]
    create_df(
        spark, "time timestamp_ntz, rank int, title string, hour string", rows
    ).createOrReplaceTempView("old")
    for _ in range(2):
        run("import-feed old 7 imported.history @out")
    imported = sorted(
        collect_rows(spark.table("imported.history"), "feed_id", "run_ts", "title")
    )
    assert imported == [
        (7, at("05:00"), "b"),
        (7, at("05:10"), "a"),
        (7, at("05:10"), "a"),
    ]
    assert_same_rows(
        collect_rows(Outputs(folder / "out").undated_rows.read(), "hour"),
        [(hour,) for hour in invalid_hours],
    )
