"""Round-trip and crash recovery tests for tables, files and folders."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql.functions import lit, timestamp_seconds, upper

from ranktide import schemas
from ranktide.operators import boards, messages
from ranktide.sources import broker, csv_reports, feed_folders, hourly_table, workspace
from ranktide.sources.batch_log import BatchLog, VersionedTable
from ranktide.sources.folders import SharedPath
from ranktide.sources.history import CatalogHistoryTable, HistoryTable
from ranktide.sources.outputs import Outputs
from tests.odd_rows import STORED_TITLES
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    create_history_df,
    collect_rows,
    make_run_rows,
    stopping_at,
)

THREE_HOURLY_RUNS = [
    make_run_rows(at(time), "ab") for time in ("04:00", "05:00", "06:00")
]


def test_csv_round_trip_preserves_titles(spark, folder):
    rows = [(title, index) for index, title in enumerate(STORED_TITLES)]
    assert_same_rows(
        csv_reports.write_csv(
            create_df(spark, "title string, n int", rows), folder / "out", ["n"]
        ),
        rows,
    )


def test_write_csv_overwrites_only_with_replace_and_keeps_backup(
    spark, folder, tmp_path
):
    csv_reports.write_csv(spark.range(1), folder / "out", ["id"])
    with pytest.raises(FileExistsError):
        csv_reports.write_csv(spark.range(2), folder / "out", ["id"])
    assert (
        csv_reports.write_csv(
            spark.range(3), folder / "out", ["id"], replace=True
        ).count()
        == 3
    )
    assert sorted(path.name[:13] for path in tmp_path.iterdir()) == [
        "_replaced-out",
        "out",
    ]


def test_report_store_writes_sorted_csv_with_header_and_supports_lookup(
    spark, folder, tmp_path
):
    history_df = create_history_df(
        spark, make_run_rows(at("05:00"), "ba"), make_run_rows(at("05:00"), "c", feed=2)
    )
    store = csv_reports.CsvReportStore(folder)
    store.add(boards.collect_boards_per_run(boards.boards_for_all_runs(history_df)))
    (csv_path,) = tmp_path.glob("hour_key=2023-09-02_05-00-00/*.csv")
    assert [line.split(",")[:6] for line in csv_path.read_text().splitlines()] == [
        [
            "feed_id",
            "run_id",
            "position",
            "최근 1시간 인기 검색어",
            "출현비율(%)",
            "평균순위",
        ],
        ["1", "2023-09-02_05-00-00", "1", "b", "16.7", "1.0"],
        ["1", "2023-09-02_05-00-00", "2", "a", "16.7", "2.0"],
        ["2", "2023-09-02_05-00-00", "1", "c", "16.7", "1.0"],
    ]
    assert collect_rows(
        store.find(2, "output/recent_topics/2023-09-02_05-00-00"), "title"
    ) == [("c",)]


def test_feed_folders_round_trip(spark, folder):
    rows = [(1, "input/topics/a (1).csv", "가\r\n"), (-2, "100%+.csv", "x")]
    root = folder / "새 landing (1)"
    for _ in range(2):
        feed_folders.write_files(
            create_df(
                spark, "feed_id bigint, file_path string, file_text string", rows
            ),
            root,
        )
    files_df = feed_folders.read_files(root, "arrived_at")
    assert files_df.dtypes == create_df(spark, schemas.SNAPSHOT_FILES, []).dtypes
    assert_same_rows(collect_rows(files_df, "feed_id", "file_path", "file_text"), rows)


def test_append_does_not_publish_uncommitted_files_from_killed_job(spark, folder):
    history_df = create_history_df(spark, *THREE_HOURLY_RUNS)
    HistoryTable(folder / "_temporary/0/task_202309020000_0001_m_000000").append(
        history_df
    )
    HistoryTable(folder).append_new(history_df)
    assert_same_rows(HistoryTable(folder).read(), collect_rows(history_df))


@pytest.mark.parametrize("move", [1, 2, 3, 5])
def test_interrupted_rewrite_has_no_effect_or_is_completed_by_next_writer(
    spark, folder, move
):
    table = HistoryTable(folder)
    table.append(create_history_df(spark, *THREE_HOURLY_RUNS))
    with stopping_at(SharedPath, "move_to", move):
        table.rewrite(lambda df: df.withColumn("title", upper("title")))
    HistoryTable(folder).append(
        create_history_df(spark, make_run_rows(at("06:10"), "c"))
    )
    titles = "ababab" if move == 1 else "ABABAB"
    assert_same_rows(
        collect_rows(table.read(), "title"), [(title,) for title in titles + "c"]
    )


@pytest.mark.parametrize("move", [2, 3, 5])
def test_read_during_partition_swap_returns_all_rows_or_raises(spark, folder, move):
    table = CatalogHistoryTable.open(f"swapped{move}.history", folder)
    table.append(create_history_df(spark, *THREE_HOURLY_RUNS))
    with stopping_at(SharedPath, "move_to", move):
        table.rewrite(lambda df: df.withColumn("title", upper("title")))
    reopened = CatalogHistoryTable.open(table.name, folder)
    assert_same_rows(
        collect_rows(reopened.read(), "title"), [(title,) for title in "ABABAB"]
    )
    assert_same_rows(
        collect_rows(reopened.read(["2023-09-02_04-00-00"]), "title"), [("A",), ("B",)]
    )
    with pytest.raises(RuntimeError, match="unfinished"):
        reopened.readable_name()
    reopened.append(create_history_df(spark, make_run_rows(at("04:10"), "c")))
    assert spark.table(reopened.readable_name()).count() == 7


def test_rewrite_can_empty_partition_but_cannot_overwrite_unread_partition(
    spark, folder
):
    table = HistoryTable(folder)
    table.append(create_history_df(spark, *THREE_HOURLY_RUNS))
    with pytest.raises(ValueError, match="has not read"):
        table.rewrite(
            lambda df: create_history_df(spark, THREE_HOURLY_RUNS[0][:1]),
            ["2023-09-02_05-00-00"],
        )
    table.rewrite(lambda df: df.limit(0), ["2023-09-02_05-00-00"])
    assert_same_rows(table.read(), THREE_HOURLY_RUNS[0] + THREE_HOURLY_RUNS[2])


def test_imported_run_is_found_regardless_of_partition(spark, folder):
    table = HistoryTable(folder)
    run_df = create_history_df(spark, THREE_HOURLY_RUNS[0])
    table.import_rows(run_df.withColumn("hour_key", lit("2023/09/02 04:00")))
    assert table.missing(run_df).isEmpty()


def test_hours_of_returns_none_above_partition_limit(spark):
    history_df = create_history_df(spark, *THREE_HOURLY_RUNS)
    assert len(hourly_table.hours_of(history_df)) == 3
    with mock.patch.object(hourly_table, "MAX_NAMED_HOURS", 2):
        assert hourly_table.hours_of(history_df) is None


def test_catalog_table_is_external_and_reopens_after_drop(spark, folder):
    warehouse = folder / "it's here"
    CatalogHistoryTable.open("kept.history", warehouse).append(
        create_history_df(spark, *THREE_HOURLY_RUNS)
    )
    assert spark.catalog.getTable("kept.history").tableType == "EXTERNAL"
    assert spark.sql("SHOW PARTITIONS kept.history").count() == 3
    spark.sql("DROP TABLE kept.history")
    assert (
        CatalogHistoryTable.open("kept.history", warehouse, create=False).read().count()
        == 6
    )
    assert HistoryTable(warehouse / "kept.db" / "history").read().count() == 6


def test_write_registers_only_affected_partitions(spark, folder):
    def get_registered_hours():
        return [
            row[0][-8:-6]
            for row in spark.sql("SHOW PARTITIONS frugal.history").collect()
        ]

    HistoryTable(CatalogHistoryTable.open("frugal.history", folder).location).append(
        create_history_df(spark, THREE_HOURLY_RUNS[0])
    )
    table = CatalogHistoryTable.open("frugal.history", folder)
    with mock.patch.object(
        type(spark.catalog), "recoverPartitions", side_effect=AssertionError
    ):
        table.append_new(create_history_df(spark, THREE_HOURLY_RUNS[1]))
        table.rewrite(
            lambda df: create_history_df(spark, THREE_HOURLY_RUNS[2]),
            ["2023-09-02_06-00-00"],
        )
    assert (
        get_registered_hours() == ["05", "06"] and spark.table(table.name).count() == 4
    )
    table.detach("2023-09-02_06-00-00", folder / "detached")
    assert (
        get_registered_hours() == ["06"]
        and spark.read.orc(str(folder / "detached")).count() == 4
    )


def test_catalog_table_rejects_invalid_names_and_incompatible_or_missing_tables(
    spark, folder
):
    spark.sql("CREATE TABLE default.other (id int) USING PARQUET")
    for name in ("default.other", "history", "a.b; DROP TABLE c"):
        with pytest.raises(ValueError):
            CatalogHistoryTable.open(name, folder)
    with pytest.raises(FileNotFoundError):
        CatalogHistoryTable.open("mistyped.history", folder, create=False)


def test_batch_log_is_idempotent_and_ignores_uncommitted_batches(spark, folder):
    log = BatchLog(folder, "id bigint")
    with stopping_at(SharedPath, "write_text"):
        log.append(0, spark.range(5))
    assert log.read().count() == 0
    for batch_id in (0, 0, 1):
        log.append(batch_id, spark.range(2))
    assert (log.read().count(), log.read(through=0).count()) == (4, 2)


def test_versioned_table_removes_only_versions_written_by_same_instance(
    spark, folder, tmp_path
):
    VersionedTable(folder, "id bigint").replace(0, spark.range(1))
    table = VersionedTable(folder, "id bigint")
    for batch_id in (1, 2, 10, 3):
        table.replace(batch_id, spark.range(batch_id), note=str(batch_id))
    assert (table.version(), table.read().count(), table.notes()["note"]) == (
        10,
        10,
        "10",
    )
    assert sorted(
        int(path.name.split("-")[1]) for path in tmp_path.glob("batch-*")
    ) == [0, 2, 10]


def test_intermediate_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with workspace.scratch_folder(spark, "test") as scratch:
        (file,) = workspace.materialize(
            spark.range(1).coalesce(1), scratch
        ).inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in file
    assert not scratch.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]", "local[2]"])
def test_checkpoint_dir_is_required_except_in_local_mode(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    if master == "local[2]":
        assert Path(str(workspace.new_temp_folder(session, "test"))).parent.is_dir()
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.new_temp_folder(session, "test")


def test_outbox_relay_forwards_each_record_once_in_broker_schema(spark, folder):
    outputs = Outputs(folder / "out")
    topic_path = str(folder / "topic")
    for feed in (7, 8):
        failed_runs_df = create_df(
            spark,
            "feed_id bigint, run_ts timestamp_ntz, source_id bigint",
            [(feed, at("05:00"), 1)],
        )
        outputs.outbox.append_new(messages.build_alert_records(failed_runs_df))
        broker.relay_outbox(
            outputs, {"path": topic_path}, sink="parquet"
        ).awaitTermination()
    broker_metadata = {
        "partition": lit(0),
        "offset": lit(5).cast("bigint"),
        "timestamp": timestamp_seconds(lit(0)),
    }
    log_df = broker.from_broker_records(
        spark.read.parquet(topic_path).withColumns(broker_metadata)
    )
    assert log_df.dtypes == create_df(spark, schemas.MESSAGE_LOG, []).dtypes
    received = collect_rows(
        messages.decode_records(log_df), "feed_id", "msg_key", "route"
    )
    assert_same_rows(received, [(7, None, "alert"), (8, None, "alert")])
