"""Run ranktide's jobs from the command line.

TABLE is the history table, given as database.table. If it is not in the catalog, it is looked up or created under
--warehouse. PAGES is a Parquet table. FILES and REPORTS are Parquet tables if their path ends in .parquet. Otherwise
they are folders, either as written by extract, report or backfill, or with one folder per feed and one file per run.
"""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ranktide import schemas
from ranktide.functions.times import HOUR_KEY_FORMAT
from ranktide.plans import expiry, loading, maintenance, publishing, reporting, workflow
from ranktide.queries.catalog import all_queries
from ranktide.session import build_session
from ranktide.sources import broker, csv_reports, feed_folders
from ranktide.sources.csv_snapshots import CsvSnapshotStore
from ranktide.sources.folders import SharedPath
from ranktide.sources.history import CatalogHistoryTable
from ranktide.sources.outputs import Outputs
from ranktide.sources.workspace import create_empty_df
from ranktide.streaming.delivery import DeliveryJob, make_text_sender
from ranktide.streaming.loading import (
    LeaderboardJob,
    PagesToMessagesJob,
    CsvSnapshotLeaderboardJob,
)

_OPTIONS = {
    "--plain": {"action": "store_true", "help": "write the CSV files without gzip"},
    "feed_id": {"metavar": "FEED_ID", "type": int},
    "--sender": {
        "metavar": "MODULE:FUNCTION",
        "type": resolve_name,
        "help": "returns a function that sends one text",
    },
    "--replace": {
        "action": "store_true",
        "help": "set an existing output aside instead of failing",
    },
    "--file-per-run": {
        "action": "store_true",
        "help": "the landing folder has <feed>/input/topics/<run id>.csv",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": 'keep running, e.g. every "10 minutes"; by default stop when idle',
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the result there as Parquet instead of showing its first rows",
    },
}


class Commands:
    """CLI command handlers. Each method's docstring is used as that command's help text."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args

    def extract(self) -> None:
        """Extract each run's ranking from the stored pages and write it as CSV."""
        landing = self._path(self.args.landing)
        file_per_run = self.args.file_per_run
        loading.extract_snapshot_files(
            self._pages(), landing, self._outputs(), file_per_run=file_per_run
        )

    def load(self) -> None:
        """Append landed runs that are not yet in the history table."""
        loading.load_files(self._files(), self._history(create=True), self._outputs())

    def import_feed(self) -> None:
        """Take over a catalog table (time, rank, title, hour) as the history of one feed."""
        legacy_rows = self.spark.table(self.args.old_table).withColumn(
            "feed_id", lit(self.args.feed_id)
        )
        loading.import_single_feeds(
            legacy_rows, self._history(create=True), self._outputs()
        )

    def report(self) -> None:
        """Write and show each feed's leaderboard as of the run id at the end of the OUTPUT path."""
        table = self._history().readable_name()
        leaderboard = reporting.report_recent_trends(
            self.spark, table, self.args.output, replace=self.args.replace
        )
        leaderboard.orderBy("feed_id", "position").show()

    def backfill(self) -> None:
        """Write the leaderboard for every run in the history table."""
        history = self._history().read()
        output = self._path(self.args.output)
        reporting.backfill_boards(
            history, output, replace=self.args.replace, compress=not self.args.plain
        )

    def workflow(self) -> None:
        """Extract, load, rank and publish, producing one message per run in the stored pages."""
        workflow.process_pages(
            self._pages(), self._history(create=True), self._outputs()
        )

    def resume(self) -> None:
        """Load the backlog of pending files, then rank and publish only those runs."""
        workflow.resume_pending_runs(
            self._files(), self._history(create=True), self._outputs()
        )

    def publish(self) -> None:
        """Publish the digest of each stored report."""
        reports = self._path(self.args.reports)
        if _is_parquet_path(reports) or feed_folders.has_feed_folders(reports):
            publishing.publish_digests(self._reports(), self._outputs())
        else:
            publishing.publish_written_reports(reports, self._outputs())

    def send_changed(self) -> None:
        """Publish each feed's latest two-hour report if its titles have changed."""
        publishing.publish_changed_digests(self._reports(), self._outputs())

    def upsert(self) -> None:
        """Replace each run's rows in the history table with those from its latest file."""
        maintenance.replace_recrawled_runs(self._files(), self._history())

    def compact(self) -> None:
        """Deduplicate the history table and log the removed rows in OUTPUT."""
        maintenance.compact_history(
            self._history(), maintenance.removed_rows_log(self._path(self.args.output))
        )

    def expire(self) -> None:
        """Roll up the hours before CUTOFF into the daily summary in OUTPUT and delete them from the history table."""
        cutoff = csv_reports.parse_run_time(self.args.cutoff).strftime(HOUR_KEY_FORMAT)
        expiry.expire_history(
            self._history(), expiry.daily_summary(self._path(self.args.output)), cutoff
        )

    def watch_files(self) -> None:
        """Load each file that arrives in the landing folder and write its leaderboard."""
        landing = self._path(self.args.landing)
        output = self._path(self.args.output)
        if self.args.file_per_run or feed_folders.has_feed_folders(landing):
            job = LeaderboardJob(output, self._history(create=True))
            files = feed_folders.read_files(landing, "arrived_at", streaming=True)
        else:
            job = CsvSnapshotLeaderboardJob(output, self._history(create=True))
            files = CsvSnapshotStore(landing).read_stream()
        job.start(files, **self._trigger()).awaitTermination()

    def watch_pages(self) -> None:
        """Run the full workflow on each incoming Parquet file of pages."""
        job = PagesToMessagesJob(
            self._path(self.args.output), self._history(create=True)
        )
        pages = self.spark.readStream.schema(schemas.RANKING_PAGES).parquet(
            self.args.pages
        )
        job.start(pages, **self._trigger()).awaitTermination()

    def relay(self) -> None:
        """Forward the outbox under OUTPUT to Kafka."""
        options = {"kafka.bootstrap.servers": self.args.servers}
        broker.relay_outbox(
            self._outputs(), options, **self._trigger()
        ).awaitTermination()

    def deliver(self) -> None:
        """Deliver messages from the Kafka topic to a chat sender, or to a table under OUTPUT if none is given."""
        sender = make_text_sender(self.args.sender) if self.args.sender else None
        job = DeliveryJob(
            self._path(self.args.output),
            create_empty_df(self.spark, schemas.CONSUMER_COMMITS),
            sender,
        )
        job.start(
            broker.subscribe(self.spark, self.args.servers), **self._trigger()
        ).awaitTermination()

    def query(self) -> None:
        """Run a named query over the Parquet tables in DATA_DIR."""
        result = all_queries()[self.args.name](self.spark, self.args.data_dir)
        if self.args.save:
            result.write.parquet(self.args.save)
        else:
            result.show()

    def _path(self, path: str) -> SharedPath:
        return SharedPath(self.spark, path)

    def _outputs(self) -> Outputs:
        return Outputs(self._path(self.args.output))

    def _history(self, create: bool = False) -> CatalogHistoryTable:
        warehouse = self.args.warehouse or self.spark.conf.get(
            "spark.sql.warehouse.dir"
        )
        return CatalogHistoryTable.open(self.args.table, self._path(warehouse), create)

    def _pages(self) -> DataFrame:
        return self.spark.read.schema(schemas.RANKING_PAGES).parquet(self.args.pages)

    def _files(self) -> DataFrame:
        files = self._path(self.args.files)
        if _is_parquet_path(files):
            return self.spark.read.schema(schemas.SNAPSHOT_FILES).parquet(str(files))
        return loading.read_landing(files)

    def _reports(self) -> DataFrame:
        reports = self._path(self.args.reports)
        if _is_parquet_path(reports):
            return self.spark.read.schema(schemas.RESULT_FILES).parquet(str(reports))
        return feed_folders.read_files(reports, "written_at")

    def _trigger(self) -> dict[str, str]:
        return {"processingTime": self.args.every} if self.args.every else {}


def _is_parquet_path(path: SharedPath) -> bool:
    return path.name.endswith(".parquet")


_ARGUMENTS: dict[Callable[[Commands], None], tuple[str, ...]] = {
    Commands.extract: ("pages", "landing", "output", "--file-per-run"),
    Commands.load: ("files", "table", "output"),
    Commands.import_feed: ("old_table", "feed_id", "table", "output"),
    Commands.report: ("table", "output", "--replace"),
    Commands.backfill: ("table", "output", "--replace", "--plain"),
    Commands.workflow: ("pages", "table", "output"),
    Commands.resume: ("files", "table", "output"),
    Commands.publish: ("reports", "output"),
    Commands.send_changed: ("reports", "output"),
    Commands.upsert: ("files", "table"),
    Commands.compact: ("table", "output"),
    Commands.expire: ("table", "cutoff", "output"),
    Commands.watch_files: ("landing", "table", "output", "--file-per-run", "--every"),
    Commands.watch_pages: ("pages", "table", "output", "--every"),
    Commands.relay: ("output", "servers", "--every"),
    Commands.deliver: ("servers", "output", "--sender", "--every"),
    Commands.query: ("name", "data_dir", "--save"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the command line. Missing or extra arguments exit the process before Spark starts."""
    parser = argparse.ArgumentParser(prog="ranktide", description=__doc__)
    parser.add_argument(
        "--warehouse", metavar="FOLDER", help="default: spark.sql.warehouse.dir"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    argument_options = _OPTIONS | {
        "name": {
            "metavar": "NAME",
            "choices": sorted(all_queries()),
            "help": "%(choices)s",
        }
    }
    for method, arguments in _ARGUMENTS.items():
        help_text = method.__doc__
        subparser = subparsers.add_parser(
            method.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(run=method)
        for argument in arguments:
            subparser.add_argument(
                argument,
                **argument_options.get(argument, {"metavar": argument.upper()})
            )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, reusing the active Spark session if there is one."""
    args = parse_arguments(argv)
    args.run(Commands(SparkSession.getActiveSession() or build_session(), args))
