"""Change detection that publishes a digest only when a feed's titles have changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ranktide.functions.digests import ONE_HOUR_DIGEST
from ranktide.operators import messages, reports
from ranktide.operators.skew import with_running_aggregate
from ranktide.sources.batch_log import VersionedTable
from ranktide.sources.folders import SharedPath
from ranktide.sources.outputs import Outputs
from ranktide.sources.workspace import materialize
from ranktide.streaming.job import StreamJob

_LAST_SEEN_SCHEMA = "feed_id bigint, run_ts timestamp_ntz, titles array<string>"


class ChangedDigestsJob(StreamJob):
    """Reads a stream of ``result_files`` and publishes, as plain text, the reports whose titles have changed.

    A report is accepted only if its run is later than all runs previously reported for its feed. The state holds
    each feed's latest accepted run and its titles.
    """

    def __init__(self, folder: SharedPath):
        super().__init__(folder)
        self.outputs = Outputs(folder)
        self.last_seen = VersionedTable(folder / "last_seen", _LAST_SEEN_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Reports from the state have a null written_at, so they sort before all reports in the batch.
        all_reports = reports.with_titles(reports.find_reports(batch)).unionByName(
            self.last_seen.read(), allowMissingColumns=True
        )
        ordered = with_running_aggregate(
            all_reports,
            "newest",
            F.max,
            col("run_ts"),
            keys=["feed_id"],
            order=reports.WRITE_ORDER,
        )
        is_newer = col("newest").isNull() | (col("run_ts") > col("newest"))
        columns = ("feed_id", "run_ts", "titles", col("file_id").alias("source_id"))
        with self.scratch() as scratch:
            accepted = materialize(ordered.where(is_newer).select(*columns), scratch)
            changed = reports.compare_with_previous(accepted).where(
                "changed AND source_id IS NOT NULL"
            )
            self.outputs.outbox.append_new(
                messages.build_plain_text_records(changed, ONE_HOUR_DIGEST)
            )
            self.last_seen.replace(batch_id, reports.get_latest_reports(accepted, 1))
