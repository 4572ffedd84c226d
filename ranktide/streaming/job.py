"""Base class for streaming jobs, and a helper that replays a stored table through a job."""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from ranktide.sources.folders import SharedPath
from ranktide.sources.workspace import scratch_folder


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, state and outputs under ``folder``."""

    def __init__(self, folder: SharedPath):
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply transformations to the streaming DataFrame before ``foreachBatch``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Spark may replay the last batch after a restart."""

    def scratch(self) -> AbstractContextManager[SharedPath]:
        """Return a context manager that yields a temporary folder for one batch's intermediate tables."""
        return scratch_folder(self.folder.spark, "batch")

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="10 minutes"``.

        Without a ``trigger``, the job processes all available data and stops.
        """
        return (
            self.prepare(stream)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", str(self.folder / "checkpoint"))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )


def replay(
    job: StreamJob, df: DataFrame, arrival_col: str, num_batches: int = 3
) -> None:
    """Replay ``df`` through a new job as a file stream, ordered by ``arrival_col``.

    The rows are split into ranges of roughly equal size. Each range is written in parallel to the job's input
    folder, and the job resumes from its checkpoint to process it.
    """
    spark = df.sparkSession
    column = col(arrival_col)
    probabilities = [i / num_batches for i in range(num_batches)]
    quantiles = (
        df.agg(
            percentile_approx(column, probabilities, 1000).cast("array<string>")
        ).first()[0]
        or []
    )
    boundaries = [
        lit(quantile).cast(df.schema[arrival_col].dataType)
        for quantile in dict.fromkeys(quantiles)
    ]
    range_filters = [
        (column >= low) & (column < high) for low, high in pairwise(boundaries)
    ]
    range_filters += [column >= low for low in boundaries[-1:]]

    with scratch_folder(spark, "replay") as input_folder:
        for range_filter in range_filters:
            df.where(range_filter).write.parquet(str(input_folder), mode="append")
            job.start(
                spark.readStream.schema(df.schema).parquet(str(input_folder))
            ).awaitTermination()
