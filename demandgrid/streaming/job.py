"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from demandgrid.sources import storage


class StreamJob(ABC):
    """A job that incrementally updates a result, with its tables and checkpoint in one directory.

    When restarted on the same directory, it resumes from the checkpoint. Spark then replays the
    interrupted batch, so :meth:`process` must be idempotent for a given ``batch_id``.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = str(job_dir)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the job directory."""
        return storage.join(self.folder, name)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from storage."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start the streaming query, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(self.process)
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()
