"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from larder.session import apply_defaults
from larder.sources.expiry import expire_commits
from larder.toolkit import scratch


class StreamJob(ABC):
    """A streaming job that maintains its tables and checkpoint under ``location``.

    Records can arrive weeks late and must not be dropped, so jobs correct their tables instead of
    using a watermark. Spark replays the uncommitted micro-batch after a restart, so ``apply`` must
    be idempotent, even after a partial run.

    Each micro-batch reads and writes only the keys that it affects.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = apply_defaults(spark)
        self.location = str(location).rstrip("/")
        self.checkpoint = f"{self.location}/checkpoint"
        self.locations = [self.location]

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        expire_after: timedelta | None = None,
    ) -> StreamingQuery:
        """Start the streaming query.

        By default it processes all available data and stops. If ``every`` is a trigger interval
        such as '5 minutes', it keeps running.

        With ``expire_after``, each micro-batch ends by deleting the commits that this process
        wrote and that have been superseded for at least that long.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.scope(self.spark):
                self.apply(batch_df, batch_id)
            if expire_after is not None:
                for location in self.locations:
                    expire_commits(self.spark, location, expire_after)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a micro-batch DataFrame and return it in the job's AQE-enabled session."""
        return scratch.materialize(df, self.spark)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""
