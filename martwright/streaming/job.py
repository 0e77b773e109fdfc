"""Source, checkpoint and trigger handling shared by all streaming jobs."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from martwright.sources.schemas import SCHEMAS
from martwright.sources.scratch import discarding_steps
from martwright.sources.stored import StoredTable


def read_file_stream(
    spark: SparkSession, source_path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a raw table from the Parquet files arriving in ``source_path``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``base_path``."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark, self.folder = spark, base_path

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return the job's table with the given name."""
        return StoredTable(self.spark, f"{self.folder}/{name}", partition_by)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        """Write one prepared micro-batch. Must be idempotent, including after a partial failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, stream: DataFrame, every: str = "1 minute") -> StreamingQuery:
        """Start and return a query that runs on a processing-time trigger until stopped."""
        return self._writer(stream).trigger(processingTime=every).start()

    def run(self, stream: DataFrame) -> Self:
        """Process all available data, then stop."""
        self._writer(stream).trigger(availableNow=True).start().awaitTermination()
        return self

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        @discarding_steps()
        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            self.apply(batch_df, f"{query_id}/{epoch_id}")

        writer = self.prepare(stream).writeStream.foreachBatch(process_batch)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint")
