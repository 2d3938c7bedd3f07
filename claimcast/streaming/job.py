"""Base class for streaming jobs, covering triggers, checkpointing and idempotent output."""

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimcast.sources.schemas import Source
from claimcast.sources.tables import stream_source
from claimcast.workspace import child


@dataclass
class StreamJob(ABC):
    """Incrementally updates a table in ``folder`` from the Parquet files that arrive in ``inbox``.

    On restart, Spark uses the checkpoint in ``folder`` to replay the unfinished batch with the same
    files and id. Output tables skip batch ids that are already committed, which gives exactly-once
    semantics. There is no watermark because data can arrive years late and must not be dropped.
    """

    spark: SparkSession
    inbox: str
    folder: str
    _: KW_ONLY
    files_per_batch: int = 1000

    output_mode: ClassVar[str] = "append"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes'; without one, stop when caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self._stream()
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store)
            .option("checkpointLocation", child(self.folder, "checkpoint"))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all currently available files, blocking until done."""
        self.start().awaitTermination()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output table as of the last committed batch."""

    @abstractmethod
    def _stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``_store``."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent for a given ``batch_id``."""

    def _arrivals(self, source: Source, input_dir: str | None = None) -> DataFrame:
        return stream_source(
            self.spark, input_dir or self.inbox, source, self.files_per_batch
        )
