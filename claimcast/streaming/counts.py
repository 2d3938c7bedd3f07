"""Running aggregates, held in Spark's state store and upserted into an output table."""

from abc import abstractmethod

from pyspark.sql import DataFrame

from claimcast.operators.letters import count_citations
from claimcast.operators.metrics import (
    confusion_counts,
    filter_valid_predictions,
    with_classification_metrics,
)
from claimcast.sources.batches import KeyedTable
from claimcast.sources.schemas import CITATIONS, FIT_PREDICTIONS
from claimcast.streaming.job import StreamJob
from claimcast.workspace import child


class _RunningAggregate(StreamJob):
    """Base class for update-mode aggregations, where each batch holds the new totals of changed groups."""

    output_mode = "update"

    @property
    @abstractmethod
    def _table(self) -> KeyedTable:
        """The output table for the aggregates."""

    def read(self) -> DataFrame:
        return self._table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._table.batch_ids():
            # The state store only advances when the batch is computed, so evaluate it even if already written.
            batch_df.write.format("noop").mode("append").save()
        self._table.write(batch_df, batch_id)


class CitationCounter(_RunningAggregate):
    """Maintains a running citation count per application."""

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, child(self.folder, "citation_counts"), ["app_id"])

    def _stream(self) -> DataFrame:
        return count_citations(self._arrivals(CITATIONS))


class MetricsTracker(_RunningAggregate):
    """Maintains confusion counts, accuracy, precision, recall and F1 per fit and split."""

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, child(self.folder, "metrics"), ["fit_id", "split"]
        )

    def _stream(self) -> DataFrame:
        predictions_df = filter_valid_predictions(self._arrivals(FIT_PREDICTIONS))
        return with_classification_metrics(
            confusion_counts(predictions_df, self._table.keys)
        )
