"""Streaming jobs whose output table has one row per application.

Letters are streamed from ``inbox``. The rejections and citations in ``data_dir`` are complete static
tables, which are aggregated once in the first batch and reused by all later batches.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimcast.models.scorer import Scorer
from claimcast.operators.incremental import ApplicationStore
from claimcast.settings import DEFAULT_SETTINGS, Settings
from claimcast.sources.batches import KeyedTable
from claimcast.sources.schemas import CITATIONS, OFFICE_ACTIONS, REJECTIONS
from claimcast.sources.tables import read_source
from claimcast.streaming.job import StreamJob
from claimcast.workspace import child


@dataclass
class _ApplicationJob(StreamJob):
    data_dir: str

    def _stream(self) -> DataFrame:
        return self._arrivals(OFFICE_ACTIONS)

    def _applications(self, settings: Settings) -> ApplicationStore:
        return ApplicationStore(self.spark, self.folder, settings)

    def _merge(
        self, store: ApplicationStore, batch_df: DataFrame, batch_id: int
    ) -> None:
        static_sources = () if store.table.batch_ids() else (REJECTIONS, CITATIONS)
        static_dfs = [
            read_source(self.spark, self.data_dir, source) for source in static_sources
        ]
        store.merge(batch_id, batch_df, *static_dfs)


@dataclass
class ApplicationTracker(_ApplicationJob):
    """Incrementally maintains the application table."""

    settings: Settings = DEFAULT_SETTINGS

    def read(self) -> DataFrame:
        return self._applications(self.settings).table.read().drop("last_batch")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._merge(self._applications(self.settings), batch_df, batch_id)


@dataclass
class ScoreTracker(_ApplicationJob):
    """Scores an application with the model in ``model_dir`` whenever it receives a new letter."""

    model_dir: str
    settings: Settings = DEFAULT_SETTINGS

    def read(self) -> DataFrame:
        return self._scores.read()

    @cached_property
    def _scorer(self) -> Scorer:
        return Scorer.load(self.spark, self.model_dir, self.settings)

    @property
    def _scores(self) -> KeyedTable:
        return KeyedTable(self.spark, child(self.folder, "scores"), ["app_id"])

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        application_store = self._applications(self._scorer.settings)
        self._merge(application_store, batch_df, batch_id)
        scored_df = self._scorer.score(application_store.table.read_batch(batch_id))
        letter_count = col("app_id_count").cast("long")
        self._scores.write(
            scored_df.select("app_id", letter_count, "label", "score", "prediction"),
            batch_id,
        )
