"""Streaming jobs whose output table has one row per examiner letter."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from claimcast.operators.incremental import LetterStore
from claimcast.operators.letters import clean_letters, find_invalid_dates
from claimcast.settings import DEFAULT_SETTINGS, Settings
from claimcast.sources.batches import BatchLog
from claimcast.sources.schemas import OFFICE_ACTIONS, REJECTIONS
from claimcast.streaming.job import StreamJob
from claimcast.workspace import child

log = logging.getLogger(__name__)


@dataclass
class LetterLoader(StreamJob):
    """Cleans and appends incoming letters, and records those whose mail date cannot be parsed."""

    settings: Settings = DEFAULT_SETTINGS

    def read(self) -> DataFrame:
        return self._log("letters").read()

    def read_unreadable_dates(self) -> DataFrame:
        """Return the letters ingested so far with an unparseable mail date, including the raw value."""
        return self._log("unreadable_dates").read()

    def _stream(self) -> DataFrame:
        return self._arrivals(OFFICE_ACTIONS)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        letters_df = clean_letters(
            batch_df, self.settings.date_formats, self.settings.strict_dates
        )
        invalid_dates_log = self._log("unreadable_dates")
        invalid_dates_log.write(
            find_invalid_dates(batch_df, self.settings.date_formats), batch_id
        )
        self._log("letters").write(letters_df, batch_id)
        if invalid_count := invalid_dates_log.read_batch(batch_id).count():
            log.warning(
                "%d letters of batch %d have an unreadable mail date",
                invalid_count,
                batch_id,
            )

    def _log(self, name: str) -> BatchLog:
        return BatchLog(self.spark, child(self.folder, name))


@dataclass
class RejectionMatcher(StreamJob):
    """Incrementally joins letters from ``inbox`` to their rejections from ``rejections_inbox``.

    A stream-stream outer join would require a watermark and therefore drop late rows. Instead, the
    two streams are unioned and each batch is matched against all previously stored rows.
    """

    rejections_inbox: str

    _LETTER_COLUMNS = ("app_id", "ifw_number", "document_cd")

    def read(self) -> DataFrame:
        return LetterStore(self.spark, self.folder).read()

    def _stream(self) -> DataFrame:
        letters_df = self._arrivals(OFFICE_ACTIONS).select(
            *self._LETTER_COLUMNS, lit(True).alias("is_letter")
        )
        rejections_df = self._arrivals(REJECTIONS, self.rejections_inbox).select(
            "ifw_number",
            "action_type",
            "alice_in",
            "bilski_in",
            lit(False).alias("is_letter"),
        )
        return letters_df.unionByName(rejections_df, allowMissingColumns=True)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        letters_df = batch_df.filter(col("is_letter")).select(*self._LETTER_COLUMNS)
        rejections_df = batch_df.filter(~col("is_letter"))
        LetterStore(self.spark, self.folder).merge(batch_id, letters_df, rejections_df)
