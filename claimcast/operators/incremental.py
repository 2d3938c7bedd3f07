"""Persisted tables that are updated incrementally, one batch at a time.

Each batch is first reduced to partial aggregates, one row per key, which are appended to logs sorted by
that key. Affected rows are then recomputed from the few log entries for their keys, so a rejection or
citation is counted whether it arrives before or after its letter, and no application's letters are
aggregated twice. Merges are idempotent: every write is tied to the batch id and the output table is
written last, so retrying a completed or interrupted batch writes only what is missing.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from claimcast.functions.columns import coalesce_zero
from claimcast.operators.applications import (
    SUM_COLUMNS,
    enrich_histories,
    merge_histories,
    aggregate_letters,
)
from claimcast.operators.combine import union_all
from claimcast.operators.letters import (
    ISSUE_COLUMNS,
    clean_letters,
    count_citations,
    merge_rejection_summaries,
    summarize_rejections,
    with_rejections,
)
from claimcast.session import run_concurrently
from claimcast.settings import DEFAULT_SETTINGS, Settings
from claimcast.sources.batches import BatchLog, KeyedTable, SortedLog, key_filter
from claimcast.workspace import Scratch, child


class ApplicationStore:
    """Incrementally updated application table; ``last_batch`` is the latest batch that updated each row."""

    def __init__(
        self, spark: SparkSession, base_path: str, settings: Settings = DEFAULT_SETTINGS
    ):
        if not settings.document_codes:
            raise ValueError(
                "Name the document codes: the columns cannot change between batches."
            )
        self._settings = settings
        merge_summaries = partial(
            merge_rejection_summaries, count_statutes=settings.count_statutes
        )
        self._letters = SortedLog(spark, child(base_path, "letters"), "ifw_number")
        self._issues = SortedLog(
            spark,
            child(base_path, "rejection_summaries"),
            "ifw_number",
            merge_summaries,
        )
        self._cited = SortedLog(
            spark, child(base_path, "citation_counts"), "app_id", _merge_citation_counts
        )
        self._histories = SortedLog(
            spark, child(base_path, "histories"), "app_id", merge_histories
        )
        self.table = KeyedTable(spark, child(base_path, "applications"), ["app_id"])

    def merge(
        self,
        batch_id: int,
        office_actions: DataFrame,
        rejections: DataFrame | None = None,
        citations: DataFrame | None = None,
    ) -> None:
        """Merge one batch. The first batch must include all three tables, though they may be empty."""
        if not _should_merge_batch(
            batch_id, [self._letters, self._issues, self._cited], self.table
        ):
            return
        letters = clean_letters(
            office_actions, self._settings.date_formats, self._settings.strict_dates
        )
        keyed_letters = letters.dropna(subset=["ifw_number", "app_id"])
        updates = {
            self._letters: keyed_letters.groupBy("ifw_number", "app_id").agg(
                count("*").alias("copies")
            )
        }
        if rejections is not None:
            updates[self._issues] = summarize_rejections(
                rejections, self._settings.count_statutes
            )
        if citations is not None:
            updates[self._cited] = count_citations(citations)
        _write_concurrently(self.table.spark, updates, batch_id)

        with Scratch() as scratch:
            self._histories.write(
                self._new_history(letters, batch_id, rejections is not None, scratch),
                batch_id,
            )
            updated_logs = (
                [self._histories]
                if citations is None
                else [self._histories, self._cited]
            )
            filter_affected = key_filter(
                union_all(
                    log.read_batch(batch_id).select("app_id") for log in updated_logs
                )
            )
            histories, counts = (
                log.merged(filter_affected(log.read()))
                for log in (self._histories, self._cited)
            )
            self.table.write(
                enrich_histories(histories, counts).withColumn(
                    "last_batch", lit(batch_id)
                ),
                batch_id,
            )

    def _new_history(
        self, letters: DataFrame, batch_id: int, has_rejections: bool, scratch: Scratch
    ) -> DataFrame:
        """Compute each application's history delta from new letters and late-arriving rejections."""
        summaries = key_filter(self._letters.read_batch(batch_id).select("ifw_number"))(
            self._issues.read()
        )
        delta = aggregate_letters(
            with_rejections(letters, self._issues.merged(summaries)),
            self._settings.document_codes,
        )
        if not has_rejections or not self.table.batch_ids():
            return delta

        filter_affected = key_filter(
            self._issues.read_batch(batch_id).select("ifw_number")
        )
        current = self._issues.merged(filter_affected(self._issues.read())).alias("now")
        previous = self._issues.merged(
            filter_affected(self._issues.read(before=batch_id))
        ).alias("before")
        sum_cols = [name for name in ISSUE_COLUMNS if name in SUM_COLUMNS]
        changes = current.join(previous, "ifw_number", "left").select(
            "ifw_number",
            *[col(f"now.{name}") for name in ISSUE_COLUMNS if name not in sum_cols],
            *[
                (col(f"now.{name}") - coalesce_zero(f"before.{name}")).alias(name)
                for name in sum_cols
            ],
        )
        late_updates = filter_affected(self._letters.read(before=batch_id)).join(
            scratch.store(changes), "ifw_number"
        )
        late_delta = late_updates.withColumns(
            {name: col(name) * col("copies") for name in sum_cols}
        )
        return merge_histories(
            union_all([delta, late_delta.drop("ifw_number", "copies")])
        )


class LetterStore:
    """Incrementally updated table of all ingested letters with their current rejection summaries."""

    # Letters have no natural key, so use a surrogate key: the batch id plus a row id within the batch.
    _KEYS = ("arrived_in", "arrival_number")

    def __init__(self, spark: SparkSession, base_path: str):
        self._letters = SortedLog(spark, child(base_path, "letters"), "ifw_number")
        self._issues = SortedLog(
            spark,
            child(base_path, "rejection_summaries"),
            "ifw_number",
            merge_rejection_summaries,
        )
        self._table = KeyedTable(spark, child(base_path, "matched_letters"), self._KEYS)

    def merge(self, batch_id: int, letters: DataFrame, rejections: DataFrame) -> None:
        """Insert new letters and update existing letters that have new rejections."""
        if not _should_merge_batch(
            batch_id, [self._letters, self._issues], self._table
        ):
            return
        surrogate_key = dict(
            zip(self._KEYS, (lit(batch_id), monotonically_increasing_id()))
        )
        updates = {
            self._letters: letters.withColumns(surrogate_key),
            self._issues: summarize_rejections(rejections),
        }
        _write_concurrently(self._table.spark, updates, batch_id)
        upserts = self._letters.read_batch(batch_id)
        with Scratch() as scratch:
            if self._table.batch_ids():
                filter_affected = key_filter(
                    self._issues.read_batch(batch_id).select("ifw_number")
                )
                upserts = scratch.store(
                    upserts.unionByName(
                        filter_affected(self._letters.read(before=batch_id))
                    )
                )
            summary = self._issues.merged(
                key_filter(upserts.select("ifw_number"))(self._issues.read())
            )
            self._table.write(with_rejections(upserts, summary), batch_id)

    def read(self) -> DataFrame:
        return self._table.read().drop(*self._KEYS)


def _merge_citation_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("app_id").agg(F.sum("citation_count").alias("citation_count"))


def _write_concurrently(
    spark: SparkSession, updates_by_log: Mapping[BatchLog, DataFrame], batch_id: int
) -> None:
    run_concurrently(
        spark, lambda log: log.write(updates_by_log[log], batch_id), updates_by_log
    )


def _should_merge_batch(
    batch_id: int, staging_logs: Sequence[BatchLog], output_log: BatchLog
) -> bool:
    """Return whether a batch still needs merging; raise if merging it now would skip or reorder batches."""
    committed_ids = output_log.batch_ids()
    if batch_id in committed_ids:
        return False
    if committed_ids and batch_id < committed_ids[-1]:
        raise ValueError(
            f"Batch {batch_id} comes after batch {committed_ids[-1]}; ids must rise."
        )
    interrupted_ids = {
        staged_id for log in staging_logs for staged_id in log.batch_ids()
    } - {*committed_ids, batch_id}
    if interrupted_ids:
        raise ValueError(
            f"Batch {min(interrupted_ids)} was interrupted; merge it again first."
        )
    return True
