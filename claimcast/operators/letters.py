"""Clean examiner letters and enrich them with rejection and citation aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, count, row_number

from claimcast.functions.columns import coalesce_zero
from claimcast.functions.dates import is_invalid_date, parse_mail_time
from claimcast.operators.joins import skew_aware_left_join
from claimcast.sources.schemas import SCAN_METADATA_COLUMNS

# The statutes tracked per rejection: 102 is novelty and 103 is obviousness.
STATUTES = ("102", "103")
ISSUE_COLUMNS = ("rejection_count", "alice_in", "bilski_in", "is_102", "is_103")


class InvalidMailDateError(ValueError):
    """Raised in strict mode when a mail date is not a valid date or timestamp."""


def drop_scanning_notes(office_actions: DataFrame) -> DataFrame:
    """Drop the optional scan metadata columns, if present."""
    return office_actions.drop(*SCAN_METADATA_COLUMNS)


def parse_mail_dates(
    office_actions: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse ``mail_dt`` from a string to a timestamp; invalid dates become null."""
    return office_actions.withColumn(
        "mail_dt", parse_mail_time(col("mail_dt"), date_formats)
    )


def clean_letters(
    office_actions: DataFrame, date_formats: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Prepare raw letters for downstream operators without dropping any rows.

    With ``strict``, dates are validated eagerly and an invalid one raises ``InvalidMailDateError``.
    """
    if strict and (
        invalid_count := find_invalid_dates(office_actions, date_formats).count()
    ):
        raise InvalidMailDateError(
            f"{invalid_count} letters have an unreadable mail date"
        )
    return parse_mail_dates(drop_scanning_notes(office_actions), date_formats)


def find_invalid_dates(
    office_actions: DataFrame, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the letters whose mail date cannot be parsed, with the raw date string."""
    invalid_letters = office_actions.filter(
        is_invalid_date(col("mail_dt"), date_formats)
    )
    return invalid_letters.select("app_id", "ifw_number", "mail_dt")


def flag_statutes(rejections: DataFrame) -> DataFrame:
    """Add ``is_102`` and ``is_103``: 1 if the action type is exactly that statute, else 0."""
    action_type = col("action_type")
    return rejections.withColumns(
        {
            f"is_{statute}": action_type.eqNullSafe(statute).cast("int")
            for statute in STATUTES
        }
    )


def summarize_rejections(
    rejections: DataFrame, count_statutes: bool = False
) -> DataFrame:
    """Aggregate rejections to one row per ``ifw_number``.

    ``is_102`` and ``is_103`` flag whether the letter has a rejection under that statute or, with
    ``count_statutes``, count those rejections.
    """
    flagged = flag_statutes(rejections).filter(col("ifw_number").isNotNull())
    return flagged.groupBy("ifw_number").agg(
        count("action_type").alias("rejection_count"),
        *_issue_type_aggregates(count_statutes),
    )


def merge_rejection_summaries(
    parts: DataFrame, count_statutes: bool = False
) -> DataFrame:
    """Merge partial rejection summaries from separate batches into one row per ``ifw_number``."""
    return parts.groupBy("ifw_number").agg(
        F.sum("rejection_count").alias("rejection_count"),
        *_issue_type_aggregates(count_statutes),
    )


def _issue_type_aggregates(count_statutes: bool) -> list[Column]:
    agg_func = F.sum if count_statutes else F.max
    ruling_aggs = [F.max(name).alias(name) for name in ("alice_in", "bilski_in")]
    return ruling_aggs + [
        agg_func(f"is_{statute}").alias(f"is_{statute}") for statute in STATUTES
    ]


def count_citations(citations: DataFrame) -> DataFrame:
    """Count citation rows per application. Supports batch and streaming input."""
    valid_citations = citations.filter(col("app_id").isNotNull())
    return valid_citations.groupBy("app_id").agg(count("*").alias("citation_count"))


def with_rejections(
    letters: DataFrame, rejection_summary: DataFrame, hot_keys: Sequence | None = None
) -> DataFrame:
    """Left-join the rejection summary to each letter, filling missing values with 0."""
    joined = skew_aware_left_join(letters, rejection_summary, "ifw_number", hot_keys)
    return joined.withColumns({name: coalesce_zero(name) for name in ISSUE_COLUMNS})


def with_citations(
    letters: DataFrame, citation_counts: DataFrame, hot_keys: Sequence | None = None
) -> DataFrame:
    """Left-join each application's citation count to its letters, filling missing counts with 0."""
    joined = skew_aware_left_join(letters, citation_counts, "app_id", hot_keys)
    return joined.withColumn("citation_count", coalesce_zero("citation_count"))


def preview_letter_counts(
    letters: DataFrame, rejections: DataFrame, citations: DataFrame, limit: int
) -> DataFrame:
    """Return the first ``limit`` letters in key order with their rejection and citation counts.

    The limit is applied first, so the two large tables are filtered to at most ``limit`` keys during
    the scan and very little data is shuffled.
    """
    preview_cols = ("app_id", "mail_dt", "ifw_number", "document_cd")
    sort_order = [asc_nulls_last(name) for name in preview_cols]
    preview = letters.select(*preview_cols).orderBy(*sort_order).limit(limit)
    matched_rejections = rejections.join(broadcast(preview), "ifw_number", "left_semi")
    matched_citations = citations.join(broadcast(preview), "app_id", "left_semi")
    numbered = preview.withColumn(
        "position", row_number().over(Window.orderBy(*sort_order))
    )
    joined = with_rejections(
        numbered, summarize_rejections(matched_rejections), hot_keys=()
    )
    enriched = with_citations(joined, count_citations(matched_citations), hot_keys=())
    columns = ("position", *preview_cols, "rejection_count", "citation_count")
    return enriched.select(*columns).orderBy("position")
