"""Jobs that join rejections and citations to examiner letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimcast.operators.joins import find_hot_keys, skew_aware_left_join
from claimcast.operators.letters import (
    ISSUE_COLUMNS,
    preview_letter_counts,
    with_citations,
    with_rejections,
)
from claimcast.plans import inputs
from claimcast.settings import DEFAULT_SETTINGS, Settings
from claimcast.sources.schemas import CITATIONS, REJECTIONS
from claimcast.sources.tables import read_source


def rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejections per letter and flag any 102, 103 or eligibility rejection."""
    return inputs.load_rejection_summary(spark, data_dir)


def rejection_summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejections per letter, with 102 and 103 counts instead of flags."""
    return inputs.load_rejection_summary(spark, data_dir, count_statutes=True)


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count citations per application, including duplicates."""
    return inputs.load_citation_counts(spark, data_dir)


def attach_rejections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each letter to its rejection summary, filling with zeros if it has no rejections."""
    return with_rejections(
        inputs.letters(spark, data_dir, settings), rejection_summary(spark, data_dir)
    )


def attach_citations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join each letter to its application's citation count."""
    return with_citations(
        inputs.letters(spark, data_dir, settings), citation_counts(spark, data_dir)
    )


def fill_missing_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the six rejection and citation columns for each letter, filling unmatched values with zeros."""
    letters = inputs.letters(spark, data_dir, settings)
    counts = citation_counts(spark, data_dir)
    joined = with_rejections(letters, rejection_summary(spark, data_dir))
    joined = with_citations(joined, counts, find_hot_keys(letters, "app_id"))
    return joined.select("app_id", "ifw_number", *ISSUE_COLUMNS, "citation_count")


def actions_with_rejections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return letters with at least one rejection, without filling nulls, for spot-checking the join."""
    summary = rejection_summary_counts(spark, data_dir)
    joined = skew_aware_left_join(
        inputs.letters(spark, data_dir, settings), summary, "ifw_number"
    )
    return joined.filter(col("rejection_count") > 0).select(
        "ifw_number", "mail_dt", "rejection_count", "is_103", "alice_in"
    )


def preview_rows(
    spark: SparkSession,
    data_dir: str,
    size: int = 10,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the first ``size`` letters in a deterministic order, with their rejection and citation counts."""
    return preview_letter_counts(
        inputs.letters(spark, data_dir, settings),
        read_source(spark, data_dir, REJECTIONS),
        read_source(spark, data_dir, CITATIONS),
        size,
    )
