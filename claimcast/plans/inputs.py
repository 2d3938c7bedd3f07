"""Input loaders shared by multiple jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimcast.models.dataset import Dataset
from claimcast.operators.applications import build_applications, find_document_codes
from claimcast.operators.leaderboards import score_fits, summarize_candidates
from claimcast.operators.letters import (
    clean_letters,
    count_citations,
    summarize_rejections,
)
from claimcast.operators.metrics import filter_valid_predictions
from claimcast.settings import DEFAULT_SETTINGS, Settings
from claimcast.sources.schemas import (
    CITATIONS,
    FIT_PREDICTIONS,
    LETTERS_TO_SCORE,
    MODEL_FITS,
    OFFICE_ACTIONS,
    PROSECUTION_SOURCES,
    REJECTIONS,
)
from claimcast.sources.tables import read_source


def letters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    return clean_letters(
        read_source(spark, data_dir, OFFICE_ACTIONS),
        settings.date_formats,
        settings.strict_dates,
    )


def load_rejection_summary(
    spark: SparkSession, data_dir: str, count_statutes: bool = False
) -> DataFrame:
    return summarize_rejections(
        read_source(spark, data_dir, REJECTIONS), count_statutes
    )


def load_citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_citations(read_source(spark, data_dir, CITATIONS))


def load_applications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    return build_applications_from_sources(
        *(read_source(spark, data_dir, source) for source in PROSECUTION_SOURCES),
        settings
    )


def load_applications_to_score(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    sources = LETTERS_TO_SCORE, REJECTIONS, CITATIONS
    return build_applications_from_sources(
        *(read_source(spark, data_dir, source) for source in sources), settings
    )


def build_applications_from_sources(
    office_actions: DataFrame,
    rejections: DataFrame,
    citations: DataFrame,
    settings: Settings,
) -> DataFrame:
    return build_applications(
        clean_letters(office_actions, settings.date_formats, settings.strict_dates),
        summarize_rejections(rejections, settings.count_statutes),
        count_citations(citations),
        settings.document_codes,
    )


def resolve_document_codes(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Settings:
    """Fix the document codes, so that a stored model can ask for the same columns later."""
    codes = settings.document_codes or find_document_codes(letters(spark, data_dir))
    return replace(settings, document_codes=codes)


def load_dataset(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> Dataset:
    return Dataset.of(load_applications(spark, data_dir, settings), settings)


def load_fits(
    spark: SparkSession, data_dir: str, stage: str | None = None
) -> DataFrame:
    """Load the logged model fits, optionally filtered by stage."""
    fits = read_source(spark, data_dir, MODEL_FITS)
    return fits.filter(col("stage") == stage) if stage else fits


def load_predictions(
    spark: SparkSession, data_dir: str, stage: str | None = None
) -> DataFrame:
    """Load the valid logged predictions, optionally filtered by the stage of their fit."""
    valid_predictions = filter_valid_predictions(
        read_source(spark, data_dir, FIT_PREDICTIONS)
    )
    return (
        valid_predictions.join(load_fits(spark, data_dir, stage), "fit_id", "left_semi")
        if stage
        else valid_predictions
    )


def load_held_out_predictions(
    spark: SparkSession, data_dir: str, stage: str | None = None
) -> DataFrame:
    return load_predictions(spark, data_dir, stage).filter(col("split") == "test")


def load_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged hyperparameter search candidates with metrics aggregated over their fits."""
    scores = score_fits(load_predictions(spark, data_dir, "search"), ["fit_id"])
    candidate_fits = load_fits(spark, data_dir, "search").filter(
        col("candidate").isNotNull()
    )
    return summarize_candidates(
        candidate_fits.join(scores, "fit_id", "left"), ["run_id"]
    )
