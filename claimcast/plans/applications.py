"""Jobs that aggregate each application's prosecution history."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from claimcast import workspace
from claimcast.functions.dates import full_days_between
from claimcast.operators import applications
from claimcast.operators.applications import ANY_LETTER_FLAGS, CATEGORIES, SUM_COLUMNS
from claimcast.operators.incremental import ApplicationStore
from claimcast.plans import inputs
from claimcast.settings import DEFAULT_SETTINGS, Settings
from claimcast.sources import sinks
from claimcast.sources.schemas import PROSECUTION_SOURCES
from claimcast.sources.tables import read_source

_MAIL_DATES = ("first_mail_date", "last_mail_date")


def application_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write one row per application with its prosecution history and whether claims were allowed."""
    applications_df = inputs.load_applications(spark, data_dir, settings)
    return sinks.write_table(applications_df, output_dir, "application_table")


def application_table_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: Sequence[date] = (date(2021, 1, 1), date(2022, 1, 1)),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert the sources into the stored application table, in batches by load time.

    Batch 1 contains rows whose ``loaded_at`` is null or before the earliest of ``batch_starts`` (UTC).
    Each start date begins a new batch. Batches already merged into ``output_dir`` are skipped, so an
    interrupted job is safe to rerun. Use ``ApplicationStore.merge`` for subsequent batches.
    """
    store = ApplicationStore(
        spark, workspace.resolve_output_folder(spark, output_dir), settings
    )
    source_dfs = [
        read_source(spark, data_dir, source) for source in PROSECUTION_SOURCES
    ]
    batch_expr = lit(1)
    for batch_id, start_date in enumerate(sorted(batch_starts), 2):
        start_ts = datetime(
            start_date.year, start_date.month, start_date.day, tzinfo=UTC
        )
        batch_expr = when(col("loaded_at") >= start_ts, batch_id).otherwise(batch_expr)
    for batch_id in range(1, len(batch_starts) + 2):
        store.merge(batch_id, *[df.filter(batch_expr == batch_id) for df in source_dfs])
    return store.table.read()


def application_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the counts, flags and mail dates aggregated from each application's office actions."""
    return inputs.load_applications(spark, data_dir, settings).select(
        "app_id",
        "app_id_count",
        *ANY_LETTER_FLAGS,
        *SUM_COLUMNS,
        *_MAIL_DATES,
        "citation_count"
    )


def first_action_attributes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each application's art unit, class and subclass from its earliest office action."""
    return applications.summarize_applications(
        inputs.letters(spark, data_dir, settings)
    ).select("app_id", *CATEGORIES)


def prosecution_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the full days between each application's first and last office action."""
    days = full_days_between(*map(col, _MAIL_DATES)).alias("prosecution_days")
    return applications.summarize_applications(
        inputs.letters(spark, data_dir, settings)
    ).select("app_id", *_MAIL_DATES, days)


def document_type_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count office actions per application and observed document code, including zero counts."""
    return applications.count_document_types(inputs.letters(spark, data_dir, settings))


def history_before_allowance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate only the office actions mailed before the first allowance.

    The application table also includes later office actions, so comparing the two shows how much
    of each history would be unavailable at prediction time (data leakage).
    """
    rejections_df = inputs.load_rejection_summary(
        spark, data_dir, settings.count_statutes
    )
    return applications.aggregate_before_allowance(
        inputs.letters(spark, data_dir, settings), rejections_df
    )
