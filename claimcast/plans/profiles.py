"""Profiling and data quality jobs for the source tables."""

from pyspark.sql import DataFrame, SparkSession

from claimcast.operators import profiling, quality
from claimcast.plans import inputs
from claimcast.settings import DEFAULT_SETTINGS, Settings
from claimcast.sources.schemas import PROSECUTION_SOURCES
from claimcast.sources.tables import read_source, read_raw


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, column types and null counts of the three raw source tables."""
    return profiling.profile_tables(
        profiling.describe_columns, _read_raw_sources(spark, data_dir)
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each source column, for sizing joins and encoded feature vectors."""
    return profiling.profile_tables(
        profiling.estimate_distinct, _read_raw_sources(spark, data_dir)
    )


def source_integrity_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the source rows that application-level aggregation would drop, double-count or fail to parse."""
    tables = [read_source(spark, data_dir, source) for source in PROSECUTION_SOURCES]
    return quality.check_integrity(*tables, settings.date_formats)


def attribute_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find applications whose art unit, class or subclass differs between their letters."""
    return quality.find_attribute_changes(inputs.letters(spark, data_dir, settings))


def statute_flag_agreement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-tabulate the letters' 102 and 103 flags against their rejection records."""
    letters = inputs.letters(spark, data_dir, settings)
    rejection_summary = inputs.load_rejection_summary(spark, data_dir)
    return quality.crosstab_statute_flags(letters, rejection_summary)


def _read_raw_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        source.name: read_raw(spark, data_dir, source) for source in PROSECUTION_SOURCES
    }
