"""Writers for tables and reports.

Each writer writes to ``name`` in the output directory, overwriting any previous output with that
name. DataFrame writers return a scan of the written data so that callers avoid recomputing it.
"""

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from claimcast import workspace
from claimcast.sources import csv_files

log = logging.getLogger(__name__)


def write_table(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a Parquet table."""
    path = _resolve_output_path(df.sparkSession, output_dir, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_and_count(df: DataFrame, output_dir: str | None, name: str) -> int:
    """Write rows that need review to a Parquet table and return the row count."""
    return write_table(df, output_dir, name).count()


def write_csv(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write a CSV report with a header, preserving the row order of ``df``."""
    path = _resolve_output_path(df.sparkSession, output_dir, name)
    csv_files.csv_writer(df).mode("overwrite").csv(path)
    return csv_files.csv_reader(df.sparkSession).schema(df.schema).csv(path)


def write_json(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write one JSON object per row, including null fields."""
    path = _resolve_output_path(df.sparkSession, output_dir, name)
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_json_document(
    spark: SparkSession, document: dict, output_dir: str, name: str
) -> None:
    """Write a small dictionary as a single JSON file."""
    content = json.dumps(document, indent=2) + "\n"
    workspace.put_bytes(
        spark, _resolve_output_path(spark, output_dir, name), content.encode()
    )


def read_json_document(spark: SparkSession, input_dir: str, name: str) -> dict:
    """Read a file written by ``write_json_document``."""
    return json.loads(workspace.read_bytes(spark, workspace.child(input_dir, name)))


def _resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    path = workspace.child(workspace.resolve_output_folder(spark, output_dir), name)
    log.info("Writing %s", path)
    return path
