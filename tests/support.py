"""Helpers shared by the tests."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from claimcast.sources.schemas import (
    CITATION_FLAGS,
    FIT_PREDICTIONS,
    REJECTION_GROUND_FLAGS,
    MODEL_FITS,
    PROSECUTION_SOURCES,
    Source,
)

SOURCES = (*PROSECUTION_SOURCES, MODEL_FITS, FIT_PREDICTIONS)


def make_letter(app_id, ifw_number, mail_dt="2015-01-01", **overrides) -> dict:
    """Build an examiner letter row with all flags set to 0 unless overridden."""
    zeroed_fields = dict.fromkeys(
        (*REJECTION_GROUND_FLAGS, *CITATION_FLAGS, "allowed_claims", "cite103_max"), 0
    )
    defaults = {
        "document_cd": "CTNF",
        "art_unit": 1600,
        "uspc_class": "424",
        "uspc_subclass": "001",
    }
    return (
        {"app_id": app_id, "ifw_number": ifw_number, "mail_dt": mail_dt}
        | zeroed_fields
        | defaults
        | overrides
    )


def make_rejection(
    ifw_number, action_type, alice_in=0, bilski_in=0, **overrides
) -> dict:
    """Build one row of the rejections table."""
    ruling_flags = {"alice_in": alice_in, "bilski_in": bilski_in}
    return (
        {"ifw_number": ifw_number, "action_type": action_type}
        | ruling_flags
        | overrides
    )


def make_arrow_table(source: Source, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the source's schema, filling omitted columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(source.schema))


def write_tables(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write each source table to Parquet and return the directory; unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for source in SOURCES:
        pq.write_table(
            make_arrow_table(source, rows.get(source.name, [])),
            data_dir / f"{source.name}.parquet",
        )
    return str(data_dir)


def read_csv_report(report_dir: Path) -> pd.DataFrame:
    """Read a CSV report's part files, preserving the written row order."""
    parts = [
        pd.read_csv(file, float_precision="round_trip")
        for file in sorted(report_dir.glob("*.csv"))
    ]
    return pd.concat(parts, ignore_index=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for source in SOURCES:
            path = Path(data_dir, f"{source.name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {source.name} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert column names, types and rows match, ignoring row order and comparing doubles to 8 decimal places."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def pairwise_auc(labels, scores) -> float | None:
    """Compute exact ROC-AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0]
    if not positives.size or not negatives.size:
        return None
    return float(np.mean(positives > negatives) + np.mean(positives == negatives) / 2)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns_floats_last = sorted(
        table.columns, key=lambda column: pa.types.is_floating(column.type)
    )

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in columns_floats_last)), key=sort_key
    )


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=5e-9)
    return got == wanted
