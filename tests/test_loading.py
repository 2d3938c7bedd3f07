"""Tests for loaders and CSV conversion. The malformed dates and records are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from claimcast.plans import applications, letters
from claimcast.settings import Settings
from claimcast.sources.schemas import (
    PROSECUTION_SOURCES,
    MissingColumnsError,
)
from tests.made_up import VALID_DATES, INVALID_DATES
from tests.support import make_letter, write_tables

MONTH_FIRST_SETTINGS = Settings(date_formats=("MM/dd/yyyy", "MM/dd/yyyy HH:mm:ss"))
STRICT_SETTINGS = Settings(strict_dates=True)


@pytest.fixture
def dated_dir(tmp_path):
    dates = [*VALID_DATES, *INVALID_DATES, None]
    rows = [
        make_letter(app_id, f"L{app_id}", mail_dt)
        for app_id, mail_dt in enumerate(dates)
    ]
    return write_tables(tmp_path / "data", office_actions=rows)


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (letters.citation_counts, "citations", "app_id"),
    ],
)
def test_raises_when_required_column_is_missing(
    spark, empty_dir, tmp_path, job, table, column
):
    incomplete = pq.read_table(f"{empty_dir}/{table}.parquet").drop_columns(column)
    pq.write_table(incomplete, tmp_path / f"{table}.parquet")
    with pytest.raises(MissingColumnsError, match=column):
        job(spark, tmp_path)


@pytest.fixture
def csv_dir(tmp_path):
    for source in PROSECUTION_SOURCES[:2]:
        (tmp_path / f"{source.name}.csv").write_text(",".join(source.types) + "\n")
    return tmp_path
