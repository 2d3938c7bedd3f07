"""Test streaming recovery: fail each job mid-batch, restart it and compare its output with the reference SQL."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from claimcast.plans import (
    applications_sql,
    evaluation_sql,
    letters_sql,
)
from claimcast.session import SESSION_SETTINGS
from claimcast.sources.schemas import MissingColumnsError
from claimcast.streaming.applications import ApplicationTracker
from claimcast.streaming.counts import CitationCounter, MetricsTracker
from claimcast.streaming.letters import LetterLoader, RejectionMatcher
from tests.support import assert_same_rows, run_sql

BEFORE_AND_AFTER_COMMIT_MARKER = pytest.mark.parametrize("marked", [False, True])


@pytest.fixture
def inbox(messy_dir, tmp_path):
    """Return a function that writes a messy table as three source files, in reverse order if ``backwards``."""

    def write_source_files(name: str, backwards: bool = False):
        table = pq.read_table(f"{messy_dir}/{name}.parquet")
        source_dir = tmp_path / name
        source_dir.mkdir()
        chunk_size = table.num_rows // 3 + 1
        for file_index, chunk_index in enumerate(sorted(range(3), reverse=backwards)):
            pq.write_table(
                table.slice(chunk_index * chunk_size, chunk_size),
                source_dir / f"{file_index}.parquet",
            )
        return source_dir

    return write_source_files


def restart_and_read(job):
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job.catch_up()
    job.catch_up()
    job.catch_up()
    return job.read()


@BEFORE_AND_AFTER_COMMIT_MARKER
def test_citation_counts_match_sql_after_restart(
    spark, configure, messy_dir, inbox, tmp_path, stop_once, marked
):
    configure(
        {key: value for key, value in SESSION_SETTINGS.items() if "stateStore" in key}
    )
    job = CitationCounter(
        spark, inbox("citations"), tmp_path / "store", files_per_batch=1
    )
    stop_once("citation_counts", 1, marked)
    assert_same_rows(
        restart_and_read(job), run_sql(letters_sql.CITATION_COUNTS, messy_dir)
    )


@BEFORE_AND_AFTER_COMMIT_MARKER
def test_metrics_match_sql_after_restart(
    spark, messy_dir, inbox, tmp_path, stop_once, marked
):
    job = MetricsTracker(
        spark, inbox("fit_predictions"), tmp_path / "store", files_per_batch=1
    )
    stop_once("metrics", 1, marked)
    assert_same_rows(
        restart_and_read(job), run_sql(evaluation_sql.CONFUSION_RATIOS, messy_dir)
    )


@pytest.mark.parametrize("table", ["rejection_summaries", "matched_letters"])
def test_rejections_join_letters_regardless_of_arrival_order(
    spark, messy_dir, inbox, tmp_path, stop_once, table
):
    letters_dir = inbox("office_actions")
    rejections_dir = inbox("rejections", backwards=True)
    job = RejectionMatcher(
        spark, letters_dir, tmp_path / "store", rejections_dir, files_per_batch=1
    )
    stop_once(table, 1)
    assert_same_rows(
        restart_and_read(job), run_sql(letters_sql.LETTER_ISSUES, messy_dir)
    )


@pytest.mark.parametrize(
    ("table", "batch_id"), [("citation_counts", 0), ("applications", 1)]
)
def test_application_table_matches_sql_after_restart(
    spark, messy_dir, inbox, tmp_path, stop_once, table, batch_id
):
    letters_dir = inbox("office_actions", backwards=True)
    job = ApplicationTracker(
        spark, letters_dir, tmp_path / "store", messy_dir, files_per_batch=1
    )
    stop_once(table, batch_id)
    expected = run_sql(applications_sql.APPLICATION_TABLE, messy_dir)
    assert_same_rows(restart_and_read(job), expected)


def test_job_starts_on_empty_source_and_processes_new_files(spark, messy_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    job = CitationCounter(spark, tmp_path / "inbox", tmp_path / "store")
    query = job.start(every="100 milliseconds")
    try:
        citations_df = spark.read.parquet(f"{messy_dir}/citations.parquet")
        citations_df.write.mode("append").parquet(str(tmp_path / "inbox"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), run_sql(letters_sql.CITATION_COUNTS, messy_dir))


def test_job_fails_on_missing_required_column(spark, inbox, tmp_path):
    with pytest.raises(MissingColumnsError):
        LetterLoader(spark, inbox("citations"), tmp_path / "store").catch_up()
