import pyarrow.parquet as pq
import pytest

from claimcast import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_writes_output_and_prints_result(small_dir, tmp_path, capsys):
    settings = '{"document_codes": ["CTRS"]}'
    cli.main(
        [
            "application_table",
            small_dir,
            "--output-dir",
            str(tmp_path),
            "--settings",
            settings,
        ]
    )
    assert "CTRS_count" in pq.read_table(tmp_path / "application_table").column_names
    assert "prosecution_days" in capsys.readouterr().out


def test_streaming_job_processes_available_data_and_writes_result(small_dir, tmp_path):
    input_dir, store_dir, result_dir = (
        str(tmp_path / name) for name in ("inbox", "store", "result")
    )
    citations = pq.read_table(f"{small_dir}/citations.parquet")
    pq.write_to_dataset(citations, input_dir)
    cli.main(["stream_citation_counts", input_dir, store_dir, "--result", result_dir])
    counts = pq.read_table(result_dir)["citation_count"].to_pylist()
    assert sum(counts) == len(citations["app_id"].drop_null())


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_batch_jobs())
