"""Tests for report output files, read back without Spark."""

import json

import pytest

from claimcast.plans import evaluation, fit_logs
from tests.support import read_csv_report


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (fit_logs.rank_models, "leaderboard"),
        (fit_logs.top_candidates, "top_candidates"),
    ],
)
def test_csv_is_sorted_by_rank_and_overwritten_on_rerun(
    spark, small_dir, messy_dir, tmp_path, job, name
):
    job(spark, small_dir, tmp_path)
    result_df = job(spark, messy_dir, tmp_path)
    report_pdf = read_csv_report(tmp_path / name)
    assert list(report_pdf.columns) == result_df.columns
    expected_order = sorted(result_df.select("run_id", "position").collect())
    assert list(zip(report_pdf.run_id, report_pdf.position)) == expected_order


def test_wide_csv_matches_search_results(spark, medium_dir, tmp_path):
    fit_logs.write_results_csv(spark, medium_dir, tmp_path)
    report_pdf = read_csv_report(tmp_path / "search_results").set_index(
        ["run_id", "candidate"]
    )
    for row in fit_logs.search_results(spark, medium_dir).dropna().collect():
        wide_row = report_pdf.loc[row.run_id, row.candidate]
        for statistic in ("mean_test", "std_train", "rank_test"):
            assert wide_row[f"{statistic}_{row.metric}"] == row[statistic]


def test_json_has_one_object_per_final_fit(spark, small_dir, messy_dir, tmp_path):
    evaluation.evaluation_report(spark, small_dir, tmp_path)
    report_rows = evaluation.evaluation_report(spark, messy_dir, tmp_path).collect()
    files = (tmp_path / "evaluation_report").glob("*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert {record["fit_id"]: record for record in records} == {
        row.fit_id: row.asDict() for row in report_rows
    }
