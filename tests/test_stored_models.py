"""Test scores and explanations from models stored as tables against a row-by-row reference implementation."""

import math
import shutil
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

from claimcast.models import tabled
from claimcast.operators.applications import CATEGORIES
from claimcast.plans import applications_sql, scoring
from claimcast.sources.schemas import MissingColumnsError
from tests.support import assert_same_rows, run_sql

TABLES = ("stored_models", "stored_features", "stored_nodes")


def brute_force_contributions(data_dir: str, model_dir: str) -> dict:
    """Return the base value and feature contributions for each model and application."""
    models, features, nodes = (
        pq.read_table(f"{model_dir}/{name}.parquet").to_pylist() for name in TABLES
    )
    features_by_id = {feature["feature_id"]: feature for feature in features}
    nodes_by_key = {
        (node["model_id"], node["tree"], node["position"]): node for node in nodes
    }
    roots = [node for node in nodes if node["position"] == 1]
    linear_terms = [f for f in features if f["coefficient"]]
    letters = pq.read_table(f"{data_dir}/office_actions.parquet").to_pylist()
    document_counts = Counter(
        (letter["app_id"], letter["document_cd"]) for letter in letters
    )
    explanations = {}

    def get_scaled_value(row: dict, feature: dict) -> float | None:
        name = feature["column_name"]
        level = feature["level"]
        value = row.get(name)
        if name in CATEGORIES:
            value = ("nan" if value is None else str(value)) == level
        elif name == "document_cd" and row["CTFR_count"] is not None:
            value = document_counts[row["app_id"], level]
        return None if value is None else (value - feature["mean"]) / feature["scale"]

    for row in run_sql(applications_sql.APPLICATION_TABLE, data_dir).to_pylist():
        contributions = {
            model["model_id"]: Counter(base=model["intercept"]) for model in models
        }
        for feature in linear_terms:
            contributions[feature["model_id"]][feature["column_name"]] += feature[
                "coefficient"
            ] * (get_scaled_value(row, feature) or 0)
        for node in roots:
            contributions[node["model_id"]]["base"] += node["value"]
            while feature := features_by_id.get(node["feature_id"]):
                x = get_scaled_value(row, feature)
                go_left = node["null_left"] if x is None else x <= node["threshold"]
                child = nodes_by_key[
                    node["model_id"], node["tree"], 2 * node["position"] + (not go_left)
                ]
                contributions[node["model_id"]][feature["column_name"]] += (
                    child["value"] - node["value"]
                )
                node = child
        explanations |= {
            (model_id, row["app_id"]): values
            for model_id, values in contributions.items()
        }
    return explanations


@pytest.mark.parametrize(
    ("folder", "rows_per_broadcast"), [("small_dir", 1_000_000), ("messy_dir", 50_000)]
)
def test_scores_and_contributions_match_reference(
    spark, request, small_dir, monkeypatch, folder, rows_per_broadcast
):
    monkeypatch.setattr(tabled, "ROWS_PER_BROADCAST", rows_per_broadcast)
    data_dir = request.getfixturevalue(folder)
    expected = brute_force_contributions(data_dir, small_dir)
    links = (
        pd.read_parquet(f"{small_dir}/stored_models.parquet").set_index("model_id").link
    )
    explanations_df = scoring.explain_stored_scores(spark, data_dir, small_dir)
    scores = {
        row[:2]: row[2:]
        for row in scoring.score_with_stored_model(spark, data_dir, small_dir).collect()
    }
    assert len(explanations_df.columns) == 27 and explanations_df.columns[-2:] == [
        "document_cd",
        "prosecution_days",
    ]
    assert scores.keys() == expected.keys()
    for row in explanations_df.collect():
        contributions = expected.pop(row[:2])
        assert row[2:] == pytest.approx(
            (
                contributions.total(),
                *(contributions[name] for name in explanations_df.columns[3:]),
            ),
            abs=1e-9,
        )
        score = (
            1 / (1 + math.exp(-row.margin))
            if links[row.model_id] == "logit"
            else row.margin
        )
        assert scores[row[:2]] == pytest.approx((score, int(score > 0.5)))
    assert not expected


def test_scoring_handles_empty_input_and_missing_outcome_column(
    spark, small_dir, empty_dir, tmp_path
):
    shutil.copytree(empty_dir, tmp_path, dirs_exist_ok=True)
    assert scoring.score_with_stored_model(spark, tmp_path, small_dir).isEmpty()
    letters = pq.read_table(f"{small_dir}/office_actions.parquet")
    pq.write_table(letters, tmp_path / "office_actions.parquet")
    expected = scoring.score_with_stored_model(spark, tmp_path, small_dir)
    pq.write_table(
        letters.drop_columns("allowed_claims"), tmp_path / "office_actions.parquet"
    )
    assert_same_rows(
        scoring.score_with_stored_model(spark, tmp_path, small_dir), expected
    )


@pytest.mark.parametrize(
    ("table", "damage", "error"),
    [
        (
            "stored_models",
            lambda pdf: pdf.assign(link="probit"),
            tabled.UndefinedModelError,
        ),
        (
            "stored_features",
            lambda pdf: pdf.assign(scale=0.0),
            tabled.UndefinedModelError,
        ),
        (
            "stored_features",
            lambda pdf: pdf[pdf.column_name != "objection"],
            tabled.UndefinedModelError,
        ),
        (
            "stored_nodes",
            lambda pdf: pdf[pdf.position != 3],
            tabled.UndefinedModelError,
        ),
        (
            "stored_nodes",
            lambda pdf: pdf.drop(columns="threshold"),
            MissingColumnsError,
        ),
    ],
)
def test_rejects_corrupt_model(spark, small_dir, tmp_path, table, damage, error):
    for name in TABLES:
        pdf = pd.read_parquet(f"{small_dir}/{name}.parquet")
        (damage(pdf) if name == table else pdf).to_parquet(
            tmp_path / f"{name}.parquet", index=False
        )
    with pytest.raises(error):
        scoring.score_with_stored_model(spark, small_dir, tmp_path)
