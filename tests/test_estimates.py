"""Check sketch-based estimates against brute-force results, within their documented error bounds."""

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from claimcast.plans import evaluation, features, inputs, profiles
from tests.support import pairwise_auc, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write large final-stage fits with tightly clustered, heavily tied or highly skewed scores."""
    rng = np.random.default_rng(0)
    labels = (rng.random(30_000) < 0.1).astype(int)
    base_scores = 1 / (1 + np.exp(-labels - rng.normal(size=len(labels))))
    distributions = [
        0.5 + base_scores * 1e-12,
        base_scores.round(1),
        base_scores**40,
        np.minimum(base_scores, 0.5),
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        model_fits=[
            {"fit_id": fit_id, "stage": "final"} for fit_id in range(len(distributions))
        ],
        fit_predictions=[
            {"fit_id": fit_id, "split": "test", "label": label, "score": score}
            for fit_id, scores in enumerate(distributions)
            for label, score in zip(labels, scores)
        ],
    )


@pytest.mark.parametrize("folder", ["medium_dir", "messy_dir", "crowded_dir"])
def test_approx_roc_auc_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    groups = dict(
        list(
            inputs.load_predictions(spark, data_dir)
            .toPandas()
            .groupby(["fit_id", "split"])
        )
    )
    estimates = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        predictions = groups[row.fit_id, row.split]
        assert (row.n_positive, row.n_negative) == (
            predictions.label.sum(),
            (1 - predictions.label).sum(),
        )
        assert row.roc_auc == pytest.approx(
            pairwise_auc(predictions.label, predictions.score), abs=0.0035
        )


@pytest.mark.parametrize("folder", ["medium_dir", "messy_dir", "crowded_dir"])
def test_approx_roc_curve_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    curves = evaluation.approx_roc_curve(spark, data_dir).orderBy("point").toPandas()
    predictions_by_fit = (
        inputs.load_held_out_predictions(spark, data_dir, "final")
        .toPandas()
        .groupby("fit_id")
    )
    assert set(curves.fit_id) == {
        fit_id
        for fit_id, predictions in predictions_by_fit
        if predictions.label.nunique() == 2
    }
    for fit_id, curve in curves.groupby("fit_id"):
        predictions = predictions_by_fit.get_group(fit_id)
        thresholds = np.append(np.unique(predictions.score), np.inf)
        negatives, positives = (
            np.sort(predictions.score[predictions.label == label]) for label in (0, 1)
        )
        fpr = 1 - negatives.searchsorted(thresholds) / len(negatives)
        tpr = 1 - positives.searchsorted(thresholds) / len(positives)
        assert curve.fpr.tolist() == [point / 100 for point in range(101)]
        assert curve.tpr.is_monotonic_increasing and curve.tpr.iloc[-1] == 1
        for x, y in zip(curve.fpr, curve.tpr):
            assert tpr[fpr <= x - 0.005].max(initial=0) - 0.005 <= y
            assert y <= tpr[fpr <= x + 0.005].max() + 0.005


@pytest.mark.parametrize("folder", ["large_dir", "messy_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profile = profiles.approx_distinct_profile(spark, data_dir).collect()
    assert len(profile) == 37
    for row in profile:
        values = pq.read_table(
            f"{data_dir}/{row.table_name}.parquet", columns=[row.column_name]
        )[0]
        assert row.non_null_count == pc.count(values).as_py()
        assert row.approx_distinct == pytest.approx(
            pc.count_distinct(values).as_py(), rel=0.05
        )


@pytest.mark.parametrize("folder", ["large_dir", "messy_dir"])
def test_approx_quantiles_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    model_pdf = features.model_frame(spark, data_dir).toPandas()
    quantiles = features.approx_feature_quantiles(spark, data_dir).collect()
    assert (
        len(quantiles)
        == 5
        * (model_pdf.groupby("label")[model_pdf.columns[5:]].count() > 0).sum().sum()
    )
    for row in quantiles:
        values = model_pdf[row.feature][model_pdf.label == row.label].dropna()
        probability = row.percent / 100
        assert row.n_values == len(values) and (values == row.value).any()
        assert (values < row.value).sum() <= (probability + 0.001) * len(values) + 1
        assert (values <= row.value).sum() >= (probability - 0.001) * len(values) - 1
