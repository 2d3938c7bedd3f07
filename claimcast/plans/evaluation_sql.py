"""DuckDB reference queries for the jobs in ``evaluation``.

ROC-AUC is computed here with the rank-sum formula, a different method from the one the jobs use.
"""

_VALID_PREDICTIONS = """
SELECT * FROM fit_predictions WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
"""

_FINAL_PREDICTIONS = f"""
SELECT * FROM ({_VALID_PREDICTIONS})
WHERE split = 'test' AND fit_id IN (SELECT fit_id FROM model_fits WHERE stage = 'final')
"""

_METRICS_TEMPLATE = """
SELECT {by}, count(*) AS n_rows,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       count(*) FILTER (label = 1 AND score > 0.5) AS tp,
       count(*) FILTER (label = 0 AND score > 0.5) AS fp,
       n_positive - tp AS fn, n_negative - fp AS tn,
       (tp + tn) / n_rows AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       (sum(midrank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS roc_auc,
       coalesce(avg(share_above) FILTER (label = 1), 0) AS pr_auc
FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank,
             avg(label) OVER (PARTITION BY {by} ORDER BY score DESC) AS share_above
      FROM ({rows}) WINDOW rising AS (PARTITION BY {by} ORDER BY score))
GROUP BY {by}
"""

METRICS_BY_FIT = _METRICS_TEMPLATE.format(rows=_VALID_PREDICTIONS, by="fit_id, split")

ACCURACY = f"SELECT fit_id, split, accuracy FROM ({METRICS_BY_FIT})"
PRECISION = f'SELECT fit_id, split, "precision" FROM ({METRICS_BY_FIT})'
RECALL = f"SELECT fit_id, split, recall FROM ({METRICS_BY_FIT})"
F1 = f"SELECT fit_id, split, f1 FROM ({METRICS_BY_FIT})"
ROC_AUC = (
    f"SELECT fit_id, split, n_positive, n_negative, roc_auc FROM ({METRICS_BY_FIT})"
)
AVERAGE_PRECISION = (
    f"SELECT fit_id, split, n_rows, n_positive, pr_auc FROM ({METRICS_BY_FIT})"
)
CURVE_AREA = (
    f"SELECT fit_id, split, roc_auc AS area FROM ({ROC_AUC}) WHERE roc_auc IS NOT NULL"
)

CONFUSION_RATIOS = f"""
SELECT fit_id, split, tp, fp, fn, tn, accuracy, "precision", recall, f1 FROM ({METRICS_BY_FIT})
"""

CONFUSION_MATRIX = f"""
SELECT fit_id, split, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
       unnest([tn, fp, fn, tp]) AS n_rows
FROM ({METRICS_BY_FIT})
"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT fit_id, split, score, sum(label) AS pos, sum(1 - label) AS neg
    FROM ({_VALID_PREDICTIONS}) GROUP BY ALL
), points AS (
    SELECT fit_id, split, score AS threshold,
           sum(neg) OVER falling / nullif(sum(neg) OVER whole, 0) AS fpr,
           sum(pos) OVER falling / nullif(sum(pos) OVER whole, 0) AS tpr
    FROM steps
    WINDOW whole AS (PARTITION BY fit_id, split),
           falling AS (PARTITION BY fit_id, split ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
         OR lead(pos) OVER falling IS DISTINCT FROM pos
         OR lead(neg) OVER falling IS DISTINCT FROM neg
    UNION ALL SELECT DISTINCT fit_id, split, 'infinity'::DOUBLE, 0, 0 FROM steps
)
SELECT fit_id, split,
       row_number() OVER (PARTITION BY fit_id, split ORDER BY threshold DESC) - 1 AS point,
       threshold, fpr, tpr, area
FROM points JOIN ({CURVE_AREA}) USING (fit_id, split)
"""

SCORE_CALIBRATION = f"""
SELECT run_id, stage, model, least(floor(score * 10), 9)::INT AS bin, count(*) AS n_rows,
       avg(score) AS mean_score, avg(label) AS positive_rate
FROM ({_VALID_PREDICTIONS}) JOIN model_fits USING (fit_id)
WHERE split = 'test' GROUP BY ALL
"""

EVALUATION_REPORT = f"""
SELECT fit_id, run_id, model, n_rows, accuracy, roc_auc, "precision", recall, f1
FROM ({_METRICS_TEMPLATE.format(rows=_FINAL_PREDICTIONS, by="fit_id")}) JOIN model_fits USING (fit_id)
"""

LATEST_METRICS = f"""
SELECT accuracy, roc_auc, "precision", recall, f1
FROM ({EVALUATION_REPORT}) ORDER BY run_id DESC, fit_id DESC LIMIT 1
"""

METRICS_LONG = f"""
SELECT fit_id, model AS "Model",
       unnest(['Accuracy', 'ROC AUC', 'Precision', 'Recall', 'F1']) AS "Metric",
       unnest([accuracy, roc_auc, "precision", recall, f1]) AS "Score"
FROM ({EVALUATION_REPORT})
"""

METRICS_BY_ART_UNIT = f"""
SELECT fit_id, art_unit, n_rows, n_positive, accuracy, roc_auc, "precision", recall, f1
FROM ({_METRICS_TEMPLATE.format(rows=_FINAL_PREDICTIONS, by="fit_id, art_unit")})
"""

PRECISION_RECALL_CURVE = f"""
SELECT DISTINCT fit_id, score AS threshold, count(*) OVER falling AS n_flagged,
       (sum(label) OVER falling)::BIGINT AS true_positives,
       true_positives / n_flagged AS "precision",
       coalesce(true_positives / nullif(sum(label) OVER (PARTITION BY fit_id), 0), 0) AS recall
FROM ({_FINAL_PREDICTIONS}) WINDOW falling AS (PARTITION BY fit_id ORDER BY score DESC)
"""

BEST_F1_THRESHOLD = f"""
WITH tried AS (
    SELECT fit_id, threshold, curve."precision", curve.recall,
           2 * true_positives / (n_flagged + n_positive) AS f1, usual.f1 AS default_f1
    FROM ({PRECISION_RECALL_CURVE}) curve
    JOIN ({_METRICS_TEMPLATE.format(rows=_FINAL_PREDICTIONS, by="fit_id")}) usual USING (fit_id)
    WHERE n_positive > 0
)
SELECT * FROM tried QUALIFY row_number() OVER (PARTITION BY fit_id ORDER BY f1 DESC, threshold DESC) = 1
"""
