"""DuckDB SQL equivalents of the jobs in ``fit_logs``."""

from claimcast.plans.evaluation_sql import METRICS_BY_FIT

_METRICS = "['roc_auc', 'pr_auc', 'accuracy', 'recall', 'f1']"
_FOLD_AGGREGATE_TEMPLATE = "CASE WHEN count({1}) = count(*) THEN round({0}({1}), 9) END"

FOLD_SCORES = f"""
SELECT fit_id, run_id, candidate, fold, split, unnest({_METRICS}) AS metric,
       unnest([roc_auc, pr_auc, accuracy, recall, f1]) AS value
FROM ({METRICS_BY_FIT}) JOIN model_fits USING (fit_id)
WHERE stage = 'search'
"""

SEARCH_RESULTS = f"""
WITH scores AS ({FOLD_SCORES}), summary AS (
    SELECT run_id, candidate, metric, count(*)::INT AS n_fits,
           max(n_estimators) AS n_estimators, max(max_depth) AS max_depth, max(gamma) AS gamma,
           max(subsample) AS subsample, max(learning_rate) AS learning_rate,
           {_FOLD_AGGREGATE_TEMPLATE.format("avg", "held_out")} AS mean_test,
           {_FOLD_AGGREGATE_TEMPLATE.format("stddev_pop", "held_out")} AS std_test,
           {_FOLD_AGGREGATE_TEMPLATE.format("avg", "training")} AS mean_train,
           {_FOLD_AGGREGATE_TEMPLATE.format("stddev_pop", "training")} AS std_train,
           round(avg(fit_time), 9) AS mean_fit_time,
           round(stddev_pop(fit_time), 9) AS std_fit_time,
           round(avg(score_time), 9) AS mean_score_time,
           round(stddev_pop(score_time), 9) AS std_score_time
    FROM (SELECT *, unnest({_METRICS}) AS metric FROM model_fits
          WHERE stage = 'search' AND candidate IS NOT NULL)
    LEFT JOIN (SELECT fit_id, metric, value AS held_out FROM scores WHERE split = 'test')
        USING (fit_id, metric)
    LEFT JOIN (SELECT fit_id, metric, value AS training FROM scores WHERE split = 'train')
        USING (fit_id, metric)
    GROUP BY run_id, candidate, metric
)
SELECT *, (rank() OVER (PARTITION BY run_id, metric ORDER BY mean_test DESC NULLS LAST))::INT
              AS rank_test
FROM summary
"""

TOP_CANDIDATES = f"""
WITH wide AS (
    SELECT run_id, candidate, n_estimators, max_depth, gamma, subsample, learning_rate,
           max(mean_test) FILTER (metric = 'roc_auc') AS mean_test_roc_auc,
           max(mean_test) FILTER (metric = 'pr_auc') AS mean_test_pr_auc,
           max(mean_test) FILTER (metric = 'accuracy') AS mean_test_accuracy,
           max(mean_test) FILTER (metric = 'recall') AS mean_test_recall,
           max(mean_test) FILTER (metric = 'f1') AS mean_test_f1,
           mean_fit_time
    FROM ({SEARCH_RESULTS}) GROUP BY ALL
)
SELECT run_id,
       (row_number() OVER (PARTITION BY run_id
                           ORDER BY mean_test_roc_auc DESC NULLS LAST, candidate))::INT AS position,
       * EXCLUDE (run_id)
FROM wide QUALIFY position <= 50
"""

PARAMETER_EFFECTS = f"""
SELECT run_id, parameter, value, count(*)::INT AS n_candidates, avg(mean_test) AS mean_auc,
       max(mean_test) AS best_auc, avg(mean_train) AS mean_train_auc,
       avg(mean_fit_time) AS mean_fit_time
FROM (SELECT *,
             unnest(['n_estimators', 'max_depth', 'gamma', 'subsample', 'learning_rate'])
                 AS parameter,
             unnest([n_estimators, max_depth, gamma, subsample, learning_rate]) AS value
      FROM ({SEARCH_RESULTS})
      WHERE metric = 'roc_auc' AND mean_test IS NOT NULL AND mean_train IS NOT NULL)
WHERE value IS NOT NULL GROUP BY run_id, parameter, value
"""

LEADERBOARD = f"""
WITH models AS (
    SELECT run_id, model,
           {_FOLD_AGGREGATE_TEMPLATE.format("avg", "roc_auc")} AS cv_auc_mean,
           {_FOLD_AGGREGATE_TEMPLATE.format("stddev_pop", "roc_auc")} AS cv_auc_std,
           sum(coalesce(fit_time, 0) + coalesce(score_time, 0)) AS seconds, seconds / 60 AS minutes,
           coalesce(sum(n_rows), 0)::BIGINT AS n_rows
    FROM model_fits
    LEFT JOIN (SELECT * FROM ({METRICS_BY_FIT}) WHERE split = 'test') USING (fit_id)
    WHERE stage = 'baseline' GROUP BY run_id, model
)
SELECT *, (row_number() OVER (PARTITION BY run_id ORDER BY cv_auc_mean DESC NULLS LAST, model))::INT
              AS position
FROM models
"""

# DeLong placement value of an example, computed from its overall and within-class midranks.
_PLACEMENT_TEMPLATE = """
abs(1 - label - (
    rank() OVER (PARTITION BY pair ORDER BY {0}) + count(*) OVER (PARTITION BY pair, {0}) / 2
    - rank() OVER (PARTITION BY pair, label ORDER BY {0}) - count(*) OVER (PARTITION BY pair, label, {0}) / 2
) / nullif(count(*) OVER (PARTITION BY pair) - count(*) OVER (PARTITION BY pair, label), 0))
"""

BASELINE_AUC_DIFFERENCES = f"""
WITH examples AS (
    SELECT run_id, model, example_id, max(label) AS label, max(score) AS score
    FROM fit_predictions JOIN model_fits USING (fit_id)
    WHERE stage = 'baseline' AND split = 'test' AND label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
    GROUP BY ALL
), models AS (
    SELECT DISTINCT run_id, model FROM examples
), paired AS (
    SELECT (a.run_id, a.model, b.model) AS pair, a.label, a.score AS score_a, b.score AS score_b
    FROM examples a JOIN examples b USING (run_id, example_id, label)
), placed AS (
    SELECT pair, label, {_PLACEMENT_TEMPLATE.format("score_a")} AS place_a, {_PLACEMENT_TEMPLATE.format("score_b")} AS place_b
    FROM paired
)
SELECT a.run_id, a.model AS model_a, b.model AS model_b,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       avg(place_a) FILTER (label = 1) AS auc_a, avg(place_b) FILTER (label = 1) AS auc_b,
       sqrt(var_samp(place_a - place_b) FILTER (label = 1) / n_positive
            + var_samp(place_a - place_b) FILTER (label = 0) / n_negative) AS std_error
FROM models a JOIN models b ON a.run_id = b.run_id AND a.model < b.model
LEFT JOIN placed ON pair = (a.run_id, a.model, b.model)
GROUP BY a.run_id, a.model, b.model
"""
