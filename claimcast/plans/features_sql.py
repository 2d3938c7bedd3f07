"""DuckDB reference queries for the jobs in ``features``."""

from claimcast.operators.applications import CATEGORIES
from claimcast.plans.applications_sql import APPLICATION_TABLE

# Numeric features, in feature vector order.
NUMERIC_FEATURES = """
app_id_count rejection_fp_mismatch rejection_101 rejection_102 rejection_103 rejection_112
rejection_dp objection cite102_gt1 cite103_gt3 cite103_eq1 alice_in bilski_in cite103_max
rejection_count is_102 is_103 citation_count CTFR_count CTNF_count prosecution_days
""".split()

_FEATURE_CTES = f"""
WITH frame AS MATERIALIZED (
    SELECT app_id, allowed_claims AS label,
           {", ".join(f"coalesce({name}::VARCHAR, 'nan') AS {name}" for name in CATEGORIES)},
           {", ".join(f"{name}::DOUBLE AS {name}" for name in NUMERIC_FEATURES)},
           coalesce(first_mail_date < TIMESTAMP '2020-01-01', false) AS is_training
    FROM ({APPLICATION_TABLE}) WHERE allowed_claims IN (0, 1)
), categories AS (
    SELECT app_id, label, is_training, unnest(range({len(CATEGORIES)})) AS place,
           unnest({list(CATEGORIES)}) AS feature, unnest([{", ".join(CATEGORIES)}]) AS level
    FROM frame
), numbers AS (
    SELECT app_id, label, is_training, unnest(range({len(NUMERIC_FEATURES)})) AS place,
           unnest({NUMERIC_FEATURES}) AS feature, unnest([{", ".join(NUMERIC_FEATURES)}]) AS value
    FROM frame
), levels AS (
    SELECT feature, level, (row_number() OVER (ORDER BY place, level) - 1)::INT AS feature_index
    FROM (SELECT DISTINCT place, feature, level FROM categories WHERE is_training)
), indicators AS (
    SELECT app_id, feature_index, feature || '=' || level AS feature, 1::DOUBLE AS value
    FROM categories JOIN levels USING (feature, level)
), scaling AS (
    SELECT feature, count(value) AS n_values, avg(value) AS mean,
           CASE WHEN min(value) = max(value) THEN 1 ELSE stddev_pop(value) END AS scale
    FROM (SELECT unnest({NUMERIC_FEATURES}) AS feature)
    LEFT JOIN (SELECT * FROM numbers WHERE is_training) USING (feature)
    GROUP BY feature
), encoded AS (
    SELECT *, (place + (SELECT count(*) FROM levels))::INT AS feature_index,
           (value - mean) / scale AS scaled
    FROM numbers JOIN scaling USING (feature)
)
"""

MODEL_FRAME = f"{_FEATURE_CTES} SELECT * EXCLUDE (is_training) FROM frame"

ONE_HOT_INDEXES = f"""
{_FEATURE_CTES}
SELECT app_id, is_training,
       max(feature_index) FILTER (feature = 'art_unit') AS art_unit_index,
       max(feature_index) FILTER (feature = 'uspc_class') AS uspc_class_index,
       max(feature_index) FILTER (feature = 'uspc_subclass') AS uspc_subclass_index,
       (SELECT count(*) FROM levels)::INT AS width
FROM categories LEFT JOIN levels USING (feature, level)
GROUP BY app_id, is_training
"""

SCALER_STATISTICS = f"{_FEATURE_CTES} SELECT * FROM scaling"

STANDARDISED_FEATURES = f"""
{_FEATURE_CTES}
SELECT app_id, is_training,
       {", ".join(f"max(scaled) FILTER (feature = '{name}') AS {name}" for name in NUMERIC_FEATURES)}
FROM encoded GROUP BY app_id, is_training
"""

SCALED_ENTRIES = f"""
{_FEATURE_CTES}
SELECT * FROM indicators UNION ALL SELECT app_id, feature_index, feature, scaled FROM encoded
"""

PASSTHROUGH_ENTRIES = f"""
{_FEATURE_CTES}
SELECT * FROM indicators
UNION ALL SELECT app_id, feature_index, feature, value FROM encoded WHERE value IS DISTINCT FROM 0
"""

UNSEEN_CATEGORIES = f"""
{_FEATURE_CTES}
SELECT feature, count(DISTINCT feature_index) AS training_levels,
       count(*) FILTER (NOT is_training) AS held_out_rows,
       count(level) FILTER (feature_index IS NULL) AS unseen_rows,
       count(DISTINCT level) FILTER (feature_index IS NULL) AS unseen_levels
FROM (SELECT unnest({list(CATEGORIES)}) AS feature)
LEFT JOIN categories USING (feature) LEFT JOIN levels USING (feature, level)
GROUP BY feature
"""

ALLOWANCE_RATE_BY_CATEGORY = f"""
{_FEATURE_CTES}
SELECT feature, level, count(*) AS n_applications, sum(label)::BIGINT AS n_positive,
       n_positive / n_applications AS positive_rate
FROM categories GROUP BY feature, level
"""

SINGLE_FEATURE_AUC = f"""
{_FEATURE_CTES}, ranked AS (
    SELECT feature, label, (rank() OVER rising + count(*) OVER rising) / 2 AS midrank
    FROM numbers WHERE value IS NOT NULL WINDOW rising AS (PARTITION BY feature ORDER BY value)
)
SELECT feature, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(midrank * label) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS roc_auc
FROM (SELECT unnest({NUMERIC_FEATURES}) AS feature) LEFT JOIN ranked USING (feature)
GROUP BY feature
"""

FEATURE_DRIFT = f"""
{_FEATURE_CTES}, dated AS (
    SELECT app_id, year(first_mail_date)::INT AS year FROM ({APPLICATION_TABLE}) WHERE first_mail_date IS NOT NULL
), ranked AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value) AS nth,
           count(*) OVER (PARTITION BY feature) AS n
    FROM numbers WHERE is_training AND value IS NOT NULL
), cuts AS (
    SELECT feature, value AS cut FROM ranked JOIN range(1, 10) deciles(k) ON nth = (k * n + 9) // 10
), binned AS (
    SELECT app_id, is_training, feature, feature_index AS bin FROM categories LEFT JOIN levels USING (feature, level)
    UNION ALL
    SELECT app_id, is_training, feature, CASE WHEN value IS NOT NULL THEN count(*) FILTER (cut < value) END
    FROM numbers LEFT JOIN cuts USING (feature) GROUP BY app_id, is_training, feature, value
), counted AS (
    SELECT later.year, feature, count(*) FILTER (is_training) AS trained, count(*) FILTER (NOT is_training) AS seen
    FROM binned JOIN dated USING (app_id)
    JOIN (SELECT DISTINCT year FROM frame JOIN dated USING (app_id) WHERE NOT is_training) later
        ON is_training OR later.year = dated.year
    GROUP BY later.year, feature, bin
), shares AS (
    SELECT *, greatest(trained / sum(trained) OVER whole, 0.0001) AS p,
           greatest(seen / sum(seen) OVER whole, 0.0001) AS q
    FROM counted WINDOW whole AS (PARTITION BY year, feature)
)
SELECT year, feature, sum(trained)::BIGINT AS n_train, sum(seen)::BIGINT AS n_rows, sum((q - p) * ln(q / p)) AS psi
FROM shares GROUP BY year, feature HAVING n_train > 0
"""
