"""DuckDB SQL equivalents of the jobs in ``samples`` that do not depend on which rows are sampled.

``(2 * a * b + n - 1) // (2 * n)`` is ``a * b / n`` rounded to the nearest integer, with ties rounded down.
"""

_SPLIT_SIZE_CTES = """
WITH outcomes AS (
    SELECT max(allowed_claims) AS label FROM office_actions WHERE app_id IS NOT NULL GROUP BY app_id
), totals AS (
    SELECT count(*) AS n, count(*) FILTER (label = 1) AS p FROM outcomes WHERE label IN (0, 1)
), sizes AS (
    SELECT (n + 4) // 5 AS test_rows,
           coalesce((2 * test_rows * p + n - 1) // nullif(2 * n, 0), 0) AS test_ones,
           n - test_rows AS train_rows, p - test_ones AS train_ones,
           least(train_rows, 200000) AS sample_rows,
           coalesce((2 * sample_rows * train_ones + train_rows - 1) // nullif(2 * train_rows, 0), 0)
               AS sample_ones
    FROM totals
)
"""

CLASS_BALANCE = f"""
{_SPLIT_SIZE_CTES}
SELECT *, n_positive / nullif(n_rows, 0) AS positive_rate
FROM (SELECT 'train' AS split, train_rows AS n_rows, train_ones AS n_positive FROM sizes
      UNION ALL SELECT 'test', test_rows, test_ones FROM sizes
      UNION ALL SELECT 'subsample', sample_rows, sample_ones FROM sizes)
"""

POSITIVE_CLASS_WEIGHT = f"""
{_SPLIT_SIZE_CTES}
SELECT train_rows - train_ones AS n_negative, train_ones AS n_positive,
       nullif(n_negative, 0) / nullif(n_positive, 0) AS weight
FROM sizes
"""
