"""DuckDB reference queries for the jobs in ``applications``."""

from claimcast.plans.letters_sql import CITATION_COUNTS, LETTERS_WITH_REJECTIONS
from claimcast.plans.loading_sql import LOADED_LETTERS

FIRST_ACTION_ATTRIBUTES = f"""
SELECT app_id, art_unit, uspc_class, uspc_subclass
FROM ({LOADED_LETTERS})
WHERE app_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY app_id
    ORDER BY mail_dt NULLS LAST, ifw_number NULLS LAST, art_unit NULLS LAST,
             uspc_class NULLS LAST, uspc_subclass NULLS LAST) = 1
"""

APPLICATION_ROLLUP = f"""
SELECT app_id, count(*) AS app_id_count,
       max(rejection_fp_mismatch) AS rejection_fp_mismatch, max(rejection_101) AS rejection_101,
       max(rejection_102) AS rejection_102, max(rejection_103) AS rejection_103,
       max(rejection_112) AS rejection_112, max(rejection_dp) AS rejection_dp,
       max(objection) AS objection, max(allowed_claims) AS allowed_claims,
       max(cite102_gt1) AS cite102_gt1, max(cite103_gt3) AS cite103_gt3,
       max(cite103_eq1) AS cite103_eq1, max(alice_in) AS alice_in, max(bilski_in) AS bilski_in,
       coalesce(sum(cite103_max), 0)::BIGINT AS cite103_max,
       sum(rejection_count)::BIGINT AS rejection_count,
       sum(is_102)::BIGINT AS is_102, sum(is_103)::BIGINT AS is_103,
       min(mail_dt) AS first_mail_date, max(mail_dt) AS last_mail_date,
       coalesce(max(citation_count), 0) AS citation_count
FROM ({LETTERS_WITH_REJECTIONS}) LEFT JOIN ({CITATION_COUNTS}) USING (app_id)
WHERE app_id IS NOT NULL
GROUP BY app_id
"""

PROSECUTION_DAYS = f"""
SELECT app_id, min(mail_dt) AS first_mail_date, max(mail_dt) AS last_mail_date,
       date_diff('second', min(mail_dt), max(mail_dt)) // 86400 AS prosecution_days
FROM ({LOADED_LETTERS})
WHERE app_id IS NOT NULL
GROUP BY app_id
"""

APPLICATION_TABLE = f"""
SELECT earliest.*, totals.* EXCLUDE (app_id), CTFR_count, CTNF_count, prosecution_days
FROM ({FIRST_ACTION_ATTRIBUTES}) earliest
JOIN ({APPLICATION_ROLLUP}) totals USING (app_id)
JOIN ({PROSECUTION_DAYS}) USING (app_id)
LEFT JOIN (
    SELECT app_id, count(*) FILTER (document_cd = 'CTFR') AS CTFR_count,
           count(*) FILTER (document_cd = 'CTNF') AS CTNF_count
    FROM office_actions WHERE document_cd IS NOT NULL GROUP BY app_id
) USING (app_id)
"""

APPLICATIONS_WITH_LAST_BATCH = f"""
WITH deliveries AS (
    SELECT app_id, loaded_at FROM office_actions
    UNION ALL SELECT app_id, loaded_at FROM citations
    UNION ALL SELECT letter.app_id, issue.loaded_at
              FROM office_actions letter JOIN rejections issue USING (ifw_number)
), latest AS (
    SELECT app_id,
           max(CASE WHEN loaded_at >= TIMESTAMPTZ '2022-01-01 00:00:00+00' THEN 3
                    WHEN loaded_at >= TIMESTAMPTZ '2021-01-01 00:00:00+00' THEN 2
                    ELSE 1 END) AS last_batch
    FROM deliveries GROUP BY app_id
)
SELECT * FROM ({APPLICATION_TABLE}) JOIN latest USING (app_id)
"""

DOCUMENT_TYPE_COUNTS = """
WITH counts AS (
    SELECT app_id, document_cd, count(*) AS n FROM office_actions
    WHERE app_id IS NOT NULL AND document_cd IS NOT NULL GROUP BY ALL
), listed AS (
    SELECT DISTINCT app_id, (SELECT list_sort(list(DISTINCT document_cd)) FROM counts) AS codes
    FROM counts
), cells AS (
    SELECT app_id, unnest(codes) AS document_cd, generate_subscripts(codes, 1) AS place FROM listed
)
SELECT app_id, document_cd, document_cd || '_count' AS column_name,
       (place - 1)::INT AS column_index, coalesce(n, 0) AS letter_count
FROM cells LEFT JOIN counts USING (app_id, document_cd)
"""

HISTORY_BEFORE_ALLOWANCE = f"""
WITH dated AS (
    SELECT *, min(mail_dt) FILTER (allowed_claims = 1) OVER (PARTITION BY app_id) AS allowed_at
    FROM ({LETTERS_WITH_REJECTIONS}) WHERE app_id IS NOT NULL
), marked AS (
    SELECT *, mail_dt IS NOT NULL AND (allowed_at IS NULL OR allowed_at > mail_dt) AS earlier
    FROM dated
)
SELECT app_id, allowed_at, count(*) AS app_id_count, count(*) FILTER (earlier) AS earlier_letters,
       coalesce(sum(rejection_count) FILTER (earlier), 0)::BIGINT AS rejection_count,
       coalesce(sum(is_102) FILTER (earlier), 0)::BIGINT AS is_102,
       coalesce(sum(is_103) FILTER (earlier), 0)::BIGINT AS is_103,
       date_diff('second', min(mail_dt) FILTER (earlier), max(mail_dt) FILTER (earlier)) // 86400
           AS prosecution_days
FROM marked GROUP BY app_id, allowed_at
"""
