"""DuckDB SQL equivalents of the jobs in ``letters``."""

from claimcast.plans.loading_sql import LOADED_LETTERS, LOADED_REJECTIONS

REJECTION_SUMMARY_COUNTS = f"""
SELECT ifw_number, count(action_type) AS rejection_count,
       max(alice_in) AS alice_in, max(bilski_in) AS bilski_in,
       sum(is_102)::BIGINT AS is_102, sum(is_103)::BIGINT AS is_103
FROM ({LOADED_REJECTIONS})
WHERE ifw_number IS NOT NULL
GROUP BY ifw_number
"""

REJECTION_SUMMARY = f"""
SELECT * REPLACE ((is_102 > 0)::INT AS is_102, (is_103 > 0)::INT AS is_103)
FROM ({REJECTION_SUMMARY_COUNTS})
"""

CITATION_COUNTS = """
SELECT app_id, count(*) AS citation_count FROM citations WHERE app_id IS NOT NULL GROUP BY app_id
"""

LETTERS_WITH_REJECTIONS = f"""
SELECT letter.*, coalesce(rejection_count, 0) AS rejection_count,
       coalesce(alice_in, 0) AS alice_in, coalesce(bilski_in, 0) AS bilski_in,
       coalesce(is_102, 0) AS is_102, coalesce(is_103, 0) AS is_103
FROM ({LOADED_LETTERS}) letter LEFT JOIN ({REJECTION_SUMMARY}) USING (ifw_number)
"""

LETTER_ISSUES = f"""
SELECT app_id, ifw_number, document_cd, rejection_count, alice_in, bilski_in, is_102, is_103
FROM ({LETTERS_WITH_REJECTIONS})
"""

LETTERS_WITH_CITATIONS = f"""
SELECT letter.*, coalesce(citation_count, 0) AS citation_count
FROM ({LOADED_LETTERS}) letter LEFT JOIN ({CITATION_COUNTS}) USING (app_id)
"""

FILLED_COUNTS = f"""
SELECT letter.* EXCLUDE (document_cd), coalesce(citation_count, 0) AS citation_count
FROM ({LETTER_ISSUES}) letter LEFT JOIN ({CITATION_COUNTS}) USING (app_id)
"""

LETTERS_RAISING_ISSUES = f"""
SELECT ifw_number, mail_dt, rejection_count, is_103, alice_in
FROM ({LOADED_LETTERS}) JOIN ({REJECTION_SUMMARY_COUNTS}) USING (ifw_number)
WHERE rejection_count > 0
"""

FIRST_TEN_LETTERS = f"""
SELECT (row_number() OVER (ORDER BY app_id NULLS LAST, mail_dt NULLS LAST, ifw_number NULLS LAST,
                                    document_cd NULLS LAST))::INT AS position,
       app_id, mail_dt, ifw_number, document_cd, rejection_count,
       coalesce(citation_count, 0) AS citation_count
FROM ({LETTERS_WITH_REJECTIONS}) LEFT JOIN ({CITATION_COUNTS}) USING (app_id)
QUALIFY position <= 10
"""
