"""DuckDB SQL equivalents of the jobs in ``loading``."""

MAIL_TIME = r"""
CASE WHEN regexp_full_match(mail_dt, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      AND NOT starts_with(mail_dt, '0000')
     THEN try_cast(mail_dt AS TIMESTAMP) END
"""

LETTERS_WITHOUT_SCAN_METADATA = """
SELECT * EXCLUDE (header_missing, fp_missing, closing_missing, signature_type) FROM office_actions
"""

LOADED_LETTERS = (
    f"SELECT * REPLACE ({MAIL_TIME} AS mail_dt) FROM ({LETTERS_WITHOUT_SCAN_METADATA})"
)

MAIL_TIMESTAMPS = f"""
SELECT app_id, ifw_number, mail_dt AS mail_text, {MAIL_TIME} AS mail_dt FROM office_actions
"""

LOADED_REJECTIONS = """
SELECT *,
       CASE WHEN action_type = '102' THEN 1 ELSE 0 END AS is_102,
       CASE WHEN action_type = '103' THEN 1 ELSE 0 END AS is_103
FROM rejections
"""

STATUTE_FLAGS = (
    f"SELECT ifw_number, action_type, is_102, is_103 FROM ({LOADED_REJECTIONS})"
)

LOADED_CITATIONS = "SELECT * FROM citations"
