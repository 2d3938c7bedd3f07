"""DuckDB SQL equivalents of the jobs in ``profiles``."""

from claimcast.operators.applications import CATEGORIES
from claimcast.plans.applications_sql import FIRST_ACTION_ATTRIBUTES
from claimcast.plans.loading_sql import MAIL_TIME
from claimcast.sources.schemas import PROSECUTION_SOURCES

TABLE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{source.name}' AS table_name, '{name}' AS column_name, {index} AS column_index,
           '{data_type.simpleString()}' AS data_type, count(*) AS row_count,
           {len(source.types)} AS column_count, count(*) - count({name}) AS null_count
    FROM {source.name}
    """
    for source in PROSECUTION_SOURCES
    for index, (name, data_type) in enumerate(source.types.items())
)

_DUPLICATE_COUNT_TEMPLATE = (
    "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {0}))"
)
_ORPHAN_COUNT_TEMPLATE = """count({0}) FILTER (
    NOT EXISTS (SELECT 1 FROM office_actions letter WHERE letter.{0} = checked.{0}))"""
_CHECKS = {
    "office_actions": {
        "repeated_row": _DUPLICATE_COUNT_TEMPLATE.format("office_actions"),
        "null_app_id": "count(*) - count(app_id)",
        "null_ifw_number": "count(*) - count(ifw_number)",
        "repeated_ifw_number": "count(ifw_number) - count(DISTINCT ifw_number)",
        "unreadable_mail_dt": f"count(mail_dt) - count({MAIL_TIME})",
        "bad_label": "count(*) - count(*) FILTER (allowed_claims IN (0, 1))",
    },
    "rejections": {
        "repeated_row": _DUPLICATE_COUNT_TEMPLATE.format("rejections"),
        "null_ifw_number": "count(*) - count(ifw_number)",
        "null_action_type": "count(*) - count(action_type)",
        "orphan": _ORPHAN_COUNT_TEMPLATE.format("ifw_number"),
    },
    "citations": {
        "repeated_row": _DUPLICATE_COUNT_TEMPLATE.format("citations"),
        "null_app_id": "count(*) - count(app_id)",
        "orphan": _ORPHAN_COUNT_TEMPLATE.format("app_id"),
    },
}

SOURCE_INTEGRITY = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{check_name}' AS check_name, {count_expr} AS n_rows,
           count(*) AS table_rows
    FROM {table} checked
    """
    for table, checks in _CHECKS.items()
    for check_name, count_expr in checks.items()
)

ATTRIBUTE_CHANGES = " UNION ALL ".join(f"""
    SELECT app_id, '{name}' AS attribute, kept.{name}::VARCHAR AS kept_value,
           count(DISTINCT letter.{name}) AS n_values,
           count(letter.{name}) FILTER (letter.{name} IS DISTINCT FROM kept.{name})
               AS n_other_letters
    FROM office_actions letter JOIN ({FIRST_ACTION_ATTRIBUTES}) kept USING (app_id)
    GROUP BY app_id, kept.{name} HAVING n_values > 1
    """ for name in CATEGORIES)

STATUTE_FLAG_AGREEMENT = " UNION ALL ".join(f"""
    SELECT '{statute}' AS statute, letter_flag, listed, count(*) AS n_letters
    FROM (SELECT rejection_{statute} AS letter_flag,
                 (EXISTS (SELECT 1 FROM rejections issue
                          WHERE issue.ifw_number = letter.ifw_number
                            AND action_type = '{statute}'))::INT AS listed
          FROM office_actions letter)
    GROUP BY letter_flag, listed
    """ for statute in ("102", "103"))
