"""Data quality checks for the assumptions that the application aggregation makes about its sources."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when

from claimcast.functions.columns import explode_records, coalesce_zero, quoted
from claimcast.functions.dates import is_invalid_date
from claimcast.operators.applications import CATEGORIES, earliest_letter
from claimcast.operators.combine import union_all
from claimcast.operators.features import label
from claimcast.operators.letters import STATUTES, with_rejections


def check_integrity(
    office_actions: DataFrame,
    rejections: DataFrame,
    citations: DataFrame,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Count the source rows that the aggregation would drop, double-count or fail to parse."""
    letter_checks = {
        "null_app_id": col("app_id").isNull(),
        "unreadable_mail_dt": is_invalid_date(col("mail_dt"), date_formats),
        "bad_label": label().isNull(),
    }
    letter_violations = _count_violations_by_key(
        office_actions, "ifw_number", letter_checks
    ).withColumn(
        "repeated_ifw_number", when(col("ifw_number").isNotNull(), col("rows") - 1)
    )
    rejection_checks = {"null_action_type": col("action_type").isNull()}
    rejection_violations = _count_violations_by_key(
        rejections, "ifw_number", rejection_checks
    )
    citation_violations = _count_violations_by_key(citations, "app_id", {})
    return union_all(
        [
            _summarize_violations(
                "office_actions", letter_violations.drop("ifw_number")
            ),
            _summarize_violations(
                "rejections",
                _with_orphan_counts(rejection_violations, office_actions, "ifw_number"),
            ),
            _summarize_violations(
                "citations",
                _with_orphan_counts(citation_violations, office_actions, "app_id"),
            ),
        ]
    )


def find_attribute_changes(letters: DataFrame) -> DataFrame:
    """Find categorical attributes whose values differ across an application's letters."""
    combinations = (
        letters.filter(col("app_id").isNotNull())
        .groupBy("app_id", *CATEGORIES)
        .agg(count("*").alias("letters"), earliest_letter().alias("earliest"))
    )
    attribute_rows = explode_records(
        {"attribute": name, "value": col(name).cast("string")} for name in CATEGORIES
    )
    value_counts = (
        combinations.select("app_id", "letters", "earliest", attribute_rows)
        .groupBy("app_id", "attribute", "value")
        .agg(F.sum("letters").alias("letters"), F.min("earliest").alias("earliest"))
    )
    non_null_count = when(col("value").isNotNull(), col("letters")).otherwise(0)
    return (
        value_counts.groupBy("app_id", "attribute")
        .agg(
            min_by("value", "earliest").alias("kept_value"),
            count("value").alias("n_values"),
            (F.sum(non_null_count) - min_by(non_null_count, "earliest")).alias(
                "n_other_letters"
            ),
        )
        .filter(col("n_values") > 1)
    )


def crosstab_statute_flags(
    letters: DataFrame, rejection_summary: DataFrame
) -> DataFrame:
    """Cross-tabulate each letter's statute flags against those in its rejection summary."""
    flag_rows = explode_records(
        {
            "statute": statute,
            "letter_flag": col(f"rejection_{statute}"),
            "listed": col(f"is_{statute}"),
        }
        for statute in STATUTES
    )
    comparison = with_rejections(letters, rejection_summary).select(flag_rows)
    return comparison.groupBy(*comparison.columns).agg(count("*").alias("n_letters"))


def _count_violations_by_key(
    df: DataFrame, key: str, checks: dict[str, Column]
) -> DataFrame:
    """Count total rows, duplicate rows, null keys and violations of each check, grouped by ``key``."""
    occurrences = col("_copies")
    checks = {f"null_{key}": col(key).isNull(), **checks}
    return (
        df.groupBy(*map(quoted, df.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(key)
        .agg(
            F.sum(occurrences).alias("rows"),
            F.sum(occurrences - 1).alias("repeated_row"),
            *[
                F.sum(when(is_violation, occurrences)).alias(name)
                for name, is_violation in checks.items()
            ],
        )
    )


def _with_orphan_counts(
    violations: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    parent_keys = parent_df.select(key).distinct().withColumn("known", lit(True))
    orphan_count = when(col(key).isNotNull() & col("known").isNull(), col("rows"))
    return (
        violations.join(parent_keys, key, "left")
        .withColumn("orphan", orphan_count)
        .drop(key, "known")
    )


def _summarize_violations(table_name: str, violations: DataFrame) -> DataFrame:
    totals = violations.agg(
        *[coalesce_zero(F.sum(name)).alias(name) for name in violations.columns]
    )
    check_rows = explode_records(
        {"table_name": table_name, "check_name": name, "n_rows": col(name)}
        for name in violations.columns
        if name != "rows"
    )
    return totals.select(check_rows, col("rows").alias("table_rows"))
