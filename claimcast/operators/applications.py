"""Aggregate letters to one row per application.

Each aggregation uses map-side partial aggregation, so even an application with a very large
number of letters shuffles only one row per task.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
)

from claimcast.functions.columns import nulls_last_struct, coalesce_zero
from claimcast.functions.dates import full_days_between
from claimcast.operators.joins import find_hot_keys, skew_aware_left_join
from claimcast.operators.letters import with_rejections
from claimcast.operators.ordering import assign_row_numbers
from claimcast.sources.schemas import CITATION_FLAGS, REJECTION_GROUND_FLAGS

CATEGORIES = ("art_unit", "uspc_class", "uspc_subclass")

# Default document codes: final and non-final rejection.
DOCUMENT_CODES = ("CTFR", "CTNF")

# Letter columns aggregated per application with max and sum, respectively.
ANY_LETTER_FLAGS = (
    *REJECTION_GROUND_FLAGS,
    "allowed_claims",
    *CITATION_FLAGS,
    "alice_in",
    "bilski_in",
)
SUM_COLUMNS = ("cite103_max", "rejection_count", "is_102", "is_103")


def build_applications(
    letters: DataFrame,
    rejection_summary: DataFrame,
    citation_counts: DataFrame,
    document_codes: Sequence[str] | None = DOCUMENT_CODES,
) -> DataFrame:
    """Build the application table. If ``document_codes`` is None or empty, count every code in the data."""
    codes = document_codes or find_document_codes(letters)
    histories = aggregate_letters(with_rejections(letters, rejection_summary), codes)
    return enrich_histories(histories, citation_counts)


def aggregate_letters(letters: DataFrame, document_codes: Sequence[str]) -> DataFrame:
    """Aggregate batch or streaming letters by application. The rejection summary must already be joined."""
    document_code = col("document_cd")
    return _group_by_application(letters).agg(
        earliest_letter().alias("earliest"),
        count("*").alias("app_id_count"),
        *[F.max(name).alias(name) for name in ANY_LETTER_FLAGS],
        *[coalesce_zero(F.sum(name)).alias(name) for name in SUM_COLUMNS],
        F.min("mail_dt").alias("first_mail_date"),
        F.max("mail_dt").alias("last_mail_date"),
        *[
            F.sum((document_code == value).cast("int")).alias(name)
            for value, name in build_code_column_names(document_codes).items()
        ],
    )


def merge_histories(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates of disjoint sets of letters into one row per application, ignoring nulls."""
    agg_functions = dict.fromkeys((*ANY_LETTER_FLAGS, "last_mail_date"), F.max) | {
        "earliest": F.min,
        "first_mail_date": F.min,
    }
    agg_exprs = [
        agg_functions.get(name, F.sum)(name).alias(name)
        for name in parts.columns
        if name != "app_id"
    ]
    return parts.groupBy("app_id").agg(*agg_exprs)


def enrich_histories(histories: DataFrame, citation_counts: DataFrame) -> DataFrame:
    """Build application rows by adding citation counts and duration to the output of ``aggregate_letters``.

    Both sides have one row per application, so the join has no hot keys and reuses their partitioning.
    """
    agg_columns = [
        name for name in histories.columns if name not in ("app_id", "earliest")
    ]
    first_code_index = agg_columns.index("last_mail_date") + 1
    return histories.join(citation_counts, "app_id", "left").select(
        "app_id",
        *_extract_struct_fields("earliest", CATEGORIES),
        *agg_columns[:first_code_index],
        coalesce_zero("citation_count").alias("citation_count"),
        *agg_columns[first_code_index:],
        full_days_between(col("first_mail_date"), col("last_mail_date")).alias(
            "prosecution_days"
        ),
    )


def earliest_letter(*extra_columns: str) -> Column:
    """Return an aggregate expression that selects each group's earliest letter as a struct.

    Ties on mail time are broken by the lowest letter number and then the lowest remaining values,
    so the result is deterministic regardless of row order.
    """
    return F.min(
        nulls_last_struct("mail_dt", "ifw_number", *CATEGORIES, *extra_columns)
    )


def summarize_applications(letters: DataFrame) -> DataFrame:
    """Derive each application's categories, mail dates and outcome from the letters table alone."""
    aggregated_df = _group_by_application(letters).agg(
        earliest_letter().alias("earliest"),
        F.min("mail_dt").alias("first_mail_date"),
        F.max("mail_dt").alias("last_mail_date"),
        F.max("allowed_claims").alias("allowed_claims"),
    )
    return aggregated_df.select(
        "*", *_extract_struct_fields("earliest", CATEGORIES)
    ).drop("earliest")


def get_first_letters(letters: DataFrame, rejection_summary: DataFrame) -> DataFrame:
    """Return each application's earliest letter with its rejection summary and the eventual outcome."""
    letter_columns = (*REJECTION_GROUND_FLAGS, *CITATION_FLAGS, "cite103_max")
    aggregated_df = _group_by_application(letters).agg(
        earliest_letter(*letter_columns).alias("earliest"),
        F.max("allowed_claims").alias("allowed_claims"),
    )
    first_letters = aggregated_df.select(
        "app_id",
        "allowed_claims",
        *_extract_struct_fields(
            "earliest", ("ifw_number", *CATEGORIES, *letter_columns)
        ),
    )
    hot_keys = find_hot_keys(letters, "ifw_number")
    return with_rejections(first_letters, rejection_summary, hot_keys).drop(
        "ifw_number"
    )


def aggregate_before_allowance(
    letters: DataFrame, rejection_summary: DataFrame
) -> DataFrame:
    """Aggregate the letters mailed before each application's claims were first allowed."""
    allowances = _group_by_application(letters.filter(col("allowed_claims") == 1)).agg(
        F.min("mail_dt").alias("allowed_at")
    )
    enriched_df = with_rejections(letters, rejection_summary)
    joined_df = skew_aware_left_join(
        enriched_df, allowances, "app_id", find_hot_keys(letters, "app_id")
    )
    mailed_at = col("mail_dt")
    allowed_at = col("allowed_at")
    is_pre_allowance = mailed_at.isNotNull() & (
        allowed_at.isNull() | (mailed_at < allowed_at)
    )
    pre_allowance_time = when(is_pre_allowance, mailed_at)
    return _group_by_application(joined_df).agg(
        F.max(allowed_at).alias("allowed_at"),
        count("*").alias("app_id_count"),
        count_if(is_pre_allowance).alias("earlier_letters"),
        *[
            coalesce_zero(F.sum(when(is_pre_allowance, col(name)))).alias(name)
            for name in ("rejection_count", "is_102", "is_103")
        ],
        full_days_between(F.min(pre_allowance_time), F.max(pre_allowance_time)).alias(
            "prosecution_days"
        ),
    )


def count_document_types(letters: DataFrame) -> DataFrame:
    """Count letters for every combination of application and document code, including zero counts.

    The result is in long format rather than pivoted, so the number of codes is not limited.
    """
    coded_letters = _filter_coded_letters(letters)
    codes, (n_codes,) = assign_row_numbers(
        coded_letters.select("document_cd").distinct(),
        ["document_cd"],
        "column_index",
        lit(1),
    )
    counts = coded_letters.groupBy("app_id", "document_cd").agg(
        count("*").alias("letter_count")
    )
    indexes = sequence(lit(0), lit(n_codes - 1))
    app_code_pairs = (
        coded_letters.select("app_id")
        .distinct()
        .withColumn("column_index", explode(indexes))
    )
    return (
        app_code_pairs.join(codes, "column_index")
        .join(counts, ["app_id", "document_cd"], "left")
        .select(
            "app_id",
            "document_cd",
            concat("document_cd", lit("_count")).alias("column_name"),
            "column_index",
            coalesce_zero("letter_count").alias("letter_count"),
        )
    )


def find_document_codes(letters: DataFrame) -> tuple[str, ...]:
    """List the codes in use. Like any pivot, this stops beyond ``spark.sql.pivotMaxValues``."""
    max_codes = int(letters.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    code_rows = (
        _filter_coded_letters(letters)
        .select("document_cd")
        .distinct()
        .take(max_codes + 1)
    )
    if len(code_rows) > max_codes:
        raise ValueError(
            f"Over {max_codes} document codes cannot each be a column; name some of them."
        )
    return tuple(sorted(row.document_cd for row in code_rows))


def build_code_column_names(document_codes: Sequence[str]) -> dict[str, str]:
    """Map each document code to a unique ``<code>_count`` column name.

    Spark column names are case-insensitive, so a name that would collide, such as 'ctnf' after
    'CTNF', gets a numeric suffix. Non-alphanumeric characters are replaced with ``_``.
    """
    used_names = {"app_id_count", "rejection_count", "citation_count"}
    column_names = {}
    for code in dict.fromkeys(document_codes):
        name = base_name = re.sub(r"\W", "_", code) + "_count"
        suffix = 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name.lower())
        column_names[code] = name
    return column_names


def _group_by_application(letters: DataFrame):
    return letters.filter(col("app_id").isNotNull()).groupBy("app_id")


def _filter_coded_letters(letters: DataFrame) -> DataFrame:
    return letters.filter(col("app_id").isNotNull() & col("document_cd").isNotNull())


def _extract_struct_fields(
    struct_column: str, field_names: Sequence[str]
) -> list[Column]:
    return [col(struct_column)[name].alias(name) for name in field_names]
