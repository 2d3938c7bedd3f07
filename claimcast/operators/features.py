"""Build the model input DataFrame: a key, a label, and categorical and numeric features."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrays_zip, coalesce, col, inline, lit, when

from claimcast.operators.applications import CATEGORIES

# Placeholder level for null categorical values.
MISSING_LEVEL = "nan"

# Application columns that are never features: the key, the outcome and the raw dates.
NON_FEATURE_COLUMNS = ("app_id", "allowed_claims", "first_mail_date", "last_mail_date")


@dataclass(frozen=True)
class Features:
    """The ordered categorical and numeric feature columns of a model."""

    categories: tuple[str, ...]
    numbers: tuple[str, ...]

    @classmethod
    def of(cls, applications: DataFrame) -> "Features":
        """Infer features from the application columns, treating any feature not in ``CATEGORIES`` as numeric."""
        feature_names = [
            name for name in applications.columns if name not in NON_FEATURE_COLUMNS
        ]
        return cls(
            tuple(name for name in feature_names if name in CATEGORIES),
            tuple(name for name in feature_names if name not in CATEGORIES),
        )

    @property
    def names(self) -> tuple[str, ...]:
        return self.categories + self.numbers


def label() -> Column:
    """Return the binary label: ``allowed_claims`` if it is 0 or 1, otherwise null."""
    outcome = col("allowed_claims")
    return when(outcome.isin(0, 1), outcome).alias("label")


def has_label() -> Column:
    return col("label").isNotNull()


def build_feature_rows(
    applications: DataFrame, features: Features, *keep_columns: Column | str
) -> DataFrame:
    """Convert all applications, labelled or not, to the schema that encoders and models expect."""
    return applications.select(
        "app_id",
        label(),
        *[
            coalesce(col(name).cast("string"), lit(MISSING_LEVEL)).alias(name)
            for name in features.categories
        ],
        *[col(name).cast("double") for name in features.numbers],
        *keep_columns,
    )


def is_first_letter_before(cutoff_date: date) -> Column:
    """Return whether an application's first letter predates ``cutoff_date``, or null if it has no mail date."""
    return col("first_mail_date") < lit(cutoff_date.isoformat()).cast("timestamp_ntz")


def split_by_date(
    applications: DataFrame, train_before: date
) -> tuple[DataFrame, Features]:
    """Return labelled rows and their features, setting ``is_training`` if the first letter predates ``train_before``."""
    features = Features.of(applications)
    df = build_feature_rows(
        applications,
        features,
        is_first_letter_before(train_before).eqNullSafe(True).alias("is_training"),
    )
    return df.filter(has_label()), features


def stack_categories(
    df: DataFrame, features: Features, *keep_columns: str
) -> DataFrame:
    """Unpivot categorical features into (``feature``, ``level``) rows."""
    levels = arrays_zip(
        lit(list(features.categories)).cast("array<string>").alias("feature"),
        array(*features.categories).cast("array<string>").alias("level"),
    )
    return df.select(*keep_columns, inline(levels))


def stack_numbers(df: DataFrame, features: Features, *keep_columns: str) -> DataFrame:
    """Unpivot numeric features into (``feature``, ``value``) rows, dropping null values."""
    unpivoted_df = df.unpivot(
        list(keep_columns), list(features.numbers), "feature", "value"
    )
    return unpivoted_df.filter(col("value").isNotNull())
