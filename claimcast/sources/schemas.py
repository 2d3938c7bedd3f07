"""Schema definitions for the input tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Binary flags for a letter's rejection grounds and the amount of prior art it cites.
REJECTION_GROUND_FLAGS = (
    "rejection_fp_mismatch",
    "rejection_101",
    "rejection_102",
    "rejection_103",
    "rejection_112",
    "rejection_dp",
    "objection",
)
CITATION_FLAGS = ("cite102_gt1", "cite103_gt3", "cite103_eq1")

# Metadata about how a letter was scanned; it carries no information about the application.
SCAN_METADATA_COLUMNS = (
    "header_missing",
    "fp_missing",
    "closing_missing",
    "signature_type",
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


@dataclass(frozen=True)
class Source:
    """An input table's name, column types and optional columns."""

    name: str
    types: Mapping[str, DataType]
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.types.items()]
        )

    def require_columns(self, columns: Iterable[str]) -> None:
        """Raise ``MissingColumnsError`` if any required column is missing from ``columns``."""
        present_or_optional = {*columns, *self.optional}
        missing = [name for name in self.types if name not in present_or_optional]
        if missing:
            raise MissingColumnsError(
                f"{self.name} lacks required columns: {', '.join(missing)}"
            )


OFFICE_ACTIONS = Source(
    "office_actions",
    {
        "app_id": LongType(),
        "ifw_number": StringType(),
        "document_cd": StringType(),
        "mail_dt": StringType(),
        "art_unit": IntegerType(),
        "uspc_class": StringType(),
        "uspc_subclass": StringType(),
        **dict.fromkeys(REJECTION_GROUND_FLAGS, IntegerType()),
        "allowed_claims": IntegerType(),
        **dict.fromkeys(CITATION_FLAGS, IntegerType()),
        "cite103_max": IntegerType(),
        **dict.fromkeys(SCAN_METADATA_COLUMNS, IntegerType()),
        "loaded_at": TimestampType(),
    },
    optional=(*SCAN_METADATA_COLUMNS, "loaded_at"),
)

REJECTIONS = Source(
    "rejections",
    {
        "ifw_number": StringType(),
        "app_id": LongType(),
        "action_type": StringType(),
        "action_subtype": StringType(),
        "claim_numbers": StringType(),
        "alice_in": IntegerType(),
        "bilski_in": IntegerType(),
        "loaded_at": TimestampType(),
    },
    optional=("app_id", "action_subtype", "claim_numbers", "loaded_at"),
)

CITATIONS = Source(
    "citations",
    {
        "app_id": LongType(),
        "ifw_number": StringType(),
        "cited_ref": StringType(),
        "cited_by": StringType(),
        "loaded_at": TimestampType(),
    },
    optional=("ifw_number", "cited_ref", "cited_by", "loaded_at"),
)

MODEL_FITS = Source(
    "model_fits",
    {
        "fit_id": LongType(),
        "run_id": LongType(),
        "stage": StringType(),
        "model": StringType(),
        "candidate": IntegerType(),
        "fold": IntegerType(),
        "n_estimators": IntegerType(),
        "max_depth": IntegerType(),
        "gamma": DoubleType(),
        "subsample": DoubleType(),
        "learning_rate": DoubleType(),
        "fit_time": DoubleType(),
        "score_time": DoubleType(),
    },
)

FIT_PREDICTIONS = Source(
    "fit_predictions",
    {
        "fit_id": LongType(),
        "split": StringType(),
        "example_id": LongType(),
        "art_unit": IntegerType(),
        "label": IntegerType(),
        "score": DoubleType(),
    },
    optional=("example_id",),
)

STORED_MODELS = Source(
    "stored_models",
    {
        "model_id": LongType(),
        "model": StringType(),
        "link": StringType(),
        "intercept": DoubleType(),
    },
    optional=("model",),
)

STORED_FEATURES = Source(
    "stored_features",
    {
        "feature_id": LongType(),
        "model_id": LongType(),
        "feature_index": IntegerType(),
        "column_name": StringType(),
        "level": StringType(),
        **dict.fromkeys(("mean", "scale", "coefficient"), DoubleType()),
    },
    optional=("feature_index",),
)

STORED_NODES = Source(
    "stored_nodes",
    {
        "node_id": LongType(),
        "model_id": LongType(),
        "tree": IntegerType(),
        "position": LongType(),
        "feature_id": LongType(),
        "threshold": DoubleType(),
        "null_left": BooleanType(),
        "value": DoubleType(),
    },
    optional=("node_id",),
)

# The label column, allowed_claims, is optional at scoring time.
LETTERS_TO_SCORE = replace(
    OFFICE_ACTIONS, optional=(*OFFICE_ACTIONS.optional, "allowed_claims")
)

PROSECUTION_SOURCES = (OFFICE_ACTIONS, REJECTIONS, CITATIONS)
