"""Applications prepared for modelling: materialized once and split into training and test sets."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from claimcast.operators.features import Features, build_feature_rows, has_label
from claimcast.operators.sampling import split_side
from claimcast.settings import DEFAULT_SETTINGS, Settings
from claimcast.sources import sinks
from claimcast.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dataset:
    """``rows`` holds every application; ``label`` and ``split`` are null when the outcome is unknown."""

    rows: DataFrame
    features: Features

    @classmethod
    def of(
        cls, applications: DataFrame, settings: Settings = DEFAULT_SETTINGS
    ) -> "Dataset":
        features = Features.of(applications)
        features_df = materialize(build_feature_rows(applications, features))
        split = split_side(
            features_df.filter(has_label()), settings.test_share, settings.seed
        )
        return cls(features_df.withColumn("split", when(has_label(), split)), features)

    @property
    def labelled(self) -> DataFrame:
        return self.rows.filter(has_label())

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(col("split") == "test")


def report_unlabelled(df: DataFrame, output_dir: str | None) -> None:
    """Write the ids and log the count of unlabelled applications, which are excluded from training."""
    unlabelled_df = df.filter(~has_label()).select("app_id")
    count = sinks.write_and_count(unlabelled_df, output_dir, "unlabelled_applications")
    log.log(
        logging.WARNING if count else logging.INFO,
        "%d applications have no label",
        count,
    )
