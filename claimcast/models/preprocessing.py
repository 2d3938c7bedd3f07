"""Build feature vectors from feature columns using the built-in encoding, custom Spark ML stages, or both."""

from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, TargetEncoder
from pyspark.sql import DataFrame, SparkSession

from claimcast import workspace
from claimcast.operators.applications import CATEGORIES
from claimcast.operators.encoding import Encoder
from claimcast.operators.features import Features
from claimcast.sources import sinks

_METADATA_FILE = "preprocessing.json"


@dataclass(frozen=True)
class Preprocessing:
    """One-hot encoded categories followed by numeric features, which are standardised if ``scaled``.

    ``stages`` are custom Spark ML stages over the feature columns and ``label``, fitted on the same
    rows as the classifier. The numeric or vector columns in ``adds`` are prepended unchanged to the
    feature vector, and the features in ``replaces`` are excluded from it.
    """

    scaled: bool = False
    stages: tuple = ()
    adds: tuple[str, ...] = ()
    replaces: tuple[str, ...] = ()

    def fit(self, train_df: DataFrame, features: Features) -> "Encoding":
        col_groups = features.categories, features.numbers
        encoder = Encoder.fit(
            train_df,
            Features(
                *(
                    tuple(c for c in cols if c not in self.replaces)
                    for cols in col_groups
                )
            ),
        )
        stages = (
            Pipeline(stages=[stage.copy() for stage in self.stages]).fit(train_df)
            if self.stages
            else None
        )
        return Encoding(
            features,
            encoder.with_scaling(train_df) if self.scaled else encoder,
            stages,
            self.adds,
        )

    def __repr__(self) -> str:
        """Represent stages by their parameters, which, unlike their random UIDs, are stable across runs."""
        stages = [
            (type(stage).__name__, stage.explainParams().replace(stage.uid, ""))
            for stage in self.stages
        ]
        return f"Preprocessing{(self.scaled, stages, self.adds, self.replaces)}"


@dataclass(frozen=True)
class Encoding:
    """A fitted ``Preprocessing``; ``features`` are its input columns."""

    features: Features
    encoder: Encoder
    stages: PipelineModel | None
    adds: tuple[str, ...]

    def with_vectors(self, df: DataFrame) -> DataFrame:
        """Add the ``adds`` columns, the ``features`` vector and its half-width equivalent, ``paired_features``."""
        transformed_df = (
            self.stages.transform(df).select(*df.columns, *self.adds)
            if self.stages
            else df
        )
        encoded_df = self.encoder.assemble(
            self.encoder.with_indexes(transformed_df), self.adds
        )
        return self.encoder.assemble_pairs(encoded_df, self.adds).select(
            *transformed_df.columns, "features", "paired_features"
        )

    def save(self, folder: str) -> None:
        self.encoder.save(folder)
        if self.stages:
            self.stages.write().overwrite().save(
                workspace.child(folder, "preprocessing")
            )
        metadata = {
            "features": asdict(self.features),
            "has_stages": bool(self.stages),
            "adds": self.adds,
        }
        sinks.write_json_document(
            self.encoder.levels.sparkSession, metadata, folder, _METADATA_FILE
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoding":
        metadata = sinks.read_json_document(spark, folder, _METADATA_FILE)
        features = Features(
            **{
                feature_type: tuple(cols)
                for feature_type, cols in metadata["features"].items()
            }
        )
        stages = (
            PipelineModel.load(workspace.child(folder, "preprocessing"))
            if metadata["has_stages"]
            else None
        )
        return cls(
            features, Encoder.load(spark, folder), stages, tuple(metadata["adds"])
        )


SCALED = Preprocessing(scaled=True)
PASSTHROUGH = Preprocessing()


def target_encode_categories(scaled: bool, smoothing: float = 20.0) -> Preprocessing:
    """Return preprocessing that replaces each one-hot encoded category with a target-encoded ``<category>_rate``.

    The value is the level's positive rate, smoothed with ``smoothing`` pseudo-observations at the global
    positive rate. Unseen levels get the global rate.
    """
    index_cols, rate_cols = (
        [f"{name}_{suffix}" for name in CATEGORIES] for suffix in ("number", "rate")
    )
    stages = (
        StringIndexer(
            inputCols=list(CATEGORIES), outputCols=index_cols, handleInvalid="keep"
        ),
        TargetEncoder(
            inputCols=index_cols,
            outputCols=rate_cols,
            smoothing=smoothing,
            handleInvalid="keep",
        ),
    )
    return Preprocessing(scaled, stages, tuple(rate_cols), CATEGORIES)
