"""A fitted model: a feature encoding and a classifier that are applied, saved and loaded together."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from claimcast import workspace
from claimcast.models.preprocessing import Encoding
from claimcast.operators.metrics import is_predicted_positive


def positive_probability() -> Column:
    """Return the positive-class probability from a classifier's output, aliased as ``score``."""
    return vector_to_array(col("probability"))[1].alias("score")


@dataclass(frozen=True)
class Model:
    encoding: Encoding
    classifier: PipelineModel

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (the probability of label 1) and the corresponding ``prediction``.

        Labels are not required. Rows with unseen categorical levels or null numeric features are scored normally.
        """
        predictions_df = self.classifier.transform(self.encoding.with_vectors(df))
        scored_df = predictions_df.select(*df.columns, positive_probability())
        return scored_df.withColumn("prediction", is_predicted_positive().cast("int"))

    def save(self, folder: str) -> None:
        """Save the encoding and classifier to ``folder``, overwriting any existing model."""
        self.encoding.save(folder)
        self.classifier.write().overwrite().save(workspace.child(folder, "classifier"))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Model":
        return cls(
            Encoding.load(spark, folder),
            PipelineModel.load(workspace.child(folder, "classifier")),
        )
