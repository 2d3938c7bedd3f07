"""Batch inference jobs that apply previously saved models. No training or labels are required."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimcast.models.scorer import Scorer
from claimcast.models.tabled import TabledModels
from claimcast.plans import inputs
from claimcast.settings import DEFAULT_SETTINGS, Settings
from claimcast.sources import sinks


def score_with_stored_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score every application with every stored model and write the ``scores`` table.

    ``model_dir`` defaults to ``data_dir``. It contains either the ``stored_models``,
    ``stored_features`` and ``stored_nodes`` tables, or a single model saved by a training job, which is
    assigned ``model_id`` 0. Category levels, document codes and scaling parameters come from the model.
    """
    model_dir = model_dir or data_dir
    if Scorer.is_stored_in(spark, model_dir):
        scorer = Scorer.load(spark, model_dir, settings)
        scored = scorer.score(
            inputs.load_applications_to_score(spark, data_dir, scorer.settings)
        )
        scores = scored.select(
            lit(0).cast("long").alias("model_id"), "app_id", "score", "prediction"
        )
    else:
        models = TabledModels.load(spark, model_dir)
        scores = models.score(
            _load_applications_for_models(models, spark, data_dir, settings)
        )
    return sinks.write_table(scores, output_dir, "scores")


def explain_stored_scores(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute per-application feature contributions for each model stored as tables.

    The ``margin`` is decomposed into a ``base`` value shared by all applications and one signed
    contribution per input column.
    """
    models = TabledModels.load(spark, model_dir or data_dir)
    return models.explain(
        _load_applications_for_models(models, spark, data_dir, settings)
    )


def _load_applications_for_models(
    models: TabledModels, spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return inputs.load_applications_to_score(
        spark, data_dir, replace(settings, document_codes=models.document_codes)
    )
