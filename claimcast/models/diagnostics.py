"""Diagnostic tables for fitted models: coefficients and learning curves."""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode_outer,
)

from claimcast import workspace
from claimcast.functions.columns import coalesce_zero
from claimcast.models.fitted import Model
from claimcast.models.learners import Logistic, SingleClassError
from claimcast.operators.features import Features
from claimcast.operators.metrics import evaluate, log_loss

_COEFFICIENT_SCHEMA = (
    "feature_index int, feature string, coefficient double, objective double"
)


def build_coefficient_table(
    learner: Logistic, train_df: DataFrame, features: Features
) -> DataFrame:
    """Fit ``learner`` and return its coefficients, with the intercept at index -1.

    ``objective`` is the penalised training loss. The result is empty if either class is missing.
    """
    spark = train_df.sparkSession
    try:
        model = learner.fit(train_df, features)
    except SingleClassError:
        return spark.createDataFrame([], _COEFFICIENT_SCHEMA)
    lr_model = model.classifier.stages[-1]
    weights = lr_model.coefficients.toArray()
    margin = vector_to_array(col("rawPrediction"))[1]
    loss_df = lr_model.transform(model.encoding.with_vectors(train_df)).agg(
        F.sum(log_loss(margin))
    )
    objective = loss_df.first()[0] + learner.penalty * float(weights @ weights) / 2
    values = {
        "feature_index": np.arange(-1, len(weights), dtype=np.int32),
        "coefficient": np.append(lr_model.intercept, weights),
    }
    return (
        spark.createDataFrame(pa.table(values))
        .join(model.encoding.encoder.feature_names(), "feature_index", "left")
        .select(
            "feature_index",
            coalesce("feature", lit("intercept")).alias("feature"),
            "coefficient",
            lit(objective).alias("objective"),
        )
    )


def learning_curve(
    model: Model, train_df: DataFrame, validation_df: DataFrame
) -> DataFrame:
    """Return the training loss, validation loss and validation ROC-AUC after each boosting round."""

    def compute_losses(margins_df: DataFrame, split_name: str) -> DataFrame:
        return margins_df.groupBy("n_rounds").agg(
            count("*").alias(f"n_{split_name}"),
            avg(log_loss(col("margin"))).alias(f"{split_name}_loss"),
        )

    leaf_contributions = _extract_leaf_contributions(
        train_df.sparkSession, model.classifier.stages[-1]
    )
    validation_margins_df = _margins_by_round(model, leaf_contributions, validation_df)
    metrics_df = evaluate(
        validation_margins_df.withColumnRenamed("margin", "score"), ["n_rounds"]
    )
    return (
        compute_losses(_margins_by_round(model, leaf_contributions, train_df), "train")
        .join(compute_losses(validation_margins_df, "valid"), "n_rounds", "left")
        .join(metrics_df, "n_rounds", "left")
        .select(
            "n_rounds",
            "n_train",
            coalesce_zero("n_valid").alias("n_valid"),
            "train_loss",
            "valid_loss",
            col("roc_auc").alias("valid_auc"),
        )
    )


def _extract_leaf_contributions(
    spark: SparkSession, gbt_model: GBTClassificationModel
) -> list[np.ndarray]:
    """Return each tree's leaf contributions to the log odds, ordered from left to right."""
    folder = workspace.child(workspace.create_scratch_folder(spark), "trees")
    gbt_model.save(folder)
    nodes_df = spark.read.parquet(workspace.child(folder, "data")).select(
        "treeID", "nodeData.*"
    )
    leaves = (
        nodes_df.where("leftChild < 0")
        .select("treeID", "id", "prediction")
        .toArrow()
        .to_pandas()
        .sort_values("id")
    )
    trees = zip(gbt_model.treeWeights, leaves.groupby("treeID"))
    return [2 * weight * tree.prediction.to_numpy() for weight, (_, tree) in trees]


def _margins_by_round(
    model: Model, leaf_contributions: list[np.ndarray], df: DataFrame
) -> DataFrame:
    """Return each row's log odds (``margin``) from the first ``n_rounds`` trees, for every boosting round."""
    leaf_values = np.concatenate(leaf_contributions)
    tree_offsets = np.cumsum([0, *map(len, leaf_contributions[:-1])])

    @arrow_udf("array<double>")
    def compute_margins(leaves: pa.Array) -> pa.Array:
        leaf_indices = (
            leaves.flatten().to_numpy().astype(int).reshape(-1, len(tree_offsets))
            + tree_offsets
        )
        row_offsets = np.arange(len(leaves) + 1, dtype=np.int32) * len(tree_offsets)
        return pa.ListArray.from_arrays(
            row_offsets, leaf_values[leaf_indices].cumsum(axis=1).ravel()
        )

    gbt_model = model.classifier.stages[-1].copy().setLeafCol("leaves")
    margins = compute_margins(vector_to_array(col("leaves"), "float32"))
    margins_df = gbt_model.transform(model.encoding.with_vectors(df)).select(
        "label", margins.alias("margins")
    )
    # Plain posexplode would add a filter for empty arrays, which evaluates the UDF a second time.
    exploded_df = margins_df.select(
        "label", posexplode_outer("margins").alias("tree", "margin")
    )
    return exploded_df.select("label", (col("tree") + 1).alias("n_rounds"), "margin")
