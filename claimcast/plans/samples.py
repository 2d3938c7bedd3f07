"""Jobs that report how labelled applications are split for training and testing.

Sampling depends only on keys and labels, so these jobs read just two columns of the letters
and still reproduce the exact splits used by the model jobs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimcast.functions.columns import explode_records
from claimcast.models.dataset import Dataset
from claimcast.operators import sampling
from claimcast.operators.applications import summarize_applications
from claimcast.plans import inputs
from claimcast.settings import DEFAULT_SETTINGS, Settings


def stratified_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each labelled application to the train or test split, preserving the class ratio."""
    return _load_label_dataset(spark, data_dir, settings).labelled


def stratified_subsample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    sizes: Sequence[int] = (200_000, 1_000),
) -> DataFrame:
    """Flag the training applications selected for a stratified subsample of each requested size."""
    dataset = _load_label_dataset(spark, data_dir, settings)
    subsample_flags = explode_records(
        {"requested_size": size, "chosen": _in_subsample(dataset, size, settings.seed)}
        for size in sizes
    )
    return dataset.labelled.select("*", subsample_flags).select(
        "requested_size", *dataset.rows.columns, "chosen"
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each training application to a cross-validation fold; ``fold`` is null for test applications."""
    dataset = _load_label_dataset(spark, data_dir, settings)
    fold = sampling.fold_number(dataset.train, settings.n_folds, settings.seed)
    return dataset.labelled.withColumn("fold", when(col("split") == "train", fold))


def class_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the size and positive rate of the train split, test split and model comparison subsample."""
    dataset = _load_label_dataset(spark, data_dir, settings)
    in_subsample = _in_subsample(dataset, settings.subsample_size, settings.seed)
    return sampling.summarize_class_balance(dataset.labelled, subsample=in_subsample)


def positive_class_weight(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the weight for the positive class (allowed applications) that balances the training set."""
    return sampling.compute_class_weight(
        _load_label_dataset(spark, data_dir, settings).train
    )


def _load_label_dataset(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Dataset:
    labels = summarize_applications(inputs.letters(spark, data_dir)).select(
        "app_id", "allowed_claims"
    )
    return Dataset.of(labels, settings)


def _in_subsample(dataset: Dataset, size: int | None, seed: int) -> Column:
    return (col("split") == "train") & sampling.in_subsample(dataset.train, size, seed)
