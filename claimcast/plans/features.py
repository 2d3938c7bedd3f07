"""Jobs that build, encode and explore the features of labelled applications.

The encoding reports fit on applications whose first office action predates ``train_before``, then
transform all applications. This shows how later data is encoded for a model trained on earlier data.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimcast import workspace
from claimcast.models.dataset import report_unlabelled
from claimcast.operators import exploration
from claimcast.operators.applications import summarize_applications
from claimcast.operators.combine import union_all
from claimcast.operators.encoding import (
    Encoder,
    fit_scaling,
    compute_scaling_statistics,
    standardise_column,
)
from claimcast.operators.features import (
    Features,
    build_feature_rows,
    has_label,
    split_by_date,
)
from claimcast.operators.sampling import summarize_class_balance
from claimcast.plans import inputs
from claimcast.session import run_concurrently
from claimcast.settings import DEFAULT_SETTINGS, TRAIN_BEFORE, Settings
from claimcast.sources import sinks
from claimcast.workspace import materialize


def model_frame(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each labelled application's label, categorical features (as strings) and numeric features.

    Applications without a label are written to ``unlabelled_applications``.
    """
    applications_df = inputs.load_applications(spark, data_dir, settings)
    df = materialize(build_feature_rows(applications_df, Features.of(applications_df)))
    report_unlabelled(df, output_dir)
    return df.filter(has_label())


def prepare_training_data(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write encoded training and test sets that any Spark ML classifier can read.

    The ``scaled`` and ``passthrough`` layouts each contain ``train`` and ``test`` tables (key, label,
    feature vector and null feature indexes) and the ``encoder`` fitted on the training set.
    """
    output_dir = workspace.resolve_output_folder(spark, output_dir)
    dataset = inputs.load_dataset(spark, data_dir, settings)
    report_unlabelled(dataset.rows, output_dir)
    base_encoder = Encoder.fit(dataset.train, dataset.features)
    with workspace.Scratch() as scratch:
        indexed_df = scratch.store(base_encoder.with_indexes(dataset.labelled))

        def write_layout(layout: str) -> DataFrame:
            encoder = (
                base_encoder.with_scaling(dataset.train)
                if layout == "scaled"
                else base_encoder
            )
            layout_dir = workspace.child(output_dir, layout)
            encoder.save(workspace.child(layout_dir, "encoder"))
            vectors_df = encoder.assemble(indexed_df).withColumn(
                "null_features", encoder.null_indexes()
            )
            written_dfs = []
            for split in ("train", "test"):
                split_df = vectors_df.filter(col("split") == split).select(
                    "app_id", "label", "features", "null_features"
                )
                written_dfs.append(
                    sinks.write_table(split_df, layout_dir, split).withColumn(
                        "split", lit(split)
                    )
                )
            return summarize_class_balance(union_all(written_dfs))

        scaled_summary_df, passthrough_summary_df = run_concurrently(
            spark, write_layout, ("scaled", "passthrough")
        )
    if scaled_summary_df.collect() != passthrough_summary_df.collect():
        raise RuntimeError(
            f"The two layouts in {output_dir} do not hold the same applications."
        )
    return scaled_summary_df.withColumn("n_features", lit(base_encoder.width))


def one_hot_encode(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each application's one-hot index per categorical feature, or null for an unseen level."""
    df, features = split_by_date(
        summarize_applications(inputs.letters(spark, data_dir, settings)), train_before
    )
    df = materialize(df)
    encoder = Encoder.fit(df.filter("is_training"), features)
    encoded_df = encoder.with_indexes(df).drop("label", *features.names)
    return encoded_df.withColumn("width", lit(encoder.n_indicators))


def scaler_statistics(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the mean and scale used to standardise each numeric feature."""
    df, features = split_by_date(
        inputs.load_applications(spark, data_dir, settings), train_before
    )
    return compute_scaling_statistics(df.filter("is_training"), features)


def standard_scale(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each application's standardised numeric features, one column per feature."""
    df, features = split_by_date(
        inputs.load_applications(spark, data_dir, settings), train_before
    )
    df = materialize(df.drop(*features.categories))
    scaling = fit_scaling(df.filter("is_training"), features)
    scaled_cols = [
        standardise_column(name, *scaling[name]).alias(name)
        for name in features.numbers
    ]
    return df.select("app_id", "is_training", *scaled_cols)


def features_scaled(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return linear model features in long format: active one-hot indicators, then standardised values."""
    df, encoder = _fit_encoder_before_cutoff(
        spark, data_dir, train_before, scaled=True, settings=settings
    )
    return encoder.entries(df, "app_id")


def features_passthrough(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return tree model features in long format: active one-hot indicators, then non-zero numeric values."""
    df, encoder = _fit_encoder_before_cutoff(
        spark, data_dir, train_before, scaled=False, settings=settings
    )
    return encoder.entries(df, "app_id")


def unseen_category_report(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the training levels and the held-out applications with unseen levels, per categorical feature."""
    applications_df = summarize_applications(inputs.letters(spark, data_dir, settings))
    return exploration.count_unseen_levels(
        *split_by_date(applications_df, train_before)
    )


def allowance_rate_by_category(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the fraction of applications with allowed claims for each art unit, class and subclass."""
    return exploration.rate_by_level(
        *_build_labelled_features(
            summarize_applications(inputs.letters(spark, data_dir, settings))
        )
    )


def single_feature_auc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each numeric feature's univariate ROC-AUC to find strong predictors or target leakage."""
    return exploration.auc_by_feature(
        *_build_labelled_features(inputs.load_applications(spark, data_dir, settings))
    )


def approx_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Estimate quantiles of each numeric feature, grouped by allowance label."""
    df, features = _build_labelled_features(
        inputs.load_applications(spark, data_dir, settings)
    )
    return exploration.quantiles_by_label(df, features, percents)


def _build_labelled_features(applications_df: DataFrame) -> tuple[DataFrame, Features]:
    features = Features.of(applications_df)
    return build_feature_rows(applications_df, features).filter(has_label()), features


def _fit_encoder_before_cutoff(
    spark: SparkSession,
    data_dir: str,
    train_before: date,
    scaled: bool,
    settings: Settings,
) -> tuple[DataFrame, Encoder]:
    df, features = split_by_date(
        inputs.load_applications(spark, data_dir, settings), train_before
    )
    df = materialize(df)
    train_df = df.filter("is_training")
    encoder = Encoder.fit(train_df, features)
    return df, encoder.with_scaling(train_df) if scaled else encoder
