"""Jobs that monitor model performance and feature drift over time."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, when

from claimcast.functions.dates import utc_year
from claimcast.models.learners import ClassCounts, build_baselines
from claimcast.operators.combine import union_all
from claimcast.operators.drift import compute_psi_by_period
from claimcast.operators.features import (
    Features,
    build_feature_rows,
    has_label,
    is_first_letter_before,
)
from claimcast.operators.metrics import evaluate
from claimcast.plans import inputs
from claimcast.session import run_concurrently
from claimcast.settings import DEFAULT_SETTINGS, TRAIN_BEFORE, Settings
from claimcast.sources import sinks
from claimcast.sources.schemas import PROSECUTION_SOURCES
from claimcast.sources.tables import read_source
from claimcast.workspace import Scratch, materialize, short_lived_tables

log = logging.getLogger(__name__)


def allowance_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a walk-forward backtest: retrain at the start of each year and score that year's new applications.

    Applications are assigned to the UTC year in which their first letter was loaded. Each year's
    training set, including labels, is rebuilt from rows loaded before that year and used to fit a new
    encoder and shallow boosted trees. Scoring uses each application's full history. Scores are null
    if the training set is missing a class.
    Each year's training size and ROC-AUC are written as CSV to ``backtest_years`` in ``output_dir``.
    """
    sources = [read_source(spark, data_dir, source) for source in PROSECUTION_SOURCES]
    settings = inputs.resolve_document_codes(spark, data_dir, settings)
    applications = inputs.build_applications_from_sources(*sources, settings)
    features = Features.of(applications)
    learner = build_baselines(settings.seed)["gradient_boosting"]
    cohort_years = (
        sources[0].groupBy("app_id").agg(utc_year(F.min("loaded_at")).alias("year"))
    )
    with Scratch() as scratch:
        feature_rows = scratch.store(
            build_feature_rows(applications, features)
            .filter(has_label())
            .join(cohort_years, "app_id")
        )

        def backtest_year(year: int) -> DataFrame:
            snapshots = [
                table.filter(col("loaded_at") < datetime(year, 1, 1, tzinfo=UTC))
                for table in sources
            ]
            with short_lived_tables():
                train = materialize(
                    build_feature_rows(
                        inputs.build_applications_from_sources(*snapshots, settings),
                        features,
                    ).filter(has_label())
                )
                class_counts = ClassCounts.of(train)
                test = feature_rows.filter(col("year") == year)
                scored = (
                    learner.fit(train, features).score(test)
                    if all(class_counts)
                    else test
                )
                train_counts = {
                    "n_train": lit(sum(class_counts)),
                    "n_train_positive": lit(class_counts.positives),
                }
                return scratch.store(
                    scored.drop(*features.names).withColumns(train_counts)
                )

        yearly_scores = run_concurrently(
            spark,
            backtest_year,
            [
                row.year
                for row in feature_rows.select("year").dropna().distinct().collect()
            ],
        )
        undated = feature_rows.filter(col("year").isNull()).withColumn(
            "score", lit(None).cast("double")
        )
        default_train_counts = dict.fromkeys(
            ("n_train", "n_train_positive"), lit(0).cast("long")
        )
        scores = union_all(
            [undated.withColumns(default_train_counts), *yearly_scores]
        ).select("app_id", "year", "label", *default_train_counts, "score")
        scores = materialize(scores)

    yearly_auc = evaluate(scores.dropna(), ["year"]).select(
        "year", col("roc_auc").alias("year_auc")
    )
    yearly_counts = scores.groupBy("year", *default_train_counts).agg(
        count("*").alias("n_rows")
    )
    yearly_summary = materialize(yearly_counts.join(yearly_auc, "year", "left"))
    for row in sinks.write_csv(
        yearly_summary.orderBy("year"), output_dir, "backtest_years"
    ).collect():
        log.info("Backtest: %s", row.asDict())
    scores_with_auc = scores.join(
        broadcast(yearly_summary.select("year", "year_auc")), "year", "left"
    )
    return scores_with_auc.select(*scores.columns, "year_auc")


def feature_drift_report(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_BEFORE,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Measure each feature's drift between the training period and each later year.

    Labelled applications are grouped by the year of their first letter. ``psi`` is the population
    stability index; about 0.25 is a common threshold for retraining.
    """
    applications = inputs.load_applications(spark, data_dir, settings).filter(
        col("first_mail_date").isNotNull()
    )
    features = Features.of(applications)
    year = when(~is_first_letter_before(train_before), F.year("first_mail_date"))
    feature_rows = materialize(
        build_feature_rows(applications, features, year.alias("year")).filter(
            has_label()
        )
    )
    return compute_psi_by_period(feature_rows, features, "year")
