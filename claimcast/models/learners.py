"""Learners that produce Spark ML classifiers. Each fits its encoding on the same rows as its classifier.

Training data has a 0/1 ``label`` and the feature columns. It is scanned several times, so pass a
materialised DataFrame.
"""

import itertools
import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import closing, nullcontext
from dataclasses import dataclass, field, replace
from typing import ClassVar, NamedTuple

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from claimcast import workspace
from claimcast.models import sparse_boosting
from claimcast.models.fitted import Model
from claimcast.models.preprocessing import PASSTHROUGH, SCALED, Preprocessing
from claimcast.operators.features import Features
from claimcast.operators.sampling import compute_class_weight

# Maximum bins per numeric feature in tree models; bin edges are quantiles of the training data.
TREE_BINS = 256

# Iterative fits run hundreds of jobs, so the overhead of smaller tasks outweighs the extra parallelism.
_ROWS_PER_TASK = 25_000
_SPARSE_ROWS_PER_TASK = 250_000

# Trees store and scan every feature value, including zeros, so tasks are sized in cells (rows x features).
# Tasks never exceed the maximum, and shrink towards the minimum only while the task count stays small.
_MAX_CELLS_PER_TASK = 32_000_000
_MIN_CELLS_PER_TASK = 6_000_000
_SMALL_TASK_COUNT = 8

# A fit with this many tasks per core saturates the cluster. Such fits run one at a time, because concurrent
# ones evict each other's cached partitions and reread them from disk on every pass.
_TASKS_PER_BUSY_CORE = 2
_large_fit_lock = threading.Lock()

# At this row count, a forest has enough nodes that shuffling their counts outweighs the benefit of small tasks.
_LARGE_FOREST_ROWS = 50_000

# At this row count, boosting time is dominated by scanning zeros rather than scheduling jobs. It then aggregates
# only non-zero entries, using one task per core as long as the rows per task stay within these bounds.
_LARGE_BOOSTING_ROWS = 50_000
_MIN_BOOSTED_ROWS_PER_TASK = 100_000
_MOST_BOOSTED_ROWS_PER_TASK = 2_000_000

# With this many tree levels in total, job overhead dominates even on small data unless the fits share jobs.
_BOOSTED_LEVELS_THRESHOLD = 10_000

# Joint training keeps one margin per model per row, so fewer models are trained together on large data.
_MAX_MARGINS_PER_TASK = 8_000_000


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""


class ClassCounts(NamedTuple):
    negatives: int
    positives: int

    @classmethod
    def of(cls, rows: DataFrame) -> "ClassCounts":
        counts_row = compute_class_weight(rows).first()
        return cls(counts_row.n_negative, counts_row.n_positive)

    def require_both(self) -> "ClassCounts":
        if not all(self):
            raise SingleClassError(f"Training needs both labels but has {self}.")
        return self


@dataclass(frozen=True)
class Learner(ABC):
    vector_column: ClassVar[str] = "features"

    preprocessing: Preprocessing = field(default=PASSTHROUGH, kw_only=True)

    def fit(self, train_df: DataFrame, features: Features) -> Model:
        """Fit on all of ``train_df``; raises ``SingleClassError`` unless both classes are present."""
        counts = ClassCounts.of(train_df).require_both()
        encoding = self.preprocessing.fit(train_df, features)
        return Model(
            encoding, self.fit_encoded(encoding.with_vectors(train_df), counts)
        )

    def fit_encoded(self, train_df: DataFrame, counts: ClassCounts) -> PipelineModel:
        """Fit only the classifier, on rows with ``app_id``, ``label`` and the encoded feature vectors."""
        spark = train_df.sparkSession
        workspace.get_shared_folder(spark)
        # Random sampling depends on row order, so that order must not depend on how the input was read.
        input_df = train_df.select("app_id", "label", self.vector_column)
        n_tasks = self._n_tasks(input_df, sum(counts))
        exclusive = (
            n_tasks >= _TASKS_PER_BUSY_CORE * spark.sparkContext.defaultParallelism
        )
        n_tasks = min(
            n_tasks, self.most_tasks(spark, sum(counts), exclusive) or n_tasks
        )
        weight = when(col("label") == 1, self.weight_of_positives(counts)).otherwise(
            1.0
        )
        with _large_fit_lock if exclusive else nullcontext():
            sorted_df = (
                input_df.repartition(n_tasks, "app_id")
                .sortWithinPartitions("app_id")
                .checkpoint()
            )
            *transformers, classifier = (
                Pipeline(stages=self._stages(counts))
                .fit(sorted_df.withColumn("weight", weight))
                .stages
            )
        return PipelineModel([*transformers, _drop_training_summary(spark, classifier)])

    def weight_of_positives(self, counts: ClassCounts) -> float:
        return 1.0

    def most_tasks(self, spark: SparkSession, n_rows: int, alone: bool) -> int | None:
        """Return the maximum tasks per pass over ``n_rows`` if extra tasks are expensive, otherwise None."""
        return None

    def beside(self, n_other_fits: int) -> "Learner":
        """Return this learner configured to share the cluster with ``n_other_fits`` concurrent fits."""
        return self

    def _n_tasks(self, train_df: DataFrame, n_rows: int) -> int:
        metadata_size = (
            train_df.schema[self.vector_column]
            .metadata.get("ml_attr", {})
            .get("num_attrs")
        )
        n_features = metadata_size or len(train_df.first()[self.vector_column])
        min_parallelism = min(
            n_rows * n_features / _MIN_CELLS_PER_TASK, _SMALL_TASK_COUNT
        )
        return math.ceil(
            max(
                n_rows / _ROWS_PER_TASK,
                n_rows * n_features / _MAX_CELLS_PER_TASK,
                min_parallelism,
            )
        )

    @abstractmethod
    def _stages(self, counts: ClassCounts) -> list:
        """Build new Spark ML stages for training data with the given class counts."""


@dataclass(frozen=True)
class PipelineLearner(Learner):
    """Learner for custom Spark ML stages that read ``features`` and end in a probabilistic classifier."""

    stages: tuple

    def _stages(self, counts: ClassCounts) -> list:
        return [stage.copy() for stage in self.stages]


@dataclass(frozen=True)
class Logistic(Learner):
    """Logistic regression on standardised numeric features, with nulls imputed as the training mean.

    Minimises the summed log loss plus an L2 term, ``penalty`` times half the sum of squared coefficients,
    and stops once the relative improvement in the objective falls below ``tolerance``.
    """

    preprocessing: Preprocessing = field(default=SCALED, kw_only=True)
    penalty: float = 1.0
    max_iterations: int = 2000
    tolerance: float = 1e-7

    def _n_tasks(self, train_df: DataFrame, n_rows: int) -> int:
        """Size tasks by row count. The built-in encoding stays sparse at any width; custom columns may be dense."""
        return math.ceil(
            n_rows
            / (_ROWS_PER_TASK if self.preprocessing.adds else _SPARSE_ROWS_PER_TASK)
        )

    def _stages(self, counts: ClassCounts) -> list:
        # Spark penalises the mean loss rather than the sum, hence the division.
        reg_param = self.penalty / sum(counts)
        max_iter = self.max_iterations
        return [
            LogisticRegression(
                regParam=reg_param,
                maxIter=max_iter,
                tol=self.tolerance,
                standardization=False,
            )
        ]


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient-boosted trees with log loss, each fitted to the residuals of the preceding trees.

    ``gamma`` divided by the training row count is the minimum loss reduction per row required to split.
    ``subsample`` is the fraction of rows sampled for each tree. A ``positive_weight`` of None weights the
    positives so that the classes are balanced.

    Every split considers all features, so the paired vector gives the same candidate splits as one-hot encoding
    for half the memory and work per row. A random forest subsamples features and cannot use it.
    Large fits also skip the zeros in that vector; see ``sparse_boosting``.
    """

    vector_column: ClassVar[str] = "paired_features"

    n_estimators: int = 100
    max_depth: int = 6
    gamma: float = 0.0
    subsample: float = 1.0
    learning_rate: float = 0.3
    min_leaf_rows: int = 1
    positive_weight: float | None = 1.0
    seed: int = 42

    def __post_init__(self):
        if min(self.n_estimators, self.max_depth) < 1 or not 0 < self.subsample <= 1:
            raise ValueError(
                f"Trees, depth and a row share of at most 1 must be positive: {self}"
            )

    def fit_encoded(self, train_df: DataFrame, counts: ClassCounts) -> PipelineModel:
        if sum(counts) < _LARGE_BOOSTING_ROWS:
            return super().fit_encoded(train_df, counts)
        n_tasks = _boosting_task_count(
            sum(counts), train_df.sparkSession.sparkContext.defaultParallelism
        )
        input_df, (estimator,) = train_df.select(
            "app_id", "label", self.vector_column
        ), self._stages(counts)
        with workspace.Scratch() as scratch:
            stored_df = scratch.store(input_df)
            return PipelineModel(
                [
                    sparse_boosting.fit(
                        estimator, stored_df, self.weight_of_positives(counts), n_tasks
                    )
                ]
            )

    def weight_of_positives(self, counts: ClassCounts) -> float:
        return self.positive_weight or counts.negatives / counts.positives

    def _stages(self, counts: ClassCounts) -> list:
        boosting = GBTClassifier(
            featuresCol=self.vector_column,
            maxIter=self.n_estimators,
            maxDepth=self.max_depth,
            minInfoGain=self.gamma / sum(counts),
            subsamplingRate=self.subsample,
            stepSize=self.learning_rate,
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=TREE_BINS,
            weightCol="weight",
            seed=self.seed,
        )
        return [boosting]


@dataclass(frozen=True)
class Forest(Learner):
    """Random forest using Gini impurity, bootstrap samples and sqrt(n_features) candidate features per split.

    Every task shuffles counts for every active node, and the node count grows with the data. A large forest
    therefore uses one task for each of its ``cores`` (default: all cluster cores), regardless of row count.
    Sampling is per task, so set ``cores`` to make a large forest reproducible across cluster sizes.
    """

    n_trees: int = 100
    max_depth: int = 30
    seed: int = 42
    cores: int | None = None
    other_fits: int = 0

    def most_tasks(self, spark: SparkSession, n_rows: int, alone: bool) -> int | None:
        if n_rows < _LARGE_FOREST_ROWS:
            return None
        cores_per_fit = spark.sparkContext.defaultParallelism / (
            1 if alone else 1 + self.other_fits
        )
        return self.cores or max(2, math.ceil(cores_per_fit))

    def beside(self, n_other_fits: int) -> "Forest":
        return replace(self, other_fits=n_other_fits)

    def _stages(self, counts: ClassCounts) -> list:
        forest = RandomForestClassifier(
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            featureSubsetStrategy="sqrt",
            maxBins=TREE_BINS,
            cacheNodeIds=True,
            seed=self.seed,
        )
        return [forest]


WEIGHTED_BOOSTING = Boosting(
    n_estimators=100, max_depth=6, learning_rate=0.3, positive_weight=None
)


def build_baselines(
    seed: int = 42, linear: Preprocessing = SCALED, trees: Preprocessing = PASSTHROUGH
) -> dict[str, Learner]:
    """Return the five baseline learners that are compared before hyperparameter tuning."""
    tree_kwargs = {"seed": seed, "preprocessing": trees}
    return {
        "logistic": Logistic(preprocessing=linear),
        "random_forest": Forest(**tree_kwargs),
        "gradient_boosting": Boosting(max_depth=3, learning_rate=0.1, **tree_kwargs),
        "boosting_deep": Boosting(max_depth=6, learning_rate=0.3, **tree_kwargs),
        "boosting_leaf_limited": Boosting(
            max_depth=5, learning_rate=0.1, min_leaf_rows=20, **tree_kwargs
        ),
    }


def should_fit_jointly(learners: Sequence[Boosting], n_rows: int) -> bool:
    """Return whether the row count or total number of tree levels justifies ``fit_boosting_jointly``."""
    n_levels = sum(learner.n_estimators * learner.max_depth for learner in learners)
    return n_rows >= _LARGE_BOOSTING_ROWS or n_levels >= _BOOSTED_LEVELS_THRESHOLD


def fit_boosting_jointly(
    learners: Sequence[Boosting],
    rows: DataFrame,
    held_out: Column,
    counts: ClassCounts,
    cores: int,
) -> Iterator[DataFrame]:
    """Fit the learners in shared passes over the materialised, encoded ``rows`` that are not ``held_out``.

    As models finish, yield each row's ``held_out``, ``label`` and ``score`` per model, with ``fit`` holding
    the model's index in ``learners``. Materialise each DataFrame before advancing the iterator.
    """
    n_tasks = _boosting_task_count(sum(counts), cores, len(learners))
    groups = {}
    # Group by seed and class weight: they determine the bins, which must match for fits to share a pass.
    for index, learner in enumerate(learners):
        groups.setdefault(
            (learner.seed, learner.weight_of_positives(counts)), []
        ).append(index)
    for (_, weight), indices in groups.items():
        for batch in itertools.batched(
            indices, max(1, _MAX_MARGINS_PER_TASK * n_tasks // sum(counts))
        ):
            fits = [(*learners[index]._stages(counts), weight) for index in batch]
            with closing(
                sparse_boosting.fit_and_score(fits, rows, held_out, n_tasks)
            ) as results:
                for scores_df in results:
                    yield scores_df.withColumn("fit", lit(list(batch))[col("fit")])


def _boosting_task_count(n_rows: int, cores: int, n_fits: int = 1) -> int:
    usable_cores = min(n_rows * n_fits // _MIN_BOOSTED_ROWS_PER_TASK, cores)
    return max(2, usable_cores, math.ceil(n_rows / _MOST_BOOSTED_ROWS_PER_TASK))


def _drop_training_summary(spark: SparkSession, classifier: Transformer) -> Transformer:
    """Drop the training summary. Copying is enough for trees, but linear models must be saved and reloaded.

    The summary references the session, which Spark 4.1 cannot serialise for scoring tasks once anything in
    that session has used an Observation.
    """
    classifier = classifier.copy()
    if not getattr(classifier, "hasSummary", False):
        return classifier
    path = workspace.child(workspace.create_scratch_folder(spark), "classifier")
    classifier.save(path)
    return type(classifier).load(path)
