"""Configuration for a modelling run."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from claimcast.operators.applications import DOCUMENT_CODES

# Training cutoff for out-of-time reports: train on applications whose first letter was mailed before this date.
TRAIN_BEFORE = date(2020, 1, 1)

# Gradient boosting hyperparameter grid for a full search.
WIDE_GRID = {
    "n_estimators": (100, 200, 300, 400, 500),
    "max_depth": (3, 5, 7, 9, 11),
    "gamma": (0.0, 0.1, 0.25, 0.5, 0.75, 1.0),
    "subsample": (0.6, 0.7, 0.8, 0.9, 1.0),
    "learning_rate": (0.01, 0.05, 0.1, 0.2, 0.3),
}

# Smaller grid for a faster, exploratory search.
NARROW_GRID = {
    "n_estimators": (100, 200, 300),
    "max_depth": (3, 5),
    "gamma": (0.0, 0.5, 1.0),
    "subsample": (0.7, 0.9, 1.0),
    "learning_rate": (0.05, 0.1),
}


@dataclass(frozen=True)
class SearchSettings:
    """Randomized search settings: the grid and the number of candidates, folds and top results to keep."""

    grid: Mapping[str, Sequence[float]] = field(default_factory=WIDE_GRID.copy)
    n_candidates: int = 30
    n_folds: int = 5
    seed: int = 42
    keep_best: int = 50


@dataclass(frozen=True)
class Settings:
    """Settings for feature engineering, data splitting, model comparison and tuning.

    If ``document_codes`` is None, every code in the data is counted. ``count_statutes`` makes ``is_102``
    and ``is_103`` count rejections rather than letters with such a rejection. ``subsample_size`` is the
    number of training rows used to compare model families, or None to use all rows.

    ``date_formats`` lists Spark datetime patterns for non-ISO mail dates. An unparseable date
    becomes null, or fails the job if ``strict_dates`` is set.
    """

    document_codes: tuple[str, ...] | None = DOCUMENT_CODES
    count_statutes: bool = False
    date_formats: tuple[str, ...] = ()
    strict_dates: bool = False
    test_share: float = 0.2
    subsample_size: int | None = 200_000
    n_folds: int = 5
    seed: int = 42
    search: SearchSettings = SearchSettings()

    def updated(self, overrides: Mapping[str, object]) -> "Settings":
        """Return a copy with ``overrides`` applied; the ``search`` key takes a nested mapping of overrides."""
        search = replace(self.search, **overrides.get("search", {}))
        return replace(self, **{**overrides, "search": search})


DEFAULT_SETTINGS = Settings()
STUDY_SETTINGS = Settings(
    count_statutes=True, search=SearchSettings(grid=NARROW_GRID, seed=115)
)
