from datetime import UTC, datetime

import pytest

from claimcast.plans import monitoring
from tests.support import make_letter, read_csv_report, write_tables


def test_each_year_trains_only_on_previously_loaded_data(spark, configure, tmp_path):
    configure({"spark.sql.session.timeZone": "America/New_York"})

    def make_loaded_letter(
        year: int | None, app_id: int, allowed: int, objection: int
    ) -> dict:
        loaded_at = year and datetime(year, 1, 1, tzinfo=UTC)
        return make_letter(
            app_id,
            f"{year}-{app_id}",
            loaded_at=loaded_at,
            allowed_claims=allowed,
            objection=objection,
        )

    # Objections correlate positively with allowance in the first year and negatively in the second.
    letters = [
        make_loaded_letter(2015, app_id, app_id % 2, app_id % 2) for app_id in range(10)
    ]
    letters += [
        make_loaded_letter(2016, app_id, app_id % 2, 1 - app_id % 2)
        for app_id in range(10, 70)
    ]
    letters += [
        make_loaded_letter(2016, 0, 1, 0),
        make_loaded_letter(None, 99, 1, 0),
        make_loaded_letter(2018, 100, 1, 0),
    ]
    result = monitoring.allowance_backtest(
        spark, write_tables(tmp_path, office_actions=letters), tmp_path / "out"
    )

    yearly_metrics = (
        result.groupBy("year", "n_train", "n_train_positive", "year_auc")
        .count()
        .orderBy("year")
        .collect()
    )
    assert yearly_metrics == [
        (None, 0, 0, None, 1),
        (2015, 0, 0, None, 10),
        (2016, 10, 5, 0.0, 60),
        (2018, 70, 36, None, 1),
    ]
    scores = dict(result.dropna(subset="score").select("app_id", "score").collect())
    assert len(scores) == 61 and scores[100] == pytest.approx(30 / 34, abs=0.01)
    assert dict(result.dtypes)["n_train"] == "bigint"
    assert read_csv_report(tmp_path / "out" / "backtest_years").n_train.tolist() == [
        0,
        0,
        10,
        70,
    ]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert monitoring.allowance_backtest(spark, empty_dir).isEmpty()
