import re

import pytest

from claimcast import workspace


@pytest.fixture
def stays_in_jvm(monkeypatch, capsys):
    """Assert that the physical plans of a result and its materialized intermediates run no Python."""
    original_write_and_scan = workspace._write_and_scan

    def explain_and_write(df, folder):
        df.explain()
        return original_write_and_scan(df, folder)

    def assert_jvm_only(result_df):
        result_df.explain()
        plans = capsys.readouterr().out
        assert "Physical Plan" in plans
        assert not re.search(
            "EvalPython|InPandas|InArrow|ExistingRDD|Cartesian|NestedLoop", plans
        )

    monkeypatch.setattr(workspace, "_write_and_scan", explain_and_write)
    return assert_jvm_only
