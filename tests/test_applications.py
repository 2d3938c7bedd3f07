"""Tests for the application table against hand-computed results."""

import pytest

from claimcast.operators.applications import build_code_column_names
from claimcast.plans import applications, features
from claimcast.settings import Settings
from tests.support import make_rejection, make_letter, write_tables


@pytest.fixture(scope="module")
def cases_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("cases"),
        office_actions=[
            make_letter(
                1,
                "a2",
                "2015-07-10",
                document_cd="CTFR",
                allowed_claims=1,
                cite103_max=3,
            ),
            make_letter(
                1, "a1", "2015-01-10", art_unit=1611, uspc_subclass=None, cite103_max=2
            ),
            make_letter(2, "b1", "2016-03-01", cite103_max=None),
            make_letter(3, "c0", None, document_cd=None, art_unit=3620),
            make_letter(3, "c2", "2014-05-05", art_unit=3622, cite103_max=1),
            make_letter(3, "c1", "2014-05-05", art_unit=3621),
            make_letter(4, "d1", None, document_cd=None, allowed_claims=None),
            make_letter(None, "e1"),
        ],
        rejections=[
            *[make_rejection("a1", action) for action in ("103", "103", "102")],
            *[make_rejection("a2", action) for action in ("103", None)],
            make_rejection("c1", "101", alice_in=1),
            make_rejection("zz", "102", bilski_in=1),
            make_rejection(None, "103"),
        ],
        citations=[{"app_id": app_id} for app_id in (1, 1, 1, 3, 99, None)],
    )


def test_handles_nulls_ties_and_orphans(spark, cases_dir):
    table = (
        applications.application_table(spark, cases_dir)
        .orderBy("app_id")
        .toArrow()
        .to_pydict()
    )
    expected = {
        "app_id": [1, 2, 3, 4],
        "art_unit": [1611, 1600, 3621, 1600],
        "uspc_subclass": [None, "001", "001", "001"],
        "app_id_count": [2, 1, 3, 1],
        "allowed_claims": [1, 0, 0, None],
        "alice_in": [0, 0, 1, 0],
        "bilski_in": [0, 0, 0, 0],
        "cite103_max": [5, 0, 1, 0],
        "rejection_count": [4, 0, 1, 0],
        "is_102": [1, 0, 0, 0],
        "is_103": [2, 0, 0, 0],
        "citation_count": [3, 0, 1, 0],
        "CTFR_count": [1, 0, 0, None],
        "CTNF_count": [1, 1, 2, None],
        "prosecution_days": [181, 0, 0, None],
    }
    assert {name: table[name] for name in expected} == expected
    assert len(table) == 28


def test_count_statutes_counts_rejections_instead_of_letters(spark, cases_dir):
    table = applications.application_table(
        spark, cases_dir, settings=Settings(count_statutes=True)
    )
    assert table.filter("app_id = 1").first().is_103 == 3


def test_unlabelled_applications_are_excluded_and_reported(spark, cases_dir, tmp_path):
    assert {
        row.app_id for row in features.model_frame(spark, cases_dir, tmp_path).collect()
    } == {1, 2, 3}
    assert spark.read.parquet(str(tmp_path / "unlabelled_applications")).collect() == [
        (4,)
    ]


@pytest.mark.parametrize(
    ("first", "last", "days"),
    [
        ("2015-01-01 23:00:00", "2015-01-03 01:00:00", 1),
        ("2018-03-11 02:30:00", "2018-03-12 02:30:00", 1),
        ("2018-03-10 03:00:00", "2018-03-11 02:30:00", 0),
    ],
)
def test_prosecution_days_counts_full_days_ignoring_dst(
    spark, configure, tmp_path, first, last, days
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    data_dir = write_tables(
        tmp_path, office_actions=[make_letter(1, "a", first), make_letter(1, "b", last)]
    )
    assert (
        applications.prosecution_days(spark, data_dir).first().prosecution_days == days
    )


def test_pivots_all_document_codes_when_none_are_configured(spark, messy_dir):
    table = applications.application_table(
        spark, messy_dir, settings=Settings(document_codes=None)
    )
    rows_by_app_id = {row.app_id: row for row in table.collect()}
    code_counts = applications.document_type_counts(spark, messy_dir).collect()
    names = build_code_column_names(sorted({row.document_cd for row in code_counts}))
    assert table.columns[25:-1] == list(names.values())
    assert all(
        rows_by_app_id[row.app_id][names[row.document_cd]] == row.letter_count
        for row in code_counts
    )


def test_raises_when_document_codes_exceed_pivot_limit(spark, configure, messy_dir):
    configure({"spark.sql.pivotMaxValues": 2})
    with pytest.raises(ValueError, match="document codes"):
        applications.application_table(
            spark, messy_dir, settings=Settings(document_codes=None)
        )


def test_code_column_names_avoid_collisions():
    names = build_code_column_names(["CTNF", "ctnf", "CTNF ", "citation"])
    assert list(names.values()) == [
        "CTNF_count",
        "ctnf_count_2",
        "CTNF__count",
        "citation_count_2",
    ]
