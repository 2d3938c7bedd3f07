import random

import pytest

from claimcast.llm import jobs, jobs_sql
from claimcast.llm.license_templates import NOTICES, Template
from claimcast.llm.licenses import scan_licenses
from tests.llm.support import make_corpus_df, collect_sorted_rows, run_sql, write_tables
from tests.support import assert_same_rows


def assert_plain_names_match_sql(report_df, data_dir: str) -> None:
    expected = run_sql(jobs_sql.PLAIN_LICENSE_NAMES, data_dir)
    assert_same_rows(report_df.select(expected.column_names), expected)


def test_report_matches_sql_on_realistic_documents(spark, medium_dir, stays_in_jvm):
    report_df = jobs.license_report(spark, medium_dir)
    assert_plain_names_match_sql(report_df, medium_dir)
    assert {"", "apache", "cc-by-nc", "gpl", "mit", "reserved"} <= {
        row.labels for row in report_df.collect()
    }
    stays_in_jvm(report_df)


def test_detects_license_names_and_notices(spark, tmp_path):
    bsd_notice = next(notice.text for notice in NOTICES if notice.label == "bsd")
    cases = {
        None: "",
        "": "",
        "MIT license, mit-LICENSE\nmit mit_license": "mit",
        "submit license; mit licensed; mit é license; mit license; the license mit": "",
        "GNU Lesser General Public License or the Apache License": "apache,gpl,lgpl",
        "filler " * 50_000 + "general public license": "gpl",
        bsd_notice.replace("binary forms", "binary forms of the Acme Widget").replace(
            " ", "\n * "
        ): "bsd",
        bsd_notice.replace("disclaimer", "note"): "bsd",
        bsd_notice.replace("are permitted", "are forbidden"): "",
        " ".join(
            random.Random(0).sample(bsd_notice.split(), len(bsd_notice.split()))
        ): "",
        "Redistribution and use of sandwiches in the park at any time is permitted provided that you share": "",
    } | {
        f"Copyright 2020 Acme. {notice.text}. More text.": notice.label
        for notice in NOTICES
    }
    data_dir = write_tables(tmp_path, documents=enumerate(cases))
    report_df = jobs.license_report(spark, data_dir)
    _, labels, scores = zip(
        *collect_sorted_rows(report_df, "doc_id", "labels", "score")
    )
    assert list(labels) == list(cases.values())
    assert (scores[0], scores[6]) == (0, 1) and 0.7 < scores[7] < 1
    assert_plain_names_match_sql(report_df, data_dir)


def test_handles_null_ids_duplicate_rows_and_custom_templates(spark):
    docs_df = make_corpus_df(
        spark, "documents", [(None, "the house rules apply"), *[(1, "house rules")] * 2]
    )
    scanned_df = scan_licenses(docs_df, [Template("house", "House Rules")])
    assert collect_sorted_rows(scanned_df, "doc_id", "n_words", "matches.start") == [
        (None, 4, [1]),
        (1, 2, [0]),
        (1, 2, [0]),
    ]
    with pytest.raises(ValueError):
        scan_licenses(docs_df, [Template("house", "House Rules", ("garden",))])
