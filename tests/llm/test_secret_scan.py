"""All credentials in these tests are synthetic, generated from random characters."""

import random
import string

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from claimcast import cli
from claimcast.llm import jobs
from claimcast.llm.__main__ import main
from claimcast.llm.secret_scan import (
    SecretFilter,
    find_candidates,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    make_corpus_df,
    sort_rows,
    collect_sorted_rows,
    random_words,
    write_tables,
)


def generate_documents(seed: int, count: int) -> list[tuple]:
    """Generate documents with one candidate each; those with an odd ID contain a secret."""
    rng, documents = random.Random(seed), []
    for doc_id in range(count):
        token = "".join(
            rng.choices(
                rng.choice([string.hexdigits[:16], string.ascii_letters + "0123"]), k=32
            )
        )
        name = rng.choice(["token", "api_key", "password"])
        assignment = f'{name} = "{token}"'
        path = "deploy/live.env"
        if doc_id % 2 == 0:
            placeholder = "_".join(
                rng.sample(["your", "secret", "here", "replace", "example", "value"], 4)
            )
            assignment, path = rng.choice(
                [
                    (f'checksum = "{token}"', path),
                    (f'{name} = "{placeholder}"', path),
                    (assignment, "tests/fixture.py"),
                ]
            )
        documents.append(
            (
                doc_id,
                " ".join([*random_words(rng, 5), assignment, *random_words(rng, 5)]),
                None,
                path,
            )
        )
    return documents


@pytest.fixture(scope="module")
def labelled(spark):
    findings = find_candidates(
        make_corpus_df(spark, "documents", generate_documents(0, 600))
    )
    return findings.withColumn(
        "is_secret", when(col("doc_id") > 0, col("doc_id") % 2 == 1)
    )


@pytest.fixture(scope="module")
def secret_filter(labelled):
    return SecretFilter.fit(labelled, findings_per_class=250, dictionary_words=20)


def test_classifies_held_out_findings_by_value_context_and_path(spark, secret_filter):
    held_out = make_corpus_df(spark, "documents", generate_documents(1, 300))
    findings = collect_sorted_rows(
        scan_secrets(held_out, secret_filter), "doc_id", "is_secret"
    )
    assert len(findings) == 300
    assert sum(is_secret == (doc_id % 2 == 1) for doc_id, is_secret in findings) >= 294


def test_detects_token_assignments_in_realistic_documents(
    spark, medium_dir, secret_filter, stays_in_jvm
):
    docs = jobs.read_table(spark, medium_dir, "documents")
    report = scan_secrets(
        docs.withColumn("source", lit("deploy/live.env")), secret_filter
    )
    texts = collect_sorted_rows(
        docs.filter(col("text").contains('token = "')), "doc_id", "text"
    )
    expected = {(doc_id, text.index('token = "') + 9, 40) for doc_id, text in texts}
    assert expected and expected <= set(
        collect_sorted_rows(report.filter("is_secret"), "doc_id", "start", "length")
    )
    stays_in_jvm(report)


def test_finds_candidate_values_and_offsets(spark):
    text = '😀 pw: "p@ss;word9" see https://a.b/c?key=abcdefgh&x=1 QUJDREVGR0hJSktMTU5PUA== short = "tiny"'
    actual = collect_sorted_rows(
        find_candidates(make_corpus_df(spark, "documents", [(0, text)])),
        "start",
        "value",
    )
    assert actual == [
        (text.index(value), value)
        for value in ("p@ss;word9", "abcdefgh", "QUJDREVGR0hJSktMTU5PUA==")
    ]


def test_scan_handles_null_empty_duplicate_and_large_documents(spark, secret_filter):
    key = "0123456789abcdef"
    rows = [
        (0, None),
        (1, ""),
        (None, key),
        (2, key),
        (2, key),
        (3, "x" * 200_000),
        (4, f"{key} " * 3000),
    ]
    actual = collect_sorted_rows(
        scan_secrets(make_corpus_df(spark, "documents", rows), secret_filter),
        "doc_id",
        "start",
        "length",
    )
    assert actual == [
        (None, 0, 16),
        (2, 0, 16),
        (2, 0, 16),
        (3, 0, 200_000),
        *[(4, 17 * n, 16) for n in range(3000)],
    ]
    assert (
        scan_secrets(make_corpus_df(spark, "documents", []), secret_filter).count() == 0
    )


def test_redaction_replaces_only_reported_secrets(spark, secret_filter, stays_in_jvm):
    path = "deploy/live.env"
    text = " 😀\n".join(
        text for _, text, _, doc_path in generate_documents(2, 60) if doc_path == path
    )
    report = scan_secrets(
        make_corpus_df(spark, "documents", [(0, text, None, path)]), secret_filter
    )
    findings, expected = (
        collect_sorted_rows(report, "start", "length", "is_secret"),
        text,
    )
    secrets = [(start, length) for start, length, is_secret in findings if is_secret]
    assert 25 < len(secrets) < len(findings)
    for start, length in reversed(secrets):
        expected = f"{expected[:start]}[SECRET]{expected[start + length :]}"

    clean_rows = [(0, "plain words"), (1, None), (2, "")]
    ids = (0, 0, None)
    docs = make_corpus_df(
        spark,
        "documents",
        [*clean_rows, *[(doc_id, text, None, path) for doc_id in ids]],
    )
    redacted = redact_secrets(docs, secret_filter)
    assert redacted.columns == [*docs.columns, "n_secrets"]
    assert collect_sorted_rows(redacted, "doc_id", "text", "n_secrets") == sort_rows(
        [
            *[(*row, 0) for row in clean_rows],
            *[(doc_id, expected, len(secrets)) for doc_id in ids],
        ]
    )
    stays_in_jvm(redacted)
    assert (
        redact_secrets(make_corpus_df(spark, "documents", []), secret_filter).count()
        == 0
    )


def test_filter_save_and_load_preserves_scores(spark, secret_filter, tmp_path):
    secret_filter.save(spark, str(tmp_path))
    docs = make_corpus_df(spark, "documents", generate_documents(3, 40))
    loaded = SecretFilter.load(spark, str(tmp_path))
    assert collect_sorted_rows(scan_secrets(docs, loaded)) == collect_sorted_rows(
        scan_secrets(docs, secret_filter)
    )


def test_cli_lists_candidates_and_redacts_using_labelled_findings(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = write_tables(tmp_path, documents=generate_documents(4, 200))
    candidates_path, findings_path, redacted_path = (
        str(tmp_path / name) for name in ("candidates", "findings", "redacted")
    )
    main(["secret_candidates", data_dir, "--result", candidates_path])
    spark.read.parquet(candidates_path).withColumn(
        "is_secret", col("doc_id") % 2 == 1
    ).write.parquet(findings_path)
    main(["redacted_documents", data_dir, findings_path, "--result", redacted_path])
    rows = pq.read_table(redacted_path).sort_by("doc_id").to_pylist()
    assert [row["text"].count("[SECRET]") for row in rows] == [0, 1] * 100
    assert all(row["n_chars"] == len(row["text"]) for row in rows)


def test_training_requires_both_classes(spark, small_dir, labelled):
    with pytest.raises(ValueError):
        jobs.secret_report(spark, small_dir, labelled.filter("is_secret"))
