import random

import pytest

import corpus_pipeline
from claimcast.llm import jobs
from claimcast.workspace import materialize
from tests.llm.support import (
    make_corpus_df,
    collect_sorted_rows,
    random_words,
    write_tables,
)


def test_each_stage_transforms_corpus_and_handles_edge_cases(spark, tmp_path):
    rng = random.Random(0)
    a, b, c, d, e = (" ".join(random_words(rng, 80, "abcdef")) for _ in range(5))
    large_source_rows = [
        (100 + n, " ".join(random_words(rng, 1500, "abcdef")), "en", "large")
        for n in range(12)
    ]
    rows = [
        (1, a, "en", "small"),
        (2, a, "en", "small"),
        (3, f"{b}\n{a}", "en", "small"),
        (4, f"{b} abc", None, "small"),
        *[(5, c, "en", None)] * 2,
        (None, d, "en", "small"),
        (6, None, "en", "small"),
        (7, "", None, None),
        (8, "совсем другой язык", None, "small"),
        (9, " ".join([e] * 70), "en", "long"),
        *large_source_rows,
    ]
    data_dir, docs, ids_by_stage = (
        write_tables(tmp_path, documents=rows),
        make_corpus_df(spark, "documents", rows),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == jobs.read_table(spark, data_dir, "documents").dtypes
        ids_by_stage[name] = [doc_id for doc_id, in collect_sorted_rows(docs, "doc_id")]
    large_source_ids = [doc_id for doc_id, *_ in large_source_rows]
    assert ids_by_stage["language_id"] == [None, 1, 2, 3, 4, 5, 5, 9, *large_source_ids]
    assert ids_by_stage["line_dedup"] == [None, 1, 3, 4, 5, 5, 9, *large_source_ids]
    assert ids_by_stage["near_dedup"] == [None, 1, 3, 5, 9, *large_source_ids]
    assert (
        ids_by_stage["source_mixing"][:5] == [None, 1, 3, 5, 9]
        and 3 <= len(ids_by_stage["source_mixing"][5:]) <= 7
    )
    assert collect_sorted_rows(docs.filter("doc_id = 3")) == [
        (3, b, "en", "small", len(b))
    ]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert collect_sorted_rows(encoded, "doc_id", "round_trip") == [
        (doc_id, True) for doc_id in ids_by_stage["source_mixing"]
    ]


def test_full_pipeline_retains_most_realistic_documents(spark, small_dir):
    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, small_dir), "doc_id", "round_trip"
    )
    assert 150 < len(encoded) == len(dict(encoded)) < 190 and all(
        dict(encoded).values()
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.approximate_neighbours,
        jobs.exact_neighbours,
        jobs.source_schedule,
        jobs.identified_languages,
        jobs.url_verdicts,
        jobs.license_report,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []
