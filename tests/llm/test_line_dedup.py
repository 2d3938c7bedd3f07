import math
import random
from collections import Counter

import pytest

from claimcast.llm import jobs
from claimcast.llm.line_dedup import remove_repeated_runs
from tests.llm.support import make_corpus_df, collect_sorted_rows


def brute_force_line_dedup(
    docs: list[tuple], min_lines: int, min_chars: int, min_documents: float = math.inf
) -> list[tuple]:
    """Scan all runs of up to eight lines in order, removing duplicates that are long enough or boilerplate."""
    seen_runs, cleaned_docs = set(), []
    doc_frequency = Counter(
        line
        for _, text in docs
        for line in {line.strip(" \t\r") for line in text.split("\n")}
    )
    for doc_id, text in sorted(docs):
        lines, removed_indices = text.split("\n"), set()
        non_blank_lines = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank_lines)):
            for stop in range(start + 1, min(start + 8, len(non_blank_lines)) + 1):
                indices, run = zip(*non_blank_lines[start:stop])
                is_boilerplate = (
                    len(run) == 1 and doc_frequency[run[0]] >= min_documents
                )
                if run in seen_runs and (
                    is_boilerplate
                    or len(run) >= min_lines
                    or sum(map(len, run)) >= min_chars
                ):
                    removed_indices.update(range(indices[0], indices[-1] + 1))
                seen_runs.add(run)
        remaining_lines = [
            line for index, line in enumerate(lines) if index not in removed_indices
        ]
        cleaned_docs.append(
            (doc_id, "\n".join(remaining_lines), sorted(removed_indices))
        )
    return cleaned_docs


def test_matches_brute_force_on_realistic_documents(spark, medium_dir, stays_in_jvm):
    docs_df = jobs.read_table(spark, medium_dir, "documents")
    result_df = remove_repeated_runs(docs_df)
    expected = brute_force_line_dedup(
        collect_sorted_rows(docs_df, "doc_id", "text"), 3, 200
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed_lines") == expected
    assert 50 < sum(bool(removed_indices) for *_, removed_indices in expected) < 300
    stays_in_jvm(result_df)


def test_job_also_removes_boilerplate_from_realistic_documents(
    spark, medium_dir, stays_in_jvm
):
    result_df = jobs.deduplicated_lines(spark, medium_dir)
    expected = brute_force_line_dedup(
        collect_sorted_rows(
            jobs.read_table(spark, medium_dir, "documents"), "doc_id", "text"
        ),
        3,
        200,
        3,
    )
    assert collect_sorted_rows(result_df, "doc_id", "text", "removed_lines") == expected
    stays_in_jvm(result_df)


def test_keeps_only_first_occurrence_of_short_boilerplate_line(spark):
    rows = [
        (None, "menu\na\nmenu"),
        *[(1, "pair\nb\n menu")] * 2,
        (2, "menu\nc\npair"),
        (3, "own\nd\nown\ne\nown"),
    ]
    cleaned_df = remove_repeated_runs(
        make_corpus_df(spark, "documents", rows), min_documents=3
    )
    expected_texts = ["menu\na", "pair\nb", "pair\nb", "c\npair", "own\nd\nown\ne\nown"]
    assert [
        text for _, text in collect_sorted_rows(cleaned_df, "doc_id", "text")
    ] == expected_texts


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 99), (3, 8), (5, 99)])
def test_matches_brute_force_when_lines_repeat_in_many_contexts(
    spark, min_lines, min_chars
):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", " c\r", "dddd", "eeeeeeeee", "", " "]
    docs = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in range(120)
    ]
    cleaned_df = remove_repeated_runs(
        make_corpus_df(spark, "documents", docs), min_lines, min_chars
    )
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "removed_lines"
    ) == brute_force_line_dedup(docs, min_lines, min_chars)


def test_handles_edge_case_rows(spark):
    run = "one\ntwo\nthree"
    long_text = "\n".join(map(str, range(20_000)))
    rows = [
        (None, run),
        (1, f"own\n{run}"),
        (1, f"own\n{run}"),
        (2, None),
        (3, ""),
        (4, f"{long_text}\n{long_text}"),
    ]
    docs_df = make_corpus_df(
        spark,
        "documents",
        [*rows, (5, "p\nq\nr"), (5, "p\nq\nr"), (6, "same\n" * 1000)],
    )
    cleaned_df = remove_repeated_runs(docs_df)
    assert cleaned_df.columns == [*docs_df.columns, "removed_lines"]
    expected_texts = [
        run,
        "own",
        "own",
        None,
        "",
        long_text,
        "p\nq\nr",
        "p\nq\nr",
        "same\n",
    ]
    assert [
        row[1:] for row in collect_sorted_rows(cleaned_df, "doc_id", "text", "removed")
    ] == [(text, "extra") for text in expected_texts]
