import random

import pytest
from pyspark.sql.functions import col

from claimcast.llm import jobs
from claimcast.llm.language_id import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from claimcast.llm.language_model import LanguageModel
from tests.llm.support import make_corpus_df, random_words

# Two synthetic languages with disjoint alphabets, plus one word that is equally common in both.
ALPHABETS = {"de": "abcde", "fr": "fghij"}
SHARED_WORD = "zzz"


def generate_text(language: str, seed: int) -> str:
    return " ".join(
        [*random_words(random.Random(seed), 40, ALPHABETS[language]), SHARED_WORD]
    )


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (seed, generate_text(language, seed), language)
        for language in ALPHABETS
        for seed in range(30)
    ]
    return LanguageModel.fit(
        make_corpus_df(
            spark,
            "documents",
            [*labelled_rows, (None, None, "de"), (99, "unlabelled", None)],
        )
    )


def identify_pages(spark, model, pages: list[tuple]) -> dict:
    pages_df = make_corpus_df(spark, "pages", pages)
    predictions_df = identify_languages(
        pages_df.select("*", *extract_page_evidence(col("url"), col("html"))), model
    )
    assert (
        predictions_df.count() == len(pages)
        and predictions_df.columns[: len(pages_df.columns)] == pages_df.columns
    )
    return {row.page_id: row for row in predictions_df.drop("html").collect()}


def test_held_out_accuracy(spark, medium_dir):
    docs_df = jobs.read_table(spark, medium_dir, "documents")
    is_held_out = col("doc_id") % 2 == 0
    evidence_df = docs_df.filter(is_held_out).select(
        "lang", *extract_document_evidence(col("text"), col("source"))
    )
    predictions = identify_languages(
        evidence_df,
        LanguageModel.fit(docs_df.filter(~is_held_out), docs_per_language=100),
    ).collect()
    assert sum(
        row.accepted and row.language == row.lang for row in predictions
    ) >= 0.98 * len(predictions)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert (
        loaded.languages == ("de", "fr", "und")
        and (loaded.log_ratios == model.log_ratios).all()
    )


def test_job_covers_documents_and_pages(spark, small_dir):
    predictions = jobs.identified_languages(spark, small_dir).collect()
    pages = [row for row in predictions if row.doc_id is None]
    assert (len(predictions), len(pages)) == (250, 50)
    assert sum(row.language == row.declared for row in pages) >= 48


def test_metadata_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    known_pages = [
        (
            100 + seed,
            f"https://www.{language}site.com/",
            f'<html lang="{language}">{generate_text(language, seed)}',
        )
        for language in ALPHABETS
        for seed in range(40)
    ]
    cases = [
        ("fr", "https://a.org/", f"<html class=x lang='FR-ca'>{SHARED_WORD}"),
        (
            "de",
            "https://b.org/",
            f'<meta http-equiv="Content-Language" content="de">{SHARED_WORD}',
        ),
        ("fr", "https://c.fr/", SHARED_WORD),
        ("de", "https://user@d.AT:8080/", SHARED_WORD),
        ("fr", "https://www.frsite.com/x", SHARED_WORD),
        ("de", "https://www.desite.com/x", SHARED_WORD),
        ("fr", "https://new.frsite.com/", SHARED_WORD),
        (
            "de",
            "https://www.frsite.com/",
            f"<html lang=fr>{generate_text('de', 0)}<script>{generate_text('fr', 0) * 9}</script>",
        ),
    ]
    predictions = identify_pages(
        spark,
        model,
        [*known_pages, *[(n, url, html) for n, (_, url, html) in enumerate(cases)]],
    )
    assert [predictions[n].language for n in range(len(cases))] == [
        language for language, *_ in cases
    ]
    assert all(predictions[n].confidence > 0.7 for n in range(len(cases)))


def test_language_declared_by_all_pages_is_weak_evidence(spark, model):
    templated_pages = [
        (100 + seed, None, f"<html lang=fr>{generate_text(language, seed)}")
        for language in ALPHABETS
        for seed in range(100)
    ]
    predictions = identify_pages(
        spark, model, [*templated_pages, (0, None, f"<html lang=fr>{SHARED_WORD}")]
    )
    assert predictions[0].confidence < 0.55


def test_handles_edge_case_rows(spark, model):
    pages = [(0, None, None), (1, "", ""), (2, "x", "<p>12 !!</p>")]
    pages.append((3, "http://a.ru", "<html lang=ru>совсем другой язык"))
    long_page = (
        4,
        "http://" + "a." * 5000,
        generate_text("fr", 0) * 5000 + "<script" * 1000,
    )
    predictions = identify_pages(
        spark,
        model,
        [*pages, long_page, long_page, (None, "://", generate_text("de", 0))],
    )
    assert {
        page_id: (row.language, row.accepted) for page_id, row in predictions.items()
    } == (
        dict.fromkeys(range(4), ("und", False)) | {4: ("fr", True), None: ("de", True)}
    )
