from claimcast.llm import jobs, jobs_sql
from claimcast.llm.urls import Rule, Vocabulary, classify_urls
from tests.llm.support import make_corpus_df, collect_sorted_rows, run_sql, write_tables
from tests.support import assert_same_rows

# Synthetic URLs mapped to their expected (rule, verdict).
CASES = {
    None: (None, "allow"),
    "": (None, "allow"),
    "casino.net/no-scheme": (None, "block"),
    "HTTP://WWW.Example.NET/en/casino": ("example.net/en/", "allow"),
    "http://example.net/EN/": ("net/", "block"),
    "http://notexample.net/en/": ("net/", "block"),
    "http://example.net": (None, "allow"),
    "http://example.net?next=/en/": (None, "allow"),
    "http://example.net:80/": (None, "allow"),
    "http://net/#://other": ("net/", "block"),
    "http://magnet/": (None, "allow"),
    "http://Ünï.org/fr/x\ny": ("org/fr/", "allow"),
    "http://example.com/de": (None, "allow"),
    "http://example.com/CASINO777": (None, "block"),
    "http://example.com/%63asino": (None, "block"),
    "http://specialist.example.com/essex/alphabet/windows": (None, "allow"),
    "http://example.com/sex/sex/sex": (None, "allow"),
    "http://example.com/free-download": (None, "allow"),
    "http://cheap.example.com/?q=pills": (None, "block"),
}


def assert_matches_sql(spark, data_dir: str) -> None:
    expected = run_sql(jobs_sql.URL_VERDICTS, data_dir)
    assert_same_rows(
        jobs.url_verdicts(spark, data_dir).select(expected.column_names), expected
    )


def test_verdicts_match_sql_on_realistic_pages(spark, large_dir):
    assert_matches_sql(spark, large_dir)


def test_verdicts_respect_rules_boundaries_and_term_weights(spark, tmp_path):
    data_dir = write_tables(tmp_path, pages=enumerate(CASES))
    assert [
        row[1:]
        for row in collect_sorted_rows(
            jobs.url_verdicts(spark, data_dir), "page_id", "rule", "verdict"
        )
    ] == [*CASES.values()]
    assert_matches_sql(spark, data_dir)


def test_handles_rule_ties_duplicates_long_urls_and_extra_columns(spark):
    pages = make_corpus_df(
        spark,
        "pages",
        [(None, "http://a.b/c"), *[(1, "http://z/" + "x" * 10**6 + "/hot-deal")] * 2],
    )
    rules = [Rule("allow", "a.b"), Rule("block", "b", "/c")]
    classified = classify_urls(
        pages, rules, Vocabulary(strict=(), soft={"hot": 0.5, "HOT-DEAL": 0.5})
    )
    assert collect_sorted_rows(
        classified, "page_id", "verdict", "soft_terms", "hits"
    ) == [
        (None, "block", [], "extra"),
        *[(1, "block", ["hot", "hot-deal"], "extra")] * 2,
    ]
    reclassified = classify_urls(classified, vocabulary=Vocabulary(strict=(), soft={}))
    assert (
        reclassified.columns == classified.columns
        and collect_sorted_rows(reclassified, "verdict") == [("allow",)] * 3
    )
