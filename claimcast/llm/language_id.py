"""Language identification that combines evidence from the text, HTML markup and host name.

The posterior of a language is the product of three terms:

- the likelihood of the text, from a ``LanguageModel``;
- the likelihood of the declared language. It is estimated from how often each declaration co-occurs
  with each language in the corpus, so a template's default ``lang="en"`` carries little weight;
- the host prior. Each text contributes soft votes, which are its text-only language probabilities.
  Votes are summed per host, domain, top-level domain (TLD) and corpus, and each level is smoothed
  towards its parent. Country-code TLDs are seeded with pseudo-counts for their languages. A text's
  own votes are excluded from its prior.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    exp,
    get,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    when,
    zip_with,
)

from claimcast.functions.columns import coalesce_zero
from claimcast.llm.frames import (
    let,
    literal_table,
    pack_row,
    aggregate_for_skew_join,
    unpack_row,
)
from claimcast.llm.language_model import UNDETERMINED, LanguageModel
from claimcast.llm.urls import extract_host
from claimcast.workspace import Scratch, materialize

# Country-code TLDs where each language is commonly used.
SUFFIXES = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at ch de",
    "el": "gr",
    "en": "au ca ie nz uk us",
    "es": "ar cl es mx pe",
    "fi": "fi",
    "fr": "be ca ch fr",
    "hu": "hu",
    "id": "id",
    "it": "ch it",
    "ja": "jp",
    "ko": "kr",
    "nl": "be nl",
    "no": "no",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "th": "th",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn hk tw",
}

# Prior probability that a declared language is correct, before adding corpus counts.
_DECLARED_LANGUAGE_RELIABILITY = 0.9

# Weight of the uniform distribution mixed into the prior, so a large host cannot override strong text evidence.
_PRIOR_FLOOR = 0.01

_MARKUP = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)|[^<>]*>)|&#?\w{1,8};"
)
_HTML_LANG = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_META_LANG = r"""(?i)<meta\b[^<>]*?content-language["']?\s+content\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_DOMAIN = (
    r"(?:^|\.)([^.]*(?:\.(?:ac|co|com|edu|gov|net|org)(?=\.[a-z]{2}\z))?(?:\.[^.]*)?)\z"
)


def extract_page_evidence(url: Column, html: Column) -> list[Column]:
    """Extract the visible ``text``, ``host`` and ``declared`` language of a web page."""
    declarations = [
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in (_HTML_LANG, _META_LANG)
    ]
    return [
        regexp_replace(html, _MARKUP, " ").alias("text"),
        regexp_replace(extract_host(url), r"^.*@|\.?(:\d*)?\z", "").alias("host"),
        lower(coalesce(*declarations)).alias("declared"),
    ]


def extract_document_evidence(text: Column, source: Column) -> list[Column]:
    """Return the evidence columns for a plain document, with its source as ``host`` and a null ``declared``."""
    return [
        text.alias("text"),
        source.alias("host"),
        lit(None).cast("string").alias("declared"),
    ]


def identify_languages(
    evidence: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.5,
    smoothing: float = 10.0,
) -> DataFrame:
    """Predict languages, replacing ``text`` with ``text_language``, ``language``, ``confidence`` and ``accepted``.

    ``evidence`` needs ``text``, ``host`` and ``declared``; a null in the last two is treated as missing
    evidence. ``text_language`` is the text-only prediction. ``language`` has the highest posterior, with
    ties broken by model order, and is ``und`` if the text is null, has no letters or matches no known
    language. A row is accepted if its language is known and its confidence is at least ``min_confidence``.
    ``smoothing`` is the total pseudo-count each level receives from its parent. Duplicate rows each
    contribute votes. Other columns pass through unless an output column has the same name.
    """
    spark = evidence.sparkSession
    languages = model.languages
    likelihoods = model.log_likelihoods(spark, col("text"))
    # Treat a declared language that the model does not support as evidence for UNDETERMINED.
    declared = when(~col("declared").isin(*languages), UNDETERMINED).otherwise(
        col("declared")
    )
    packed = pack_row(
        evidence,
        likelihoods=likelihoods,
        host=coalesce("host", lit("")),
        declared=declared,
    )
    votes = coalesce(
        _softmax(col("likelihoods")), array_repeat(lit(0.0), len(languages))
    )
    with Scratch() as scratch:
        scored = scratch.store(
            packed.withColumns({"row": col("row").dropFields("text"), "votes": votes})
        )
        host_priors = scratch.store(
            _compute_host_priors(scored, languages, smoothing, scratch)
        )
        declaration_likelihoods = _compute_declaration_likelihoods(
            scored, languages, smoothing
        )
        joined = scored.join(host_priors, "host").join(
            broadcast(declaration_likelihoods), "declared", "left"
        )

        prior = _smooth_vote_shares(
            col("host_votes"), col("votes"), col("domain_prior"), smoothing
        )
        log_prior = transform(
            prior, lambda p: log(p * (1 - _PRIOR_FLOOR) + _PRIOR_FLOOR / len(languages))
        )
        declaration_log_probs = coalesce(
            "of_declaration", array_repeat(lit(0.0), len(languages))
        )
        with_posterior = joined.withColumn(
            "posterior",
            _softmax(
                _add_arrays(
                    _add_arrays(col("likelihoods"), declaration_log_probs), log_prior
                )
            ),
        )

        language = _most_likely_language("posterior", languages)
        confidence = coalesce_zero(array_max("posterior"))
        predictions = unpack_row(
            with_posterior,
            text_language=_most_likely_language("likelihoods", languages),
            language=language,
            confidence=F.round(confidence, 6),
            accepted=(language != UNDETERMINED) & (confidence >= min_confidence),
        )
        return materialize(predictions)


def _compute_host_priors(
    scored: DataFrame, languages: Sequence[str], smoothing: float, scratch: Scratch
) -> DataFrame:
    """Compute each host's ``host_votes`` and its ``domain_prior``, estimated from all other hosts."""
    host = col("host")
    vote_sum = _sum_votes(len(languages))
    suffix = when(host.contains("."), substring_index(host, ".", -1)).otherwise("")
    hierarchy_cols = {"domain": regexp_extract(host, _DOMAIN, 1), "suffix": suffix}
    hosts = scratch.store(
        scored.groupBy("host").agg(vote_sum).withColumns(hierarchy_cols)
    )
    with_domain_votes = hosts.join(
        aggregate_for_skew_join(hosts, "domain", vote_sum).toDF(
            "domain", "domain_votes"
        ),
        "domain",
    )
    with_suffix_votes = with_domain_votes.join(
        aggregate_for_skew_join(hosts, "suffix", vote_sum).toDF(
            "suffix", "suffix_votes"
        ),
        "suffix",
    )

    corpus_votes = lit(hosts.agg(vote_sum).first()["votes"])
    uniform_prior = array_repeat(lit(1 / len(languages)), len(languages))
    suffix_matches = [
        col("suffix").isin(SUFFIXES.get(language, "").split()) for language in languages
    ]
    seeded_votes = _add_arrays(
        col("suffix_votes"),
        array(*[is_match.cast("int") * 2 * smoothing for is_match in suffix_matches]),
    )
    prior = _smooth_vote_shares(
        corpus_votes, col("suffix_votes"), uniform_prior, smoothing
    )
    prior = _smooth_vote_shares(seeded_votes, col("domain_votes"), prior, smoothing)
    prior = _smooth_vote_shares(col("domain_votes"), col("votes"), prior, smoothing)
    return with_suffix_votes.select(
        "host", col("votes").alias("host_votes"), prior.alias("domain_prior")
    )


def _compute_declaration_likelihoods(
    scored: DataFrame, languages: Sequence[str], smoothing: float
) -> DataFrame:
    """Estimate log P(declared language | true language), with one row per declared language."""
    n = len(languages)
    observed_votes = dict(scored.groupBy("declared").agg(_sum_votes(n)).collect())
    prior = (
        _DECLARED_LANGUAGE_RELIABILITY * np.eye(n)
        + (1 - _DECLARED_LANGUAGE_RELIABILITY) / n
    )
    counts = smoothing * prior + [
        observed_votes.get(declared, [0.0] * n) for declared in languages
    ]
    log_probs = np.log(counts / counts.sum(axis=0)).tolist()
    records = [
        {"declared": declared, "of_declaration": row}
        for declared, row in zip(languages, log_probs)
    ]
    return literal_table(
        scored.sparkSession, records, "declared string, of_declaration array<double>"
    )


def _sum_votes(n_languages: int) -> Column:
    return array(
        *[coalesce_zero(F.sum(col("votes")[index])) for index in range(n_languages)]
    ).alias("votes")


def _smooth_vote_shares(
    votes: Column, excluded_votes: Column, parent_prior: Column, smoothing: float
) -> Column:
    """Return a level's vote shares after subtracting ``excluded_votes`` and smoothing towards ``parent_prior``."""
    remaining_votes = zip_with(
        votes,
        excluded_votes,
        lambda total, excluded: greatest(total - excluded, lit(0.0)),
    )
    return _normalise_weights(
        zip_with(remaining_votes, parent_prior, lambda count, p: count + smoothing * p)
    )


def _softmax(scores: Column) -> Column:
    def shift_and_exponentiate(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_value: transform(values, lambda value: exp(value - max_value)),
        )

    return _normalise_weights(let(scores, shift_and_exponentiate))


def _normalise_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            sum_expr, lambda total: transform(values, lambda value: value / total)
        )

    return let(weights, divide_by_sum)


def _add_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def _most_likely_language(scores_col: str, languages: Sequence[str]) -> Column:
    best_index = array_position(scores_col, array_max(scores_col)).cast("int") - 1
    return coalesce(get(lit(list(languages)), best_index), lit(UNDETERMINED))
