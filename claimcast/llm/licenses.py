"""Licence detection with a positional index of rare words. Uses only Spark SQL functions.

A single pass over the texts records the positions and document frequencies of all template words.
Each template is indexed by its highest-IDF words and its key phrases, along with their offsets.
The words in each file are then joined to this index. Hits on the same template that imply a similar
start (position minus offset) form a candidate, which is a match if it contains every key phrase
and enough of the template's IDF weight. Only the hits are shuffled, never the texts.
"""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from claimcast.llm.frames import let, literal_table, lower_ascii
from claimcast.llm.license_templates import TEMPLATES, Template
from claimcast.workspace import Scratch, materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Alignment tolerance: allow one inserted or deleted word per this many template words.
_WORDS_PER_SHIFT = 5
_POSTING_SCHEMA = (
    "template int, label string, slack int, n_keys int, offset int, word string, phrase string, "
    "weight double, is_key boolean"
)


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    n_rare_words: int = 12,
    min_score: float = 0.7,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (sorted by position) for each row of ``docs_df``.

    Each match has a ``start`` (0-based word position of its first key phrase), a ``template`` index,
    a ``label`` and a ``score``: the matched fraction of the weight of the template's key phrases and
    its ``n_rare_words`` rarest other words. Words are runs of digits, ASCII letters and non-ASCII
    characters. Null text is treated as empty. Null ids and duplicate rows are scanned normally, and
    other columns are ignored.
    """
    spark = docs_df.sparkSession
    template_freqs = Counter(
        word for template in templates for word in set(_tokenize(template.text))
    )
    with Scratch() as scratch:
        tokenized_df = docs_df.select(
            "doc_id",
            _extract_license_words(col("text"), list(template_freqs)).alias("noted"),
        )
        files_df = scratch.store(
            tokenized_df.select(
                monotonically_increasing_id().alias("file"), "doc_id", "noted.*"
            )
        )

        file_words_df = files_df.select(
            explode(array_distinct("uses.word")).alias("word")
        )
        doc_freqs = template_freqs + Counter(
            dict(file_words_df.groupBy("word").count().collect())
        )
        n_texts = files_df.count() + len(templates)
        idf = {
            word: math.log((n_texts + 1) / doc_freq)
            for word, doc_freq in doc_freqs.items()
        }
        postings = [
            {"template": template_index} | posting
            for template_index, template in enumerate(templates)
            for posting in _build_postings(template, idf, n_rare_words)
        ]

        hits_df = _find_indexed_occurrences(files_df, postings).join(
            broadcast(literal_table(spark, postings, _POSTING_SCHEMA)), "word"
        )
        matches_df = _aggregate_template_matches(
            hits_df.filter(col("wording").startswith(col("phrase"))), min_score
        )
        scanned_df = files_df.select("file", "doc_id", "n_words").join(
            matches_df, "file", "left"
        )
        return materialize(
            scanned_df.select(
                "doc_id", "n_words", coalesce("matches", array()).alias("matches")
            )
        )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _extract_license_words(text: Column, vocabulary: Sequence[str]) -> Column:
    """Return a struct of ``n_words`` and ``uses``, the (position, word) occurrences of vocabulary words."""

    def to_occurrence(word: Column, position: Column) -> Column:
        return when(
            word.isin(vocabulary),
            struct(position.alias("position"), word.alias("word")),
        )

    def index_words(words: Column) -> Column:
        occurrences = array_compact(transform(words, to_occurrence))
        return struct(
            size(words).cast("long").alias("n_words"), occurrences.alias("uses")
        )

    return let(
        regexp_extract_all(lower_ascii(coalesce(text, lit(""))), lit(WORD_PATTERN), 0),
        index_words,
    )


def _build_postings(
    template: Template, idf: Mapping[str, float], n_rare_words: int
) -> list[dict]:
    """Build postings for a template's key phrases and rarest other words, with weights that sum to 1."""
    words, key_phrases = _tokenize(template.text), {}
    for phrase in map(_tokenize, template.key_phrases or [template.text]):
        offsets = [
            i
            for i in range(len(words))
            if phrase and words[i : i + len(phrase)] == phrase
        ]
        if not offsets:
            raise ValueError(
                f"A key phrase of a template for {template.label} is not in its text."
            )
        key_phrases[offsets[0]] = phrase
    key_phrase_words = {word for phrase in key_phrases.values() for word in phrase}
    other_words = sorted(
        set(words) - key_phrase_words, key=lambda word: (-idf[word], word)
    )
    phrases = key_phrases | {
        words.index(word): [word] for word in other_words[:n_rare_words]
    }
    total_idf = sum(idf[word] for phrase in phrases.values() for word in phrase)
    slack = len(words) // _WORDS_PER_SHIFT if len(phrases) > 1 else 0
    return [
        {
            "label": template.label,
            "slack": slack,
            "n_keys": len(key_phrases),
            "offset": offset,
            "word": phrase[0],
        }
        | {
            "phrase": " ".join(phrase) + " ",
            "weight": sum(map(idf.get, phrase)) / total_idf,
            "is_key": offset in key_phrases,
        }
        for offset, phrase in phrases.items()
    ]


def _find_indexed_occurrences(
    files_df: DataFrame, postings: Sequence[dict]
) -> DataFrame:
    """Return each indexed word occurrence with its ``wording``, the consecutive licence words starting there."""
    indexed_words = sorted({posting["word"] for posting in postings})
    max_phrase_words = max(
        (posting["phrase"].count(" ") for posting in postings), default=1
    )

    def add_wording(occurrence: Column, index: Column) -> Column:
        lookahead = F.slice("uses", index + 1, max_phrase_words)
        consecutive = F.filter(
            lookahead, lambda x, i: x["position"] == occurrence["position"] + i
        )
        wording = concat(array_join(consecutive["word"], " "), lit(" "))
        return when(
            occurrence["word"].isin(indexed_words),
            occurrence.withField("wording", wording),
        )

    return files_df.select(
        "file", inline(array_compact(transform("uses", add_wording)))
    )


def _aggregate_template_matches(hits_df: DataFrame, min_score: float) -> DataFrame:
    """Group hits by implied template start and keep groups that have all key phrases and reach ``min_score``."""
    band = floor((col("position") - col("offset")) / (col("slack") + 1))
    # Assign hits to two adjacent bands so that a band boundary does not split nearby hits.
    bands = sequence(band, band + (col("slack") > 0).cast("int"))
    banded_df = hits_df.repartition("file").withColumn("band", explode(bands))
    group_cols = ["file", "template", "label", "n_keys", "band"]
    deduped_df = banded_df.groupBy(*group_cols, "offset", "weight", "is_key").agg(
        F.min("position").alias("position")
    )
    candidates_df = deduped_df.groupBy(*group_cols).agg(
        F.round(F.sum("weight"), 6).alias("score"),
        count_if("is_key").alias("keys_found"),
        F.min(when(col("is_key"), col("position"))).cast("long").alias("start"),
    )
    verified_df = candidates_df.filter(
        (col("keys_found") == col("n_keys")) & (col("score") >= min_score)
    )
    best_matches_df = verified_df.groupBy("file", "start", "template", "label").agg(
        F.max("score").alias("score")
    )
    match = struct("start", "template", "label", "score")
    return best_matches_df.groupBy("file").agg(
        sort_array(collect_list(match)).alias("matches")
    )
