"""Secret scanning: broad patterns find candidates, and a random forest filters out false positives.

The forest is trained on manually labelled findings. Its features are a candidate's length, character
transitions and dictionary coverage, plus the tokens in its path and surrounding context.
Everything runs in the JVM, and a scan is a single pass over the texts without a shuffle.
"""

import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    inline,
    left,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from claimcast.functions.columns import coalesce_zero
from claimcast.llm.frames import (
    document_key,
    let,
    pack_row,
    hint_shuffle_hash,
    prefix_sums,
    unpack_row,
)
from claimcast.sources import sinks
from claimcast.workspace import Scratch, child, materialize

# Matches a quoted or unquoted value after = or :, or any long run of characters typical of keys.
CANDIDATE_PATTERN = (
    r"(?<![\w+/-])(?:"
    r"""(?<=[:=]["']|[:=] ["'])[^\s"']{8,}+(?=["'])"""
    r"""|(?<=[:=]|[:=] )(?!//)[^\s"'`;,&]{8,}"""
    r"""|[\w+/-]{16,}+(?:={1,2}+(?![\w"']))?)"""
)

# Common placeholder and identifier words, included in the dictionary alongside the learned words.
COMMON_WORDS = (
    "access",
    "account",
    "api",
    "auth",
    "change",
    "client",
    "config",
    "data",
    "default",
    "dummy",
    "env",
    "example",
    "fake",
    "file",
    "get",
    "here",
    "insert",
    "key",
    "name",
    "none",
    "null",
    "password",
    "placeholder",
    "private",
    "redacted",
    "replace",
    "request",
    "sample",
    "secret",
    "service",
    "set",
    "string",
    "test",
    "todo",
    "token",
    "user",
    "value",
    "your",
)

_FINDING_COLUMNS = ("value", "before", "after", "path")
_CONTEXT_CHARS = 48
_NEIGHBOURS = 3
_PREVIEW_CHARS = 4


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate secret: ``doc_id``, ``start``, ``value``, ``before``, ``after``, ``path``.

    ``start`` is a zero-based character offset, and ``path_col`` names the column with each text's source.
    Add a boolean ``is_secret`` column to use these rows as training data for ``SecretFilter.fit``.
    """
    values, gaps = col("values"), col("gaps")

    def build_candidates(end_offsets: Column) -> Column:
        def build_candidate(value: Column, index: Column) -> Column:
            preceding_text = concat_ws("", get(values, index - 1), gaps[index])
            return struct(
                (end_offsets[index] - F.length(value)).cast("long").alias("start"),
                value.alias("value"),
                right(preceding_text, lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        return transform(values, build_candidate)

    matches_df = docs.filter(col("text").rlike(CANDIDATE_PATTERN)).select(
        "doc_id",
        col(path_col).alias("path"),
        regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0).alias("values"),
        split("text", CANDIDATE_PATTERN).alias("gaps"),
    )
    end_offsets = prefix_sums(
        transform(values, lambda value, index: F.length(gaps[index]) + F.length(value))
    )
    return matches_df.select(
        "doc_id", inline(let(end_offsets, build_candidates)), "path"
    )


@dataclass(frozen=True)
class SecretFilter:
    """A trained random forest and the dictionary used for its coverage feature."""

    dictionary: tuple[str, ...]
    model: PipelineModel

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        findings_per_class: int = 100_000,
        dictionary_words: int = 1000,
        seed: int = 0,
    ) -> "SecretFilter":
        """Train on a stratified sample of about ``findings_per_class`` findings from each class.

        Findings without a label or a value are dropped, and both classes must be present. The ``dictionary_words``
        most frequent context words are added to the dictionary so that it covers the corpus's languages.
        """
        valid_df = labelled_df.filter(
            col("is_secret").isNotNull() & (col("value") != "")
        ).select(*_FINDING_COLUMNS, "is_secret")
        with Scratch() as scratch:
            valid_df = scratch.store(valid_df)
            class_counts = dict(valid_df.groupBy("is_secret").count().collect())
            if len(class_counts) < 2:
                raise ValueError("Training needs both true and false findings.")
            class_count = when(col("is_secret"), class_counts[True]).otherwise(
                class_counts[False]
            )
            sample_df = valid_df.filter(
                pmod(xxhash64(*_FINDING_COLUMNS, lit(seed)), class_count)
                < findings_per_class
            )
            # Write a single sorted file so the forest's random sampling is independent of input partitioning.
            sample_df = scratch.store(
                sample_df.repartition(1).sortWithinPartitions(*_FINDING_COLUMNS)
            )

            words_df = sample_df.select(
                explode(_tokenize(concat_ws(" ", "before", "after"))).alias("word")
            )
            counts_df = words_df.filter(F.length("word") >= 3).groupBy("word").count()
            top_words = [
                row["word"]
                for row in counts_df.orderBy(desc("count"), "word").take(
                    dictionary_words
                )
            ]
            dictionary = tuple(
                sorted({*COMMON_WORDS, *top_words}, key=lambda word: (-len(word), word))
            )

            stages = [
                CountVectorizer(
                    inputCol="terms", outputCol="context", vocabSize=128, binary=True
                ),
                VectorAssembler(
                    inputCols=[*_build_numeric_features(dictionary), "context"],
                    outputCol="features",
                ),
                RandomForestClassifier(
                    numTrees=40,
                    maxDepth=12,
                    featureSubsetStrategy="onethird",
                    seed=seed,
                ),
            ]
            train_df = _with_features(sample_df, dictionary).withColumn(
                "label", col("is_secret").cast("double")
            )
            # Copy the model to drop its training summary, which references the sample and the session.
            return cls(dictionary, Pipeline(stages=stages).fit(train_df).copy())

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its dictionary to a new folder."""
        self.model.save(child(folder, "forest"))
        sinks.write_json_document(
            spark, {"words": self.dictionary}, folder, "dictionary.json"
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SecretFilter":
        words = sinks.read_json_document(spark, folder, "dictionary.json")["words"]
        return cls(tuple(words), PipelineModel.load(child(folder, "forest")))

    def judge(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Classify candidates, adding ``score`` (the predicted probability of a real secret) and ``is_secret``."""
        predictions_df = self.model.transform(
            _with_features(
                findings.select("doc_id", "start", *_FINDING_COLUMNS), self.dictionary
            )
        )
        score = F.round(vector_to_array("probability")[1], 6)
        prediction_cols = [
            score.alias("score"),
            (score >= threshold).alias("is_secret"),
        ]
        return predictions_df.select(
            "doc_id", "start", *_FINDING_COLUMNS, *prediction_cols
        )


def scan_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Report every candidate as ``doc_id``, ``start``, ``length``, ``preview``, ``score`` and ``is_secret``.

    The report exposes only a value's first characters. Null and empty texts have no candidates, and a null
    path is treated as empty. Null ids and duplicate rows are scanned normally. Other columns are ignored.
    """
    scored_df = secret_filter.judge(find_candidates(docs, path_col), threshold)
    preview_cols = [
        F.length("value").cast("long").alias("length"),
        left("value", lit(_PREVIEW_CHARS)).alias("preview"),
    ]
    return scored_df.select("doc_id", "start", *preview_cols, "score", "is_secret")


def redact_secrets(
    docs: DataFrame,
    secret_filter: SecretFilter,
    path_col: str = "source",
    threshold: float = 0.5,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret in ``text`` with ``marker`` and add ``n_secrets``, keeping every row.

    All other text is preserved, including rejected candidates, and a null text stays null. Null ids and duplicate
    rows are processed normally. Other columns pass through unless an output column has the same name.
    """
    doc_key = document_key("text", path_col)
    text = col("row.text")
    secret_flags = col("verdicts")
    findings_df = scan_secrets(
        docs.withColumn("doc_id", doc_key), secret_filter, path_col, threshold
    )
    ordered_flags = sort_array(collect_set(struct("start", "is_secret")))[
        "is_secret"
    ].alias("verdicts")
    flags_df = findings_df.groupBy(col("doc_id").alias("document")).agg(ordered_flags)
    flagged_docs_df = materialize(flags_df.filter(array_contains(secret_flags, True)))

    def redact_text(values: Column) -> Column:
        replacements = zip_with(
            values,
            secret_flags,
            lambda value, is_secret: when(is_secret, marker).otherwise(value),
        )
        return array_join(
            zip_with(
                split(text, CANDIDATE_PATTERN),
                replacements,
                lambda a, b: concat_ws("", a, b),
            ),
            "",
        )

    return unpack_row(
        pack_row(docs, document=doc_key).join(
            hint_shuffle_hash(flagged_docs_df), "document", "left"
        ),
        text=when(secret_flags.isNull(), text).otherwise(
            redact_text(regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0))
        ),
        n_secrets=coalesce_zero(array_size(array_remove(secret_flags, False))),
    )


def _tokenize(text: Column) -> Column:
    """Tokenize text into lowercase words, splitting camelCase and snake_case identifiers."""
    spaced = regexp_replace(coalesce(text, lit("")), r"(?<=\p{Ll})(?=\p{Lu})", " ")
    return regexp_extract_all(lower(spaced), lit(r"\p{L}+"), 0)


def _build_numeric_features(dictionary: tuple[str, ...]) -> dict[str, Column]:
    value, length = col("value"), F.length("value")

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    unmatched_chars = regexp_replace(
        lower(value), "|".join(map(re.escape, dictionary)), ""
    )
    return {
        "length": length,
        "class_changes": match_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        "case_changes": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_changes": match_rate("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        "consonant_pairs": match_rate("(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"),
        "doubled": match_rate(r"(.)(?=\1)"),
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "coverage": 1 - F.length(unmatched_chars) / length,
        "assigned": coalesce(col("before").rlike(r"""[:=] ?["']?\z"""), lit(False)),
    }


def _with_features(findings: DataFrame, dictionary: tuple[str, ...]) -> DataFrame:
    def add_prefix(prefix: str, words: Column) -> Column:
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    terms = concat(
        add_prefix("begins", array(left("value", lit(_PREVIEW_CHARS)))),
        add_prefix(
            "before", F.slice(reverse(_tokenize(col("before"))), 1, _NEIGHBOURS)
        ),
        add_prefix("after", F.slice(_tokenize(col("after")), 1, _NEIGHBOURS)),
        add_prefix("path", _tokenize(col("path"))),
    )
    return findings.withColumns(_build_numeric_features(dictionary) | {"terms": terms})
