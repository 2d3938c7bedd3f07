"""Naive Bayes language identification over hashed byte 4-grams, trained on labelled documents."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, lower, pmod, xxhash64

from claimcast.llm.arrays import load_arrays, save_arrays
from claimcast.llm.frames import literal_table
from claimcast.session import ship_package
from claimcast.workspace import child

UNDETERMINED = "und"

# Together these limits cap the size of the broadcast model at 128 MB.
MAX_LANGUAGES = 255
_BUCKET_BITS = 17

# Weight of the uniform distribution mixed into each language, which caps the penalty for an unseen n-gram.
_UNIFORM_SMOOTHING_WEIGHT = 0.1

_NGRAM_BYTES = 4
_NGRAMS_PER_BATCH = 1 << 15
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability ratios relative to a uniform distribution, per n-gram bucket and language.

    The last language is always ``UNDETERMINED``, the uniform distribution itself. It scores highest
    when a text resembles none of the known languages.
    """

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, docs_per_language: int = 10_000, seed: int = 0
    ) -> "LanguageModel":
        """Train on the full text of about ``docs_per_language`` sampled rows per ``lang``.

        Rows with a null label, a null text or the undetermined label are ignored.
        """
        spark = labelled_df.sparkSession
        ship_package(spark)
        doc_counts_df = (
            labelled_df.filter(col("lang") != UNDETERMINED).groupBy("lang").count()
        )
        doc_counts = dict(sorted(doc_counts_df.take(MAX_LANGUAGES + 1)))
        if len(doc_counts) > MAX_LANGUAGES:
            raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages.")
        sampling_rates = [
            {"lang": lang, "index": index, "rate": docs_per_language / n_docs}
            for index, (lang, n_docs) in enumerate(doc_counts.items())
        ]
        uniform_draw = pmod(xxhash64("doc_id", lit(seed)), lit(2**40)) / 2**40
        candidates_df = labelled_df.select(
            "lang", "text", uniform_draw.alias("draw")
        ).join(
            broadcast(
                literal_table(
                    spark, sampling_rates, "lang string, index int, rate double"
                )
            ),
            "lang",
        )
        sample_df = candidates_df.filter(col("draw") < col("rate")).select(
            "index", _normalise_text(col("text"))
        )
        partial_counts_df = sample_df.mapInArrow(
            _count_ngrams, "index long, bucket long, n long"
        )
        totals = (
            partial_counts_df.groupBy("index", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )

        table = np.zeros((1 << _BUCKET_BITS, len(doc_counts) + 1), np.float32)
        table[totals["bucket"].to_numpy(), totals["index"].to_numpy()] = totals[
            "n"
        ].to_numpy()
        table[:, -1] = 1
        table *= (
            (1 - _UNIFORM_SMOOTHING_WEIGHT)
            * len(table)
            / np.maximum(table.sum(axis=0, dtype=np.float64), 1)
        )
        return cls(
            (*doc_counts, UNDETERMINED), np.log(table + _UNIFORM_SMOOTHING_WEIGHT)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model for language identification on unlabelled corpora."""
        save_arrays(spark, child(model_dir, "language_model.npz"), **vars(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        arrays = load_arrays(spark, child(model_dir, "language_model.npz"))
        return cls(tuple(arrays["languages"].tolist()), arrays["log_ratios"])

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return the full text's log-likelihood per language, up to a constant, or null if it has no letters.

        Each byte appears in four n-grams, so the sum is divided by four to avoid overcounting.
        """
        ship_package(spark)
        broadcast_ratios = spark.sparkContext.broadcast(self.log_ratios)

        def score_text(text: bytes | None) -> np.ndarray | None:
            batch_scores = [
                np.ones(len(buckets), np.float32)
                @ broadcast_ratios.value.take(buckets, axis=0)
                for buckets in _hash_ngrams(text)
            ]
            return (
                np.sum(batch_scores, axis=0, dtype=np.float64) / _NGRAM_BYTES
                if batch_scores
                else None
            )

        @arrow_udf("array<double>")
        def log_likelihoods_udf(texts: pa.Array) -> pa.Array:
            return pa.array(
                [score_text(text.as_py()) for text in texts], pa.list_(pa.float64())
            )

        return log_likelihoods_udf(_normalise_text(text))


def _normalise_text(text: Column) -> Column:
    return lower(text).cast("binary").alias("text")


def _hash_ngrams(text: bytes | None) -> Iterator[np.ndarray]:
    """Yield batches of hash buckets for the n-gram around each letter byte (one byte before, two after)."""
    padded = b" " + (text or b"").translate(_LETTERS_ONLY) + b"  "
    ngrams = np.ndarray(len(padded) - 3, "<u4", padded, strides=1)
    is_letter = np.frombuffer(padded, np.uint8)[1:-2] != ord(" ")
    for start in range(0, len(ngrams), _NGRAMS_PER_BATCH):
        batch_slice = slice(start, start + _NGRAMS_PER_BATCH)
        if is_letter[batch_slice].any():
            yield (ngrams[batch_slice] * np.uint32(0x9E3779B1))[
                is_letter[batch_slice]
            ] >> (32 - _BUCKET_BITS)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(lambda: np.zeros(1 << _BUCKET_BITS, np.int64))
    for batch in batches:
        for lang_index, text in zip(batch["index"].to_pylist(), batch["text"]):
            for ngram_buckets in _hash_ngrams(text.as_py()):
                np.add.at(counts_by_lang[lang_index], ngram_buckets, 1)
    for lang_index, counts in counts_by_lang.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "index": np.full(len(buckets), lang_index),
                "bucket": buckets,
                "n": counts[buckets],
            }
        )
