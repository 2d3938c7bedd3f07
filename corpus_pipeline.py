"""Pipeline from raw documents to token ids: identify languages, deduplicate, mix sources and tokenize.

Every stage takes ``(spark, docs, sf_dir)``. All but the last return the columns of ``documents`` and
drop any others. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, size

from claimcast.llm import jobs, language_id
from claimcast.llm.frames import document_key, hint_shuffle_hash
from claimcast.llm.language_model import LanguageModel
from claimcast.llm.line_dedup import MIN_BOILERPLATE_DOCUMENTS, remove_repeated_runs
from claimcast.llm.mixing import mix_documents
from claimcast.llm.near_duplicates import drop_near_duplicates
from claimcast.workspace import Scratch, materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter to documents with a recognised language, and set ``lang`` to the detected language.

    The model is trained on the labelled documents in ``sf_dir``. Rows are dropped if their text is null,
    has no letters, or matches no labelled language. A null label or source does not exclude a row, and
    duplicate rows get the same prediction.
    """
    model = LanguageModel.fit(jobs.read_table(spark, sf_dir, "documents"))
    keyed_df = docs.select(*COLUMNS, document_key("text", "source").alias("document"))
    evidence_df = keyed_df.select(
        "document", *language_id.extract_document_evidence(col("text"), col("source"))
    )
    accepted_df = language_id.identify_languages(evidence_df, model).filter("accepted")
    languages_df = accepted_df.groupBy("document").agg(F.min("language").alias("lang"))
    return (
        keyed_df.drop("lang")
        .join(hint_shuffle_hash(languages_df), "document")
        .select(COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate and duplicate runs of lines, and recompute ``n_chars``.

    Documents reduced to whitespace are dropped; those that were already null or blank are kept.
    """
    cleaned_df = remove_repeated_runs(
        docs.select(COLUMNS), min_documents=MIN_BOILERPLATE_DOCUMENTS
    )
    retained_df = cleaned_df.filter(
        (size("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return retained_df.withColumn("n_chars", length("text").cast("long")).select(
        COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group. Documents with no words are all kept."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, capping each at the average source size and dropping the excess.

    Documents with a null source are treated as one additional source.
    """
    return mix_documents(docs.select(COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids (null for null text) and verify that it round-trips."""
    return jobs.encode_and_verify(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output in the shared folder."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Scratch() as scratch:
        for _, stage in intermediate_stages:
            previous_df, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.release(previous_df)
        return materialize(final_stage(spark, docs, sf_dir))
