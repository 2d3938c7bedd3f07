"""Jobs that apply the corpus operators, with production settings, to the tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding), each a Parquet file or directory named ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    length,
    lit,
    size,
    sort_array,
)

from claimcast import workspace
from claimcast.llm import (
    language_id,
    licenses,
    line_dedup,
    mixing,
    near_duplicates,
    secret_scan,
    urls,
)
from claimcast.llm.exact_search import exact_top_k
from claimcast.llm.language_model import LanguageModel
from claimcast.llm.license_templates import PLAIN_NAMES, TEMPLATES
from claimcast.llm.multi_index import MultiIndex
from claimcast.llm.piece_vocabulary import PieceVocabulary
from claimcast.llm.sentence_pieces import PieceCodec

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(workspace.child(data_dir, f"{table_name}.parquet"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag one to keep per cluster.

    Two documents match if their five-word shingles have a Jaccard similarity of at least 0.75.
    """
    return near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate and previously seen runs of 3 lines or 200 characters from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = line_dedup.remove_repeated_runs(
        docs, min_documents=line_dedup.MIN_BOILERPLATE_DOCUMENTS
    )
    return deduplicated.select(
        "doc_id", size("removed_lines").alias("n_removed"), "removed_lines", "text"
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interleave blocks from all sources, capping each source's weight at the average."""
    return mixing.schedule_blocks(read_table(spark, data_dir, "documents"))


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and verify that they decode to the original text."""
    return encode_and_verify(read_table(spark, data_dir, "documents"), model_path)


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode documents, returning ``doc_id``, ``n_tokens`` (0 for null text), ``round_trip`` and ``token_ids``."""
    codec = PieceCodec(docs.sparkSession, PieceVocabulary.load(model_path))
    n_tokens = coalesce(array_size("token_ids"), lit(0)).cast("long").alias("n_tokens")
    return codec.encode(docs, verify=True).select(
        "doc_id", n_tokens, "round_trip", "token_ids"
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page; each row has a ``doc_id`` or a ``page_id``.

    The text model is trained on the documents' ``lang`` labels.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    evidence = docs.select(
        "doc_id", *language_id.extract_document_evidence(col("text"), col("source"))
    ).unionByName(
        pages.select(
            "page_id", *language_id.extract_page_evidence(col("url"), col("html"))
        ),
        allowMissingColumns=True,
    )
    predictions = language_id.identify_languages(evidence, LanguageModel.fit(docs))
    prediction_cols = ["language", "confidence", "accepted"]
    return predictions.select(
        "doc_id", "page_id", *prediction_cols, "text_language", "declared", "host"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the built-in rules, falling back to keyword matching."""
    return urls.classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def approximate_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each embedding whose id is a multiple of ``query_every``.

    The search depth is calibrated to a target recall of 0.95; ``sample_recall`` is the measured recall.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(col("vec_id") % query_every == 0)
    index = MultiIndex.build(embeddings)
    calibration = index.calibrate(queries, k)
    return index.search(queries, k, calibration.depth).withColumn(
        "sample_recall", lit(calibration.recall)
    )


def exact_neighbours(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` matches by integer inner product for each id that is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return exact_top_k(
        embeddings, embeddings.filter(col("vec_id") % query_every == 0), k
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise licence matches per document: plain-name matches, all matched labels and the highest score."""

    def format_labels(match_array: Column) -> Column:
        return array_join(sort_array(array_distinct(match_array["label"])), ",")

    matches = col("matches")
    name_matches = F.filter(
        matches,
        lambda match: match["template"].isin([*map(TEMPLATES.index, PLAIN_NAMES)]),
    )
    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def secret_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unredacted candidate secrets with their surrounding context, for manual labelling."""
    return secret_scan.find_candidates(read_table(spark, data_dir, "documents"))


def redacted_documents(
    spark: SparkSession, data_dir: str, findings_path: str
) -> DataFrame:
    """Replace the secrets in each document with a redaction marker, and count them in ``n_secrets``.

    ``findings_path`` is a Parquet table of rows from ``secret_candidates`` with a boolean ``is_secret``.
    """
    secret_filter = secret_scan.SecretFilter.fit(spark.read.parquet(findings_path))
    redacted = secret_scan.redact_secrets(
        read_table(spark, data_dir, "documents"), secret_filter
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def secret_report(
    spark: SparkSession, data_dir: str, labelled_findings: DataFrame
) -> DataFrame:
    """Classify each candidate secret in the documents using a random forest trained on ``labelled_findings``."""
    secret_filter = secret_scan.SecretFilter.fit(labelled_findings)
    return secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), secret_filter
    )
