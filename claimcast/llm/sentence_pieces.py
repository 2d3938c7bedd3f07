"""SentencePiece encoding and decoding that distributes very large documents across the cluster.

Encoding is a best-path search in the max-plus semiring. A text that fits in one chunk is encoded without
a shuffle. Longer texts are split into chunks whose transfer matrices are computed in separate tasks. Only
these small matrices are combined to resolve the boundary states; each chunk is then backtracked independently.
Token ids match the SentencePiece library regardless of chunk boundaries.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    replace,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from claimcast.llm.frames import null_safe_hash, document_key, array_indices, let
from claimcast.llm.piece_lattice import (
    SENTINEL,
    decode_ids,
    encode_texts,
    slice_by_size,
)
from claimcast.llm.piece_scan import ChunkBatch, resolve_boundary_states
from claimcast.llm.piece_vocabulary import SPACE_MARK, PieceVocabulary
from claimcast.session import ship_package
from claimcast.workspace import materialize

# Limits on how much a task processes at once, regardless of the input batch size.
_TEXT_BYTES = 1 << 22
_CHUNK_BYTES = 1 << 19
_DECODED_IDS = 1 << 18

_LONGEST_CHARACTER = 4
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_STATES_TYPE = pa.list_(pa.int64())
_TRANSFER_TYPE = pa.struct(
    [
        ("entries", _STATES_TYPE),
        ("exits", _STATES_TYPE),
        ("scores", pa.list_(pa.float64())),
    ]
)


class PieceCodec:
    """Encoder and decoder for one vocabulary; ``chunk_bytes`` controls task size without affecting results."""

    def __init__(
        self,
        spark: SparkSession,
        vocabulary: PieceVocabulary,
        chunk_bytes: int = 1 << 15,
    ):
        self._margin = int(vocabulary.lengths.max()) + _LONGEST_CHARACTER
        if chunk_bytes < 2 * self._margin:
            raise ValueError(
                f"chunk_bytes must be at least {2 * self._margin} for this vocabulary."
            )
        ship_package(spark)
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)
        self._prefix = vocabulary.prefix
        self._chunk_bytes = chunk_bytes

    def encode(self, docs: DataFrame, verify: bool = False) -> DataFrame:
        """Return ``doc_id`` and ``token_ids`` for each row of ``docs``.

        With ``verify``, the ids are also decoded, and ``round_trip`` indicates whether the result matches the text.
        A null text yields null and an empty text an empty array. No BOS or EOS tokens are added. Null document ids
        and duplicate rows are encoded normally, and other columns are ignored.
        """
        normalized = concat(
            lit(self._prefix), replace("text", lit(SPACE_MARK), lit(" "))
        )
        text = (
            when(col("text") == "", "")
            .otherwise(normalized)
            .cast("binary")
            .alias("text")
        )
        is_large = coalesce(octet_length("text") > self._chunk_bytes, lit(False))
        small_df, large_df = (
            docs.filter(condition).select(document_key("text").alias("document"), text)
            for condition in (~is_large, is_large)
        )
        small_df = self._encode_whole(small_df, verify)
        large_df = self._encode_in_chunks(large_df)
        if not verify:
            return small_df.union(large_df).select("document.doc_id", "token_ids")
        decoded_df = small_df.union(
            large_df.withColumn("bytes", self._bytes_of(col("token_ids")))
        )
        round_trip = null_safe_hash(self._as_text(col("bytes"))) == col(
            "document.digest"
        )
        return decoded_df.select(
            "document.doc_id", "token_ids", round_trip.alias("round_trip")
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids; the result matches the original text unless it contained ``SPACE_MARK``.

        Null stays null. Control ids are skipped, null and out-of-vocabulary ids decode to the unknown marker,
        and invalid UTF-8 bytes decode to the replacement character.
        """
        return self._as_text(self._bytes_of(token_ids))

    def _bytes_of(self, token_ids: Column) -> Column:
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decode_to_bytes(id_lists: pa.Array) -> pa.Array:
            return _decode_in_batches(vocabulary.value, id_lists)

        return decode_to_bytes(token_ids)

    def _as_text(self, decoded_bytes: Column) -> Column:
        text = make_valid_utf8(decoded_bytes.cast("string"))
        return when(
            text.startswith(self._prefix), substr(text, lit(len(self._prefix) + 1))
        ).otherwise(text)

    def _encode_whole(self, texts: DataFrame, include_decoded: bool) -> DataFrame:
        """Encode texts without chunking, optionally decoding in the same step to avoid a second Python worker per task."""
        vocabulary = self._vocabulary

        def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            ids = encode_texts(vocabulary.value, batch["text"])
            return (
                [ids, _decode_in_batches(vocabulary.value, ids)]
                if include_decoded
                else [ids]
            )

        return _map_last_column(
            texts,
            (
                "token_ids array<int>, bytes binary"
                if include_decoded
                else "token_ids array<int>"
            ),
            encode_batch,
            lambda batch: slice_by_size(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), _TEXT_BYTES
            ),
        )

    def _encode_in_chunks(self, texts: DataFrame) -> DataFrame:
        vocabulary = self._vocabulary

        def get_slices(chunks: pa.Array) -> list[slice]:
            return slice_by_size(
                pc.binary_length(chunks.field("window")).to_numpy(), _CHUNK_BYTES
            )

        @arrow_udf("entries array<long>, exits array<long>, scores array<double>")
        def compute_transfers(chunks: pa.Array) -> pa.Array:
            batches = (
                ChunkBatch(vocabulary.value, chunks[row_slice])
                for row_slice in get_slices(chunks)
            )
            return pa.array(
                [matrix for batch in batches for matrix in batch.transfer_matrices()],
                _TRANSFER_TYPE,
            )

        @arrow_udf("array<long>")
        def resolve_states(documents: pa.Array) -> pa.Array:
            return pa.array(
                [resolve_boundary_states(transfers.as_py()) for transfers in documents],
                _STATES_TYPE,
            )

        def backtrack(batch: pa.RecordBatch) -> list[pa.Array]:
            states = batch["entry"].to_numpy(), batch["exit"].to_numpy()
            return [
                pa.array(
                    ChunkBatch(vocabulary.value, batch["chunk"]).trace_back(*states),
                    _TOKEN_IDS_TYPE,
                )
            ]

        # The shuffle that counts duplicate rows also distributes the chunks across tasks.
        exploded_df = texts.select(
            "document", posexplode(self._chunks(col("text"))).alias("index", "chunk")
        )
        deduplicated_df = exploded_df.groupBy("document", "index", "chunk").agg(
            count("*").cast("int").alias("copies")
        )
        chunks_df = materialize(
            deduplicated_df.withColumn("transfer", compute_transfers("chunk"))
        )

        paths_df = chunks_df.groupBy("document").agg(
            resolve_states(_collect_in_chunk_order("transfer")).alias("states")
        )
        states = col("states")
        boundary_states = transform(
            array_indices(F.slice(states, 2, F.size(states))),
            lambda index: struct(
                index.alias("index"),
                states[index].alias("entry"),
                states[index + 1].alias("exit"),
            ),
        )
        chunk_states_df = chunks_df.join(
            paths_df.select("document", inline(boundary_states)), ["document", "index"]
        )
        chunk_tokens_df = _map_last_column(
            chunk_states_df.select(
                "document", "index", "copies", "entry", "exit", "chunk"
            ),
            "ids array<int>",
            backtrack,
            lambda batch: get_slices(batch["chunk"]),
        )
        doc_tokens_df = chunk_tokens_df.groupBy("document", "copies").agg(
            flatten(_collect_in_chunk_order("ids")).alias("ids")
        )
        ids_without_sentinel = F.slice("ids", 1, F.size("ids") - 1)
        return doc_tokens_df.select(
            "document",
            explode(array_repeat(ids_without_sentinel, col("copies"))).alias(
                "token_ids"
            ),
        )

    def _chunks(self, text: Column) -> Column:
        """Pad a text with a sentinel at each end and split it into evenly sized chunks with overlapping margins."""

        def split_into_chunks(padded_text: Column) -> Column:
            size = length(padded_text).cast("long") - 1
            n_chunks = ceil(size / self._chunk_bytes)

            def build_chunk(index: Column) -> Column:
                begin, end = (
                    1 + floor(boundary * size / n_chunks)
                    for boundary in (index, index + 1)
                )
                offset = greatest(begin - self._margin, lit(0))
                window = substring(
                    padded_text,
                    (offset + 1).cast("int"),
                    (end + self._margin - offset).cast("int"),
                )
                return struct(
                    window.alias("window"),
                    (begin - offset).alias("begin"),
                    (end - offset).alias("end"),
                )

            return transform(sequence(lit(0), n_chunks - 1), build_chunk)

        return let(concat(lit(SENTINEL), text, lit(SENTINEL)), split_into_chunks)


def _collect_in_chunk_order(col_name: str) -> Column:
    """Aggregate a column over a document's chunks into an array ordered by chunk index."""
    return sort_array(collect_list(struct("index", col_name)))[col_name]


def _decode_in_batches(vocabulary: PieceVocabulary, id_lists: pa.Array) -> pa.Array:
    slices = slice_by_size(
        id_lists.value_lengths().fill_null(0).to_numpy(), _DECODED_IDS
    )
    return pa.concat_arrays(
        [
            decode_ids(vocabulary, id_lists[row_slice]).cast("binary")
            for row_slice in slices
        ]
    )


def _map_last_column(
    df: DataFrame,
    fields_ddl: str,
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    get_slices: Callable[[pa.RecordBatch], list[slice]],
) -> DataFrame:
    """Replace the last column with those in ``fields_ddl``, computing and yielding one batch slice at a time."""
    schema = StructType([*df.schema.fields[:-1], *StructType.fromDDL(fields_ddl)])

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in get_slices(batch):
                yield pa.record_batch(
                    [*batch[row_slice].columns[:-1], *compute(batch[row_slice])],
                    names=schema.names,
                )

    return df.mapInArrow(map_batches, schema)
