import os
import random
from functools import cache

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from claimcast.llm import jobs
from claimcast.llm.piece_lattice import encode_texts
from claimcast.llm.piece_vocabulary import PieceVocabulary
from claimcast.llm.sentence_pieces import PieceCodec
from tests.llm.support import (
    make_arrow_table,
    make_corpus_df,
    sort_rows,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.load()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def test_encoded_documents_match_sentencepiece_and_round_trip(
    spark, medium_dir, library
):
    texts = collect_sorted_rows(
        jobs.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(ids := library.encode(text)), True, ids) for doc_id, text in texts
    ]
    assert collect_sorted_rows(jobs.encoded_documents(spark, medium_dir)) == expected


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text(min_size=1) | st.text("  aabt=-*\r\n;é中", min_size=1),
        min_size=1,
        max_size=20,
    )
)
def test_lattice_encoding_matches_sentencepiece(vocabulary, library, texts):
    prefixed_texts = pa.array([f" {text.replace('▁', ' ')}".encode() for text in texts])
    assert encode_texts(vocabulary, prefixed_texts).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("chunk_bytes", [64, 257])
def test_encoding_is_independent_of_chunk_boundaries(
    spark, vocabulary, library, chunk_bytes
):
    rng = random.Random(chunk_bytes)
    parts = [
        "the",
        " ",
        "  ",
        "international",
        "ization",
        "=",
        "\n",
        "é",
        "😀",
        "中文",
        "\x00",
        "<s>",
        "стро",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(40)]
    texts += [
        "",
        " ",
        "a" * 3001,
        " " * 1500 + "x",
        "=" * 999,
        "ab" * 700,
        "😀" * 300,
        "long text " * 5000,
    ]
    rows = [
        *enumerate(texts),
        (None, texts[-2]),
        (0, texts[-3]),
        (0, texts[-3]),
        (99, None),
    ]
    codec = PieceCodec(spark, vocabulary, chunk_bytes)
    encoded = codec.encode(make_corpus_df(spark, "documents", rows)).withColumn(
        "text", codec.decode(col("token_ids"))
    )
    expected = [
        (doc_id, text, None if text is None else library.encode(text))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(encoded, "doc_id", "text", "token_ids") == sort_rows(
        expected
    )


def test_unigram_encoding_selects_highest_scoring_segmentation(spark):
    rng = random.Random(0)
    pieces = ["a", "b", "aa", "ab", "ba", "bb", "aab", "bab", "abba", "aaaaa", "babab"]
    scores = [-rng.uniform(1, 3) for _ in pieces] + [-50.0] * 257
    byte_ids = range(len(pieces), len(pieces) + 256)
    unigram = PieceVocabulary(
        {p: n for n, p in enumerate(pieces)},
        scores,
        byte_ids,
        len(scores) - 1,
        False,
        prefix="",
    )

    @cache
    def best_score(text: str) -> float:
        matching_ids = [n for n, piece in enumerate(pieces) if text.startswith(piece)]
        return max(
            (scores[n] + best_score(text[len(pieces[n]) :]) for n in matching_ids),
            default=0.0,
        )

    texts = ["".join(rng.choices("ab", k=size)) for size in (1, 9, 21, 60, 99, 150)]
    encoded = PieceCodec(spark, unigram, chunk_bytes=20).encode(
        make_corpus_df(spark, "documents", enumerate(texts))
    )
    for text, (_, ids) in zip(
        texts, collect_sorted_rows(encoded, "doc_id", "token_ids"), strict=True
    ):
        assert "".join(pieces[n] for n in ids) == text
        assert sum(scores[n] for n in ids) == pytest.approx(best_score(text))


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None],
        [*hello_ids, 99_999],
        [*hello_ids, lead_byte_id],
    ]
    df = spark.createDataFrame(
        make_arrow_table("ids array<int>", [(ids,) for ids in id_sequences])
    )
    decoded = df.select(PieceCodec(spark, vocabulary).decode(col("ids"))).collect()
    assert [text for text, in decoded] == [
        None,
        "",
        "hello",
        "hello ⁇ ",
        "hello ⁇ ",
        "hello�",
    ]
