import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, spark_partition_id

from claimcast.llm import jobs, jobs_sql
from claimcast.llm.components import connected_components
from claimcast.llm.minhash import MinHash
from claimcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from claimcast.workspace import Scratch
from tests.llm.support import (
    make_arrow_table,
    make_corpus_df,
    collect_sorted_rows,
    run_sql,
    random_words,
    write_tables,
)
from tests.support import assert_same_rows


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = random_words(rng, 1)[0]
    return edited


def test_groups_match_brute_force_on_realistic_documents(spark, medium_dir):
    expected = run_sql(jobs_sql.NEAR_DUPLICATE_GROUPS, medium_dir)
    assert_same_rows(jobs.near_duplicate_groups(spark, medium_dir), expected)


def test_finds_all_matches_in_oversized_buckets(spark, tmp_path):
    rng = random.Random(1)
    original = random_words(rng, 120)
    chain = [random_words(rng, 100)]
    boundary_case = random_words(rng, 104)
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    variants = [
        apply_random_edits(rng, original, rng.randint(0, 6)) for _ in range(150)
    ]
    texts = [
        " ".join(words)
        for words in (
            *variants,
            *chain,
            boundary_case,
            boundary_case[:79],
            boundary_case[:59],
            original * 300,
        )
    ]
    texts += [
        None,
        "",
        " \t\n",
        "",
        "One two",
        "ONE\ttwo ",
        "one two three",
        "É a",
        "é a",
        "a b",
        "a b",
    ]
    rng.shuffle(texts)
    data_dir = write_tables(tmp_path, documents=enumerate(texts, -5))
    groups_df = near_duplicate_groups(
        jobs.read_table(spark, data_dir, "documents"), tile_rows=16
    )
    assert_same_rows(groups_df, run_sql(jobs_sql.NEAR_DUPLICATE_GROUPS, data_dir))


def test_finds_match_between_non_leader_bucket_members(spark):
    # With a single one-row band, all texts containing the minimum-hash shingle share a bucket. The bucket
    # leader is the document with only that shingle, which is not a near duplicate of either long text.
    words = random_words(random.Random(2), 60)
    single_shingle_rows = [
        (start, " ".join(words[start : start + 5])) for start in range(56)
    ]
    docs_df = make_corpus_df(
        spark,
        "documents",
        [*single_shingle_rows, (100, " ".join(words)), (101, " ".join(words[:-1]))],
    )
    groups_df = near_duplicate_groups(docs_df, MinHash(bands=1, rows_per_band=1))
    assert collect_sorted_rows(groups_df.filter(~col("kept"))) == [
        (101, 55, 100, False)
    ]


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c"),
        (3, "a b c"),
        (3, "a b c"),
        (3, "x y"),
        (2, "x y"),
        (5, "a b c"),
        (6, None),
        (6, ""),
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(make_corpus_df(spark, "documents", rows))
    ) == [
        (None, 1, None, True),
        (2, 1, 2, True),
        *[(3, 1, 2, False)] * 3,
        (5, 1, 2, False),
        *[(6, 0, 6, True)] * 2,
    ]


def test_retains_null_id_rows_without_partition_skew(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    null_id_rows = [
        (None, None),
        (None, ""),
        *[(None, f"text {number:03d}") for number in range(200)],
    ]
    docs_df = make_corpus_df(
        spark,
        "documents",
        [
            *null_id_rows,
            *null_id_rows[:5],
            (1, "a b"),
            (1, "a b"),
            (1, "c"),
            (2, "A b"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        *null_id_rows,
        (1, "a b"),
        (1, "c"),
    ]
    assert (
        max(
            size
            for _, size in deduplicated_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 50
    )


def test_block_comparisons_match_pairwise_comparisons(spark):
    rng, minhash = random.Random(3), MinHash()
    original = random_words(rng, 5000)
    texts = [
        " ".join(apply_random_edits(rng, original, n_edits))
        for n_edits in (0, 50, 140, 160, 220, 400, 2000)
    ]
    docs_df = make_corpus_df(spark, "documents", enumerate(texts))
    sketches = docs_df.select(
        "doc_id",
        minhash.sketch(col("text"))["signature"],
        minhash.shingles(col("text")),
    ).toArrow()
    pairs = [
        (*a.values(), *b.values())
        for a in sketches.to_pylist()
        for b in sketches.to_pylist()
    ]
    schema_ddl = "a long, signature array<long>, shingles array<long>, b long, other array<long>, others array<long>"
    comparisons_df = spark.createDataFrame(make_arrow_table(schema_ddl, pairs)).select(
        minhash.disagreements(col("signature"), col("other"))
        <= minhash.most_disagreements,
        minhash.similar(col("shingles"), col("others")),
    )
    signatures_agree, is_similar = np.array(comparisons_df.collect()).T.reshape(
        2, len(texts), -1
    )
    signatures, shingle_sets = (
        pa.concat_arrays(column.chunks) for column in sketches.columns[1:]
    )
    assert (minhash.agreeing_in_block(signatures, signatures) == signatures_agree).all()
    assert (
        minhash.similar_in_block(shingle_sets[1:], shingle_sets) == is_similar[1:]
    ).all()
    assert (
        signatures_agree[is_similar].all()
        and len(texts)
        < is_similar.sum()
        < signatures_agree.sum()
        < signatures_agree.size
    )


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = random.Random(4).sample(range(100, 400), 300)
    edges = [
        *zip(path, path[1:]),
        *[(99, leaf) for leaf in range(10, 99)],
        (1, 2),
        (2, 1),
        (5, 5),
        (None, 7),
    ]
    with Scratch() as scratch:
        components_df = connected_components(
            spark.createDataFrame(make_arrow_table("a long, b long", edges)), scratch
        )
        assert collect_sorted_rows(components_df) == [
            (2, 1),
            *[(n, 10) for n in range(11, 100)],
            *[(n, 100) for n in range(101, 400)],
        ]
