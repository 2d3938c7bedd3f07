"""Near-duplicate detection with MinHash LSH banding, verified on full shingle sets.

Any two documents in the same band bucket are a candidate pair, but a bucket may hold a third of the
corpus, and an edge within a connected component is redundant. Candidates are therefore checked in
three passes, each of which skips the pairs that earlier passes have connected:

1. each document against the most similar of its bucket leaders (the smallest id in each bucket);
2. each document against its other leaders;
3. each bucket's unmatched documents (those outside its largest component) against its other components.

The first two passes are linear and connect nearly everything. The third ensures that no pair in any
bucket is missed; it compares whole blocks inside tasks, so its pairs are never materialised as rows.
In every pass, shingle sets are joined only to candidates whose signatures are similar enough.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    lit,
    md5,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from claimcast.llm.components import connected_components, with_component
from claimcast.llm.frames import (
    pack_row,
    hint_shuffle_hash,
    aggregate_for_skew_join,
    unpack_row,
)
from claimcast.llm.minhash import MinHash
from claimcast.session import ship_package
from claimcast.workspace import Scratch, materialize

# When sizing tiles, a set with more values than this counts as multiple rows.
_VALUES_PER_ROW = 256


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in a connected component of near duplicates, and ``kept`` flags
    that document. Null and blank texts never match. Rows that share an id are one document, which can
    match on any of its texts. A row with a null id never matches, and is kept with a null component.
    Other columns are ignored. ``tile_rows`` controls task size and does not affect the result.
    """
    ship_package(docs.sparkSession)
    with Scratch() as scratch:
        sketched = docs.select("doc_id", minhash.sketch(col("text")).alias("sketch"))
        sketches = scratch.store(sketched.select("doc_id", "sketch.*"))
        valid_sketches = sketches.filter(
            (col("n_shingles") > 0) & col("doc_id").isNotNull()
        )

        # Link identical shingle sets by digest, and bucket only one representative of each.
        by_digest = valid_sketches.groupBy("digest", "signature", "buckets")
        representatives = scratch.store(by_digest.agg(F.min("doc_id").alias("doc_id")))
        exact_edges = valid_sketches.join(
            representatives.select("digest", col("doc_id").alias("other")), "digest"
        )
        exact_edges = exact_edges.select("doc_id", "other")

        members = scratch.store(_find_shared_buckets(representatives))
        candidate_docs = docs.select("doc_id", "text").join(
            hint_shuffle_hash(members), "doc_id", "left_semi"
        )
        sets = scratch.store(
            candidate_docs.select(
                "doc_id", minhash.shingles(col("text")).alias("shingles")
            )
        )
        sets = sets.filter(size("shingles") > 0)
        pairs = scratch.store(_find_leader_pairs(members, representatives, minhash))

        def add_edges(components: DataFrame, edges: DataFrame) -> DataFrame:
            edges = scratch.store(edges)
            return (
                components
                if edges.isEmpty()
                else connected_components(components.union(edges), scratch)
            )

        closest_leader = F.min(struct("disagreements", "other"))["other"].alias("other")
        first_pass_edges = _verify_pairs(
            pairs.groupBy("doc_id").agg(closest_leader), sets, minhash
        )
        components = connected_components(exact_edges.union(first_pass_edges), scratch)
        components = add_edges(
            components,
            _verify_pairs(
                _filter_cross_component_pairs(pairs, components), sets, minhash
            ),
        )

        mixed_buckets = scratch.store(
            _find_multi_component_buckets(members, components, representatives)
        )
        candidates = scratch.store(
            _match_in_tiles(mixed_buckets, minhash.agreeing_in_block, tile_rows)
        )
        if not candidates.isEmpty():
            comparisons = scratch.store(
                _prepare_unmatched_comparisons(candidates, mixed_buckets, sets)
            )
            components = add_edges(
                components,
                _match_in_tiles(comparisons, minhash.similar_in_block, tile_rows),
            )

        labelled = with_component(
            sketches.select("doc_id", "n_shingles"),
            components,
            "doc_id",
            "component_id",
        )
        return materialize(
            labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are deduplicated. See ``near_duplicate_groups`` for other edge cases.
    """
    drop_ids = (
        near_duplicate_groups(docs, minhash)
        .filter(~col("kept"))
        .select(col("doc_id").alias("surplus"))
    )
    # Use the text hash as the join key for null ids, which would otherwise all land in one partition.
    rows = pack_row(
        docs, key=coalesce("doc_id", xxhash64("text")), has_id=col("doc_id").isNotNull()
    )
    retained = rows.join(
        hint_shuffle_hash(drop_ids),
        (col("key") == col("surplus")) & col("has_id"),
        "left_anti",
    )
    return unpack_row(
        retained.withColumn("digest", md5("row.text")).dropDuplicates(
            ["key", "has_id", "digest"]
        )
    )


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_id, leader)`` for buckets that contain more than one shingle set."""
    entries = representatives.select(explode("buckets").alias("bucket"), "doc_id")
    buckets = aggregate_for_skew_join(
        entries, "bucket", F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    return entries.join(buckets.filter(col("size") > 1).drop("size"), "bucket")


def _find_leader_pairs(
    members: DataFrame, representatives: DataFrame, minhash: MinHash
) -> DataFrame:
    """Pair each document with its bucket leaders, keeping pairs within the signature mismatch limit."""
    non_leaders = members.filter(col("doc_id") != col("leader"))
    pairs = non_leaders.select("doc_id", col("leader").alias("other")).distinct()
    disagreements = minhash.disagreements(col("own"), col("others")).alias(
        "disagreements"
    )
    joined = _join_pair_values(pairs, representatives.select("doc_id", "signature"))
    return joined.select("doc_id", "other", disagreements).filter(
        col("disagreements") <= minhash.most_disagreements
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    joined = _join_pair_values(pairs, sets)
    return joined.filter(minhash.similar(col("own"), col("others"))).select(
        "doc_id", "other"
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join an ``(id, value)`` lookup table to both documents of each pair."""
    with_own_value = pairs.select("doc_id", "other").join(
        values.toDF("doc_id", "own"), "doc_id"
    )
    return with_own_value.join(values.toDF("other", "others"), "other")


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    labelled = with_component(
        with_component(pairs, components, "doc_id", "own"),
        components,
        "other",
        "others",
    )
    return labelled.filter(col("own") != col("others"))


def _find_multi_component_buckets(
    members: DataFrame, components: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return the non-leader members of buckets that span multiple components, as input for ``_match_in_tiles``."""
    non_leaders = members.filter(col("doc_id") != col("leader")).drop("leader")
    with_signatures = non_leaders.join(
        representatives.select("doc_id", col("signature").alias("values")), "doc_id"
    )
    labelled = with_component(
        with_signatures, components, "doc_id", "component"
    ).withColumnRenamed("bucket", "key")
    buckets = aggregate_for_skew_join(
        labelled.groupBy("key", "component").count(),
        "key",
        count("*").alias("n_groups"),
        F.max(struct("count", "component"))["component"].alias("main"),
    )
    mixed_buckets = labelled.join(buckets.filter(col("n_groups") > 1), "key")
    sides = when(col("component") == col("main"), lit([False])).otherwise(
        lit([False, True])
    )
    return mixed_buckets.select(
        "key", "doc_id", "component", "values", explode(sides).alias("asks")
    )


def _prepare_unmatched_comparisons(
    candidates: DataFrame, mixed_buckets: DataFrame, sets: DataFrame
) -> DataFrame:
    """Return the shingle sets of unmatched documents and their candidate components, for ``_match_in_tiles``."""
    unmatched = candidates.select(
        col("other").alias("key"), "doc_id", lit(True).alias("asks")
    )
    members = mixed_buckets.select(
        col("component").alias("key"), "doc_id", "component", lit(False).alias("asks")
    )
    combined = (
        members.join(unmatched, "key", "left_semi")
        .unionByName(unmatched, allowMissingColumns=True)
        .distinct()
    )
    return combined.join(sets.toDF("doc_id", "values"), "doc_id")


def _match_in_tiles(
    df: DataFrame, match: Callable[[pa.Array, pa.Array], np.ndarray], tile_rows: int
) -> DataFrame:
    """Compare each query row (``asks`` is true) with the target rows (``asks`` is false) that share its ``key``.

    Both sides of a key are split into blocks, and ``match`` compares the ``values`` of two blocks at once.
    Rather than every matching pair, this returns ``(doc_id, other)`` once per tile for each ``component``
    that a query row matches, excluding its own.
    """

    @arrow_udf("array<struct<doc_id long, other long>>")
    def compare(query_blocks: pa.Array, target_blocks: pa.Array) -> pa.Array:
        edges = []
        for left, right in (
            (a.values, b.values) for a, b in zip(query_blocks, target_blocks)
        ):
            labels, label_idx = np.unique(right.field("component"), return_inverse=True)
            row, column = np.nonzero(match(left.field("values"), right.field("values")))
            has_match = np.zeros((len(left), len(labels)), bool)
            has_match[row, label_idx[column]] = True
            doc_ids, doc_labels = (
                left.field("doc_id").to_pylist(),
                left.field("component").to_pylist(),
            )
            edges.append(
                [
                    (doc_ids[i], labels[j])
                    for i, j in np.argwhere(has_match)
                    if doc_labels[i] != labels[j]
                ]
            )
        return pa.array(
            edges, pa.list_(pa.struct([("doc_id", pa.int64()), ("other", pa.int64())]))
        )

    sides = {"asking": col("asks"), "asked": ~col("asks")}
    row_weight = greatest(size("values") / _VALUES_PER_ROW, lit(1)) / tile_rows
    block_counts = [
        ceil(F.sum(when(side, row_weight))).alias(name) for name, side in sides.items()
    ]
    tiled = df.join(aggregate_for_skew_join(df, "key", *block_counts), "key")
    for name, side in sides.items():
        own_block = array(pmod(xxhash64("doc_id"), col(name)))
        blocks = when(side, own_block).otherwise(sequence(lit(0), col(name) - 1))
        tiled = tiled.withColumn(f"{name}_block", explode(blocks))
    entry = struct("doc_id", "component", "values")
    # Group by a struct to force a shuffle; with plain columns, a key's tiles would stay in one join partition.
    tiles = tiled.groupBy(struct("key", "asking_block", "asked_block")).agg(
        *[collect_list(when(side, entry)).alias(name) for name, side in sides.items()]
    )
    return tiles.filter((size("asking") > 0) & (size("asked") > 0)).select(
        inline(compare("asking", "asked"))
    )
