import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from claimcast.llm import jobs, mixing
from claimcast.llm.mixing import SourceWeights, mix_documents, schedule_blocks
from tests.llm.support import make_corpus_df, collect_sorted_rows


def earliest_deadline_first(weights: dict[str, int], n_slots: int) -> list[tuple]:
    """Build the reference schedule sequentially, as ``(slot, source, block, release, deadline)`` tuples."""
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    block_counts, schedule = Counter(), []
    for slot in range(n_slots):
        pending = [
            (
                math.ceil((block_counts[s] + 1) / share),
                s,
                math.floor(block_counts[s] / share),
            )
            for s, share in shares.items()
        ]
        deadline, source, release = min(block for block in pending if block[2] <= slot)
        schedule.append((slot, source, block_counts[source], release, deadline))
        block_counts[source] += 1
    return schedule


def assert_within_one_block(segments) -> None:
    blocks = sorted(
        {
            (segment.slot, segment.source, segment.target_weight)
            for segment in segments
            if segment.selected
        }
    )
    shares = {source: share for _, source, share in blocks}
    block_counts = Counter()
    assert [slot for slot, *_ in blocks] == list(range(len(blocks)))
    for slot, source, _ in blocks:
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )


def test_schedule_is_balanced_on_realistic_documents(spark, medium_dir, stays_in_jvm):
    schedule_df = jobs.source_schedule(spark, medium_dir)
    segments = schedule_df.collect()
    chars_by_doc = Counter()
    assert_within_one_block(segments)
    for segment in segments:
        chars_by_doc[segment.doc_id] += segment.length
    docs = jobs.read_table(spark, medium_dir, "documents").collect()
    assert chars_by_doc == {doc.doc_id: len(doc.text) + 1 for doc in docs}
    assert (
        0.85
        < sum(segment.length for segment in segments if segment.selected)
        / chars_by_doc.total()
        < 1
    )
    stays_in_jvm(schedule_df)


def test_high_weight_source_respects_release_times(spark, configure):
    # Ordering by deadline alone would put the high-weight source several blocks ahead of its target share.
    rng = random.Random(0)
    weights = {"heavy": 12, "mid": 5} | {f"light{n}": 1 for n in range(6)}
    sources = rng.choices(list(weights), [20, 3, *[1] * 6], k=900)
    docs_df = make_corpus_df(
        spark,
        "documents",
        [(n, "x" * rng.randint(0, 250), None, s) for n, s in enumerate(sources)],
    )
    schedule_df = schedule_blocks(
        docs_df, SourceWeights(weights), block_chars=100, epochs=2
    )
    segments = schedule_df.collect()
    blocks = sorted(
        {
            (row.slot, row.source, row.block, row.release, row.deadline)
            for row in segments
            if row.selected
        }
    )
    *expected, next_block = earliest_deadline_first(weights, len(blocks) + 1)
    assert blocks == expected and len(blocks) > 500
    assert next_block[1:3] not in {
        (segment.source, segment.block) for segment in segments
    }
    assert_within_one_block(segments)
    block_sizes = Counter()
    for segment in segments:
        block_sizes[segment.source, segment.block] += segment.length
    assert all(
        size == 100
        for (source, block), size in block_sizes.items()
        if (source, block + 1) in block_sizes
    )

    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_sorted_rows(
        schedule_blocks(docs_df.repartition(5), SourceWeights(weights), 100, epochs=2)
    ) == sorted(map(tuple, segments))


def test_schedules_thousands_of_sources_individually_under_skew(spark):
    sources = [f"site{n}" for n in range(5000)] * 2 + ["hot"] * 5000
    docs_df = make_corpus_df(
        spark,
        "documents",
        [(n, "nine char", None, source) for n, source in enumerate(sources)],
    )
    selected = [
        segment
        for segment in schedule_blocks(docs_df, block_chars=10).collect()
        if segment.selected
    ]
    weights = dict.fromkeys(sources, 2) | {"hot": 3}
    period = 10_003
    assert (
        len(selected) == period
        and Counter(segment.source for segment in selected) == weights
    )
    assert sorted(segment.slot for segment in selected) == list(range(period))
    for segment in selected:
        share = Fraction(weights[segment.source], period)
        assert segment.target_weight == float(share)
        assert (segment.release, segment.deadline) == (
            math.floor(segment.block / share),
            math.ceil((segment.block + 1) / share),
        )
        assert segment.release <= segment.slot < segment.deadline


@pytest.mark.parametrize("span", [1, 100])
def test_combined_spans_match_sequential_schedule(spark, monkeypatch, span):
    monkeypatch.setattr(mixing, "_SHORTEST_SPAN", span)
    rng = random.Random(span)
    weights = {f"site{n}": rng.randint(1, rng.choice([3, 20, 300])) for n in range(25)}
    docs_df = make_corpus_df(
        spark,
        "documents",
        [(0, "x" * (weight - 1), None, source) for source, weight in weights.items()],
    )
    blocks = collect_sorted_rows(
        schedule_blocks(docs_df, SourceWeights(weights), 1),
        "slot",
        "source",
        "block",
        "release",
        "deadline",
    )
    assert blocks == earliest_deadline_first(weights, sum(weights.values()))


@pytest.mark.parametrize("epochs", [1, 2])
def test_small_sources_retain_all_documents_in_large_mixture(spark, epochs):
    input_counts = Counter(
        {None: 1, "rare": 1, "few": 11, "some": 1501, "many": 3002, "hot": 19_484}
    )
    docs_df = make_corpus_df(
        spark,
        "documents",
        [(n, "four", None, source) for n, source in enumerate(input_counts.elements())],
    )
    output_counts = Counter(
        row.source
        for row in mix_documents(docs_df, block_chars=10, epochs=epochs)
        .select("source")
        .collect()
    )
    assert output_counts == {
        source: min(count, 4000) * epochs for source, count in input_counts.items()
    }


def test_large_source_is_capped_at_quota(spark):
    docs_df = make_corpus_df(
        spark,
        "documents",
        [(n, "nine char", None, "hot" if n else None) for n in range(10_000)],
    )
    output_counts = Counter(
        row.source
        for row in mix_documents(docs_df, block_chars=10).select("source").collect()
    )
    assert output_counts == {None: 1, "hot": 5000}


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, "a"),
        (1, "", None, "a"),
        (2, None, None, None),
        (2, None, None, None),
    ]
    docs_df = make_corpus_df(
        spark, "documents", [*rows, (3, "x" * 100_000, None, "barred")]
    )
    weights = SourceWeights({"a": 1, "barred": 0, "absent": 7}, others=1)
    assert collect_sorted_rows(
        schedule_blocks(docs_df, weights, block_chars=1),
        "slot",
        "source",
        "target_weight",
        "selected",
    ) == [
        (None, "barred", 0.0, False),
        *[
            (slot, source, 0.5, True)
            for slot, source in enumerate(["a", None, "a", None])
        ],
    ]


def test_mixed_documents_follow_schedule_order(spark):
    docs_df = make_corpus_df(
        spark, "documents", [(n, "nine char", None, "ab"[n % 2]) for n in range(40)]
    )
    mixed_df = mix_documents(docs_df, SourceWeights({"a": 2, "b": 1}), block_chars=10)
    assert mixed_df.columns == docs_df.columns
    assert "".join(row.source for row in mixed_df.collect()) == "aab" * 10


@pytest.mark.parametrize("weight", [-1, 0.5, 10**6])
def test_rejects_invalid_weights(weight):
    with pytest.raises(ValueError):
        SourceWeights({"a": weight})
