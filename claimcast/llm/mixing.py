"""Mix sources to target weights with a proportionate-fair (Pfair) schedule. Uses only Spark SQL functions.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Block j (0-based)
of a source with target share w is released at slot ``floor(j / w)`` and is due before slot
``ceil((j + 1) / w)``. Each slot is assigned to the released block with the earliest deadline. After any
t slots, each source has more than ``w * t - 1`` and fewer than ``w * t + 1`` blocks scheduled (Baruah et
al., "Proportionate Progress", 1996), so training can stop at any point and still see the target mix.

With integer weights, the schedule repeats with a period equal to their sum. Only one period is
computed, in parallel spans. Each block's slot is then derived by arithmetic and a lookup.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    explode_outer,
    greatest,
    isnull,
    lead,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from claimcast.functions.columns import coalesce_zero
from claimcast.llm.frames import (
    document_key,
    let,
    literal_table,
    pack_row,
    hint_shuffle_hash,
    unpack_row,
)
from claimcast.operators.ordering import assign_row_numbers
from claimcast.workspace import Scratch, materialize

# Caps the sum of user-supplied weights, because the full period is computed regardless of corpus size.
MAX_PERIOD = 16_384

_RANGES_PER_PARTITION = 8
_SHORTEST_SPAN = 1024


@dataclass(frozen=True)
class SourceWeights:
    """Integer source weights. A source's target share is its weight divided by the total.

    Null and unlisted sources are grouped into one stream with weight ``others``.
    """

    weights: Mapping[str, int]
    others: int = 0

    def __post_init__(self):
        weights = [*self.weights.values(), self.others]
        if not all(isinstance(weight, int) and weight >= 0 for weight in weights):
            raise ValueError("Weights must be whole numbers from 0.")
        if sum(weights) > MAX_PERIOD:
            raise ValueError(
                f"Weights may add up to {MAX_PERIOD} at most; scale them down."
            )


def schedule_blocks(
    docs_df: DataFrame,
    targets: SourceWeights | None = None,
    block_chars: int = 8192,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Schedule all text in ``docs_df``, returning one row per document segment within a block.

    A document's size is its character count plus one separator, so null and empty texts have size 1.
    Each row has ``doc_id``, ``source``, ``target_weight`` (a fraction), ``epoch``, the segment's ``start``
    and ``length`` in the document, and its ``block``, ``release``, ``deadline`` and ``slot``.

    Each source is repeated ``epochs`` times, and ``selected`` marks the segments included in the mixture.
    Without ``targets``, each source is capped at the average source size, rounded up to a block, and
    weighted by its capped size, so smaller sources are kept in full. With ``targets``, the mixture ends
    at the first slot whose source is exhausted. Sources with no documents are dropped from the
    targets. Documents from a zero-weight source get one unselected row with a null block. Null ids and
    duplicate rows are scheduled normally, and other columns are ignored.
    """
    segments_df = _build_schedule(docs_df, targets, block_chars, epochs, seed)
    return segments_df.select("document.doc_id", *segments_df.columns[1:])


def mix_documents(
    docs_df: DataFrame,
    targets: SourceWeights | None = None,
    block_chars: int = 8192,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return the full documents that start within the ``schedule_blocks`` mixture, in schedule order.

    Documents keep their columns and appear once per epoch in which they are selected. Rows with the
    same id, source and text are all placed at the position of the first occurrence.
    """
    segments_df = _build_schedule(docs_df, targets, block_chars, epochs, seed)
    first_segments_df = segments_df.filter(col("selected") & (col("start") == 0))
    slots_df = materialize(
        first_segments_df.groupBy("document", "epoch").agg(F.min("slot").alias("slot"))
    )
    selected_df = pack_row(docs_df, document=document_key("source", "text")).join(
        hint_shuffle_hash(slots_df), "document"
    )
    return unpack_row(selected_df.orderBy("slot", _shuffle_key(seed), "document"))


def _build_schedule(
    docs_df: DataFrame,
    targets: SourceWeights | None,
    block_chars: int,
    epochs: int,
    seed: int,
) -> DataFrame:
    if block_chars < 1 or epochs < 1:
        raise ValueError("block_chars and epochs must be at least 1.")
    size = (coalesce_zero(length("text")).cast("long") + 1).alias("size")
    sizes_df = materialize(
        docs_df.select(document_key("source", "text").alias("document"), "source", size)
    )
    assigned_df, weights_df = (
        _assign_weighted_streams(sizes_df, targets)
        if targets
        else _assign_balanced_streams(sizes_df, block_chars, epochs)
    )
    active_df = weights_df.filter(col("weight") > 0).withColumn(
        "unnamed", isnull("name")
    )
    streams_df, (period, n_streams) = assign_row_numbers(
        active_df, ["unnamed", "name"], "stream", col("weight"), lit(1)
    )
    phases_df = _schedule_period(streams_df, period, n_streams)

    def with_slots(blocks_df: DataFrame) -> DataFrame:
        turns_df = blocks_df.withColumn("turn", col("block") % col("weight"))
        slot = _floor_div(col("block"), col("weight")) * period + col("phase")
        return turns_df.join(phases_df, ["stream", "turn"], "left").withColumn(
            "slot", slot
        )

    if targets:
        first_missing_df = streams_df.withColumn(
            "block", _ceil_div(col("total") * epochs, lit(block_chars))
        )
        end_slot = with_slots(first_missing_df).agg(F.min("slot")).first()[0] or 0
    else:
        # Balanced weights are the per-source block quotas, so one period covers exactly those blocks.
        end_slot = period

    joined_df = assigned_df.join(
        streams_df.withColumnRenamed("name", "key"),
        col("name").eqNullSafe(col("key")),
        "left",
    )
    offsets_df = _with_offsets(
        joined_df.select(*sizes_df.columns, "stream", "weight", "total").fillna(
            {"stream": -1}
        ),
        seed,
    )
    return with_slots(_split_into_blocks(offsets_df, block_chars, epochs)).select(
        "document",
        "source",
        coalesce_zero(col("weight") / max(period, 1)).alias("target_weight"),
        "epoch",
        "start",
        "length",
        "block",
        _release(col("block"), col("weight"), period).alias("release"),
        _deadline(col("block"), col("weight"), period).alias("deadline"),
        "slot",
        coalesce(col("slot") < end_slot, lit(False)).alias("selected"),
    )


def _assign_balanced_streams(
    sizes_df: DataFrame, block_chars: int, epochs: int
) -> tuple[DataFrame, DataFrame]:
    """Assign one stream per source, weighted by its block count after capping at the average source size.

    The return value has the same structure as that of ``_assign_weighted_streams``.
    """
    assigned_df = sizes_df.withColumn("name", col("source"))
    streams_df = materialize(
        assigned_df.groupBy("name").agg(F.sum("size").alias("total"))
    )
    capped_size = least(
        "total", lit(math.ceil(streams_df.agg(avg("total")).first()[0] or 1))
    )
    return assigned_df, streams_df.withColumn(
        "weight", _ceil_div(capped_size * epochs, lit(block_chars))
    )


def _assign_weighted_streams(
    sizes_df: DataFrame, targets: SourceWeights
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their stream ``name``, and each stream's ``weight`` and ``total`` size."""
    records = [
        {"source": name, "name": name, "weight": weight}
        for name, weight in targets.weights.items()
    ]
    weights_df = literal_table(
        sizes_df.sparkSession, records, "source string, name string, weight long"
    )
    assigned_df = sizes_df.join(broadcast(weights_df), "source", "left").fillna(
        {"weight": targets.others}
    )
    return assigned_df.drop("weight"), assigned_df.groupBy("name", "weight").agg(
        F.sum("size").alias("total")
    )


def _shuffle_key(seed: int) -> Column:
    return xxhash64(lit(seed), "document")


def _with_offsets(docs_df: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``offset`` in its shuffled stream.

    The shuffled order is split into ranges that are summed independently, which spreads a skewed source
    across all tasks. The number of ranges does not affect the offsets.
    """
    n_partitions = int(docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    range_bits = (_RANGES_PER_PARTITION * n_partitions).bit_length()
    bucketed_df = docs_df.withColumn(
        "range", shiftright(_shuffle_key(seed), 64 - range_bits)
    )

    def sum_preceding_sizes(window: Window) -> Column:
        return coalesce_zero(
            F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    subtotals_df = bucketed_df.groupBy("stream", "range").agg(
        F.sum("size").alias("size")
    )
    range_offset = sum_preceding_sizes(
        Window.partitionBy("stream").orderBy("range")
    ).alias("earlier")
    local_offset = sum_preceding_sizes(
        Window.partitionBy("stream", "range").orderBy(_shuffle_key(seed), "document")
    )
    joined_df = bucketed_df.join(
        subtotals_df.select("stream", "range", range_offset), ["stream", "range"]
    )
    return joined_df.withColumn("offset", col("earlier") + local_offset)


def _split_into_blocks(
    offsets_df: DataFrame, block_chars: int, epochs: int
) -> DataFrame:
    last_epoch = when(col("weight") > 0, epochs - 1).otherwise(0)
    epochs_df = offsets_df.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    doc_start = col("offset") + col("epoch") * col("total")
    first_block, last_block = (
        _floor_div(pos, lit(block_chars))
        for pos in (doc_start, doc_start + col("size") - 1)
    )
    start = greatest(col("block") * block_chars - doc_start, lit(0))
    stop = least((col("block") + 1) * block_chars - doc_start, col("size"))
    blocks_df = epochs_df.withColumn(
        "block", explode_outer(sequence(first_block, last_block))
    )
    return blocks_df.withColumns({"start": start, "length": stop - start})


def _schedule_period(streams_df: DataFrame, period: int, n_streams: int) -> DataFrame:
    """Run earliest-deadline-first for one period and return the ``phase`` of each (``stream``, ``turn``).

    No slot is idle, so the queue length at any time follows from the release counts, and the queued
    blocks are always those with the latest deadlines. Spans can therefore be computed independently.
    Each span replays the earlier releases that are not yet due, truncating the queue after each one to
    its minimum length since that release. The span length does not affect the schedule.
    """
    # A span replays up to one block per stream, so give it at least as many slots as there are streams.
    span_length = max(_SHORTEST_SPAN, n_streams)
    n_partitions = int(streams_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with Scratch() as scratch:
        releases_df = scratch.store(
            _build_releases(streams_df, period, span_length, n_partitions)
        )
        queue_df = scratch.store(_with_queue_lengths(releases_df, period))
        spans_df = queue_df.groupBy("span").agg(
            F.min("release").alias("opening"), F.min("waiting").alias("fewest")
        )

        last_span = _floor_div(array_max(col("blocks.deadline")) - 1, lit(span_length))
        exploded_df = queue_df.withColumn("span", explode(sequence("span", last_span)))
        unexpired_blocks = F.filter(
            "blocks", lambda block: block["deadline"] > col("span") * span_length
        )
        min_queue_length = when(
            col("release") >= col("opening"), col("fewest_onward")
        ).otherwise(col("fewest"))
        preceding_spans = (
            Window.partitionBy("release")
            .orderBy("span")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        step = struct(
            "release",
            coalesce(F.min(min_queue_length).over(preceding_spans), "waiting").alias(
                "waiting"
            ),
            "blocks",
        )
        steps_df = (
            exploded_df.withColumn("blocks", unexpired_blocks)
            .join(spans_df, "span")
            .select("span", "opening", step.alias("step"))
        )

        by_span = steps_df.repartition(n_partitions, "span").groupBy("span", "opening")
        span_steps_df = by_span.agg(sort_array(collect_list("step")).alias("steps"))
        schedule_df = span_steps_df.select(
            "opening",
            posexplode(_order_blocks_by_slot(col("steps"), col("opening"))).alias(
                "at", "block"
            ),
        )
        return materialize(
            schedule_df.select(
                "block.stream",
                "block.turn",
                (col("opening") + col("at")).alias("phase"),
            )
        )


def _build_releases(
    streams_df: DataFrame, period: int, span_length: int, n_partitions: int
) -> DataFrame:
    """Return one row per ``release`` time in the period, with its ``span`` and the released ``blocks``."""
    batch_start = col("first")
    turn = col("turn")
    weight = col("weight")
    # Explode the turns in two stages to spread a high-weight stream across all tasks.
    batches_df = streams_df.withColumn(
        "first", explode(sequence(lit(0), weight - 1, lit(span_length)))
    )
    repartitioned_df = batches_df.repartition(n_partitions, "stream", "first")
    turns_df = repartitioned_df.withColumn(
        "turn",
        explode(sequence(batch_start, least(batch_start + span_length, weight) - 1)),
    )
    block = struct(_deadline(turn, weight, period).alias("deadline"), "stream", "turn")
    releases_df = turns_df.groupBy(_release(turn, weight, period).alias("release")).agg(
        collect_list(block).alias("blocks")
    )
    return releases_df.withColumn("span", _floor_div(col("release"), lit(span_length)))


def _with_queue_lengths(releases_df: DataFrame, period: int) -> DataFrame:
    """Add the queue length just before the next release as ``waiting``.

    Also add ``fewest_onward``, the minimum of ``waiting`` from this release to the end of the span.
    """
    n_blocks = F.size("blocks")
    global_window = Window.orderBy("span")
    span_window = Window.partitionBy("span").orderBy("release")
    subtotals_df = releases_df.groupBy("span").agg(
        F.sum(n_blocks).alias("count"), F.min("release").alias("opening")
    )
    spans_df = subtotals_df.select(
        "span",
        (F.sum("count").over(global_window) - col("count")).alias("earlier"),
        lead("opening").over(global_window).alias("closing"),
    )
    next_release = coalesce(lead("release").over(span_window), "closing", lit(period))
    queue_df = releases_df.join(spans_df, "span").withColumn(
        "waiting", col("earlier") + F.sum(n_blocks).over(span_window) - next_release
    )
    reverse_window = Window.partitionBy("span").orderBy(desc("release"))
    return queue_df.select(
        *releases_df.columns,
        "waiting",
        F.min("waiting").over(reverse_window).alias("fewest_onward"),
    )


def _order_blocks_by_slot(steps: Column, start_slot: Column) -> Column:
    """Return the blocks in slot order, starting at ``start_slot``."""

    def apply_step(state: Column, step: Column) -> Column:
        def dequeue_blocks(queue: Column) -> Column:
            n_dequeued = greatest(F.size(queue) - step["waiting"], lit(0)).cast("int")
            emitted = F.slice(
                queue, 1, when(step["release"] >= start_slot, n_dequeued).otherwise(0)
            )
            remaining = F.slice(queue, n_dequeued + 1, F.size(queue) - n_dequeued)
            return struct(
                remaining.alias("queue"), concat(state["order"], emitted).alias("order")
            )

        return let(sort_array(concat(state["queue"], step["blocks"])), dequeue_blocks)

    empty = array().cast("array<struct<deadline: long, stream: long, turn: long>>")
    return aggregate(
        steps, struct(empty.alias("queue"), empty.alias("order")), apply_step
    )["order"]


def _release(block: Column, weight: Column, period: int) -> Column:
    return _floor_div(_widen_to_decimal(block) * period, weight)


def _deadline(block: Column, weight: Column, period: int) -> Column:
    return _ceil_div(_widen_to_decimal(block + 1) * period, weight)


def _widen_to_decimal(block: Column) -> Column:
    """Cast to decimal, since block number and period both grow with the corpus and their product can overflow a long."""
    return block.cast("decimal(19, 0)")


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _floor_div(dividend + divisor - 1, divisor)
