"""DataFrame and column helpers shared by the corpus operators. All of them execute in the JVM."""

import json
import string
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    greatest,
    inline,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from claimcast.functions.columns import coalesce_zero, quoted


def aggregate_for_skew_join(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key`` so that the result can be joined back to rows skewed on that key.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    Grouping by a struct of the key forces Spark to reshuffle the small aggregated side for the join.
    """
    aggregated = rows.groupBy(struct(key).alias(key)).agg(*aggregates)
    return aggregated.withColumn(key, col(key)[key])


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Request a shuffle hash join for joining a narrow per-document table back to the texts.

    The table grows with the corpus, so it is never broadcast; a hash join avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Build a small lookup table embedded in the query plan. ``schema`` is DDL, such as ``name string, n int``."""
    parsed = from_json(lit(json.dumps(list(records))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation in array functions."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def array_indices(array: Column) -> Column:
    """Return the zero-based indices of an array's elements."""
    return transform(array, lambda _, index: index)


def prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums of an integer array, using stride doubling to scale to long arrays."""
    exponents = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))

    def add_shifted(sums: Column, exponent: Column) -> Column:
        return transform(
            sums,
            lambda x, i: x
            + coalesce_zero(get(sums, i - F.pow(2, exponent).cast("int"))),
        )

    return aggregate(exponents, values, add_shifted)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_safe_hash(*values: Column) -> Column:
    """Compute a 64-bit hash of the values and their null flags, so null positions affect the result."""
    return xxhash64(*[part for value in values for part in (value, value.isNull())])


def document_key(*columns: str) -> Column:
    """Build a document join key from ``doc_id`` and a hash of ``columns``.

    Unlike the id alone, the key is never null and distinguishes different rows that share an id.
    It sorts by id, nulls first.
    """
    return struct(col("doc_id"), null_safe_hash(*map(col, columns)).alias("digest"))


def pack_row(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``extra_cols``."""
    row_struct = struct(*[quoted(name).alias(name) for name in rows.columns]).alias(
        "row"
    )
    return rows.select(
        row_struct, *[column.alias(name) for name, column in extra_cols.items()]
    )


def unpack_row(rows: DataFrame, **output_cols: Column) -> DataFrame:
    """Reverse ``pack_row`` and add ``output_cols``, replacing any input columns with the same names."""
    input_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            input_cols
            | {name: column.alias(name) for name, column in output_cols.items()}
        ).values()
    )
