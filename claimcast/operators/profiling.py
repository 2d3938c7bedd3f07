"""Column-level profiling for any table."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, TimestampType

from claimcast.functions.columns import explode_records, coalesce_zero, quoted
from claimcast.operators.combine import union_all

# 2**14 registers per sketch give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def profile_tables(
    profiler: Callable[[DataFrame], DataFrame], tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Apply ``profiler`` to each table and union the results, adding a ``table_name`` column."""
    return union_all(
        profiler(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def describe_columns(table: DataFrame) -> DataFrame:
    """Return each column's index, data type and null count, with the table's row and column counts."""
    fields = table.schema.fields
    counts = table.agg(
        count("*").alias("rows"),
        array(*[count(quoted(field.name)) for field in fields]).alias("filled"),
    )
    return counts.select(
        explode_records(
            {
                "column_name": field.name,
                "column_index": index,
                "data_type": field.dataType.simpleString(),
                "row_count": col("rows"),
                "column_count": len(fields),
                "null_count": col("rows") - col("filled")[index],
            }
            for index, field in enumerate(fields)
        )
    )


def estimate_distinct(table: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count in one scan."""

    def build_column_stats(name: str) -> Column:
        value = quoted(name)
        # Hash first so the HLL sketch accepts any type and counts empty strings, which it would otherwise skip.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("non_null_count"),
            hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    column_stats = table.agg(
        array(*map(build_column_stats, table.columns)).alias("columns")
    )
    return column_stats.select(inline("columns"))


def audit_columns(table: DataFrame) -> DataFrame:
    """Compute exact column statistics for reconciling a copy of a table with its source.

    Each column gets row, null and distinct counts; string columns also get a total character count.
    """
    unpivoted = table.select(
        explode_records(
            {"column_name": field.name, "value": _as_text(field)}
            for field in table.schema
        )
    )
    value_stats = (
        unpivoted.filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("copies"))
        .groupBy("column_name")
        .agg(
            count("*").alias("distinct_count"),
            F.sum(length("value") * col("copies")).alias("chars"),
        )
    )
    return (
        describe_columns(table)
        .join(value_stats, "column_name", "left")
        .select(
            "column_name",
            "row_count",
            "null_count",
            coalesce_zero("distinct_count").alias("distinct_count"),
            when(col("data_type") == "string", coalesce_zero("chars")).alias(
                "total_chars"
            ),
        )
    )


def _as_text(field: StructField) -> Column:
    """Cast to string losslessly; timestamps use epoch microseconds because local times repeat when DST ends."""
    value = quoted(field.name)
    if isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    return value.cast(StringType())
