"""Small general-purpose column builders."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    flatten,
    inline,
    lit,
    size,
    struct,
    transform,
    try_divide,
)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the numeric type."""
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return coalesce_zero(try_divide(numerator, denominator))


def nulls_last_struct(*column_names: str) -> Column:
    """Build a struct sort key that orders by the given columns, with nulls last.

    Aggregating this struct with ``min`` selects each group's first row using map-side partial
    aggregation, whereas a ranking window would shuffle the whole group to one task.
    """
    fields = []
    for name in column_names:
        fields += [col(name).isNull().alias(f"no_{name}"), col(name)]
    return struct(*fields)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into one row per record. Values may be columns or Python literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(F.array(*structs))


def explode_pairs(array: str) -> Column:
    """Explode a short array into one row per element pair ``(a, b)``, where ``a`` precedes ``b``."""

    def build_pairs(a: Column, index: Column) -> Column:
        return transform(
            F.slice(array, index + 2, size(array)),
            lambda b: struct(a.alias("a"), b.alias("b")),
        )

    return inline(flatten(transform(array, build_pairs)))


def quoted(name: str) -> Column:
    """Reference a column by its escaped name, since names read from files may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
