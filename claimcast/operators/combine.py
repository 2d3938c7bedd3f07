"""Helpers for creating and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame from a few records, such as settings or timings, without starting a Python task."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records)))
