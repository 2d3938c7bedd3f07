"""Batch and streaming Parquet readers that enforce a table's declared schema.

A missing required column fails the job, a missing optional column is read as null and extra columns
pass through. A column stored with a different type is cast to the declared type.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, when
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from claimcast import workspace
from claimcast.sources.schemas import Source


def table_path(data_dir: str, source: Source) -> str:
    """Return the path of the Parquet file or directory for ``source`` in ``data_dir``."""
    return workspace.child(data_dir, f"{source.name}.parquet")


def read_raw(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a table as stored, without schema validation; intended for profiling."""
    return spark.read.parquet(table_path(data_dir, source))


def read_source(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read a source table from ``data_dir`` and enforce its declared schema."""
    path = table_path(data_dir, source)
    return _cast_to_declared_types(
        spark.read.schema(_read_validated_schema(spark, path, source)).parquet(path),
        source,
    )


def stream_source(
    spark: SparkSession, input_dir: str, source: Source, max_files_per_trigger: int
) -> DataFrame:
    """Stream Parquet files from ``input_dir``, validating the schema if files already exist."""
    existing_files = workspace.glob_paths(spark, workspace.child(input_dir, "[!_.]*"))
    schema = (
        _read_validated_schema(spark, input_dir, source)
        if existing_files
        else source.schema
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return _cast_to_declared_types(reader.parquet(str(input_dir)), source)


def _read_validated_schema(
    spark: SparkSession, path: str, source: Source
) -> StructType:
    """Check required columns and return the declared fields followed by any extras, preferring the stored types."""
    file_schema = spark.read.parquet(str(path)).schema
    source.require_columns(file_schema.names)
    return StructType(
        list({field.name: field for field in (*source.schema, *file_schema)}.values())
    )


def _cast_to_declared_types(df: DataFrame, source: Source) -> DataFrame:
    casts = {
        field.name: _nan_to_null(field).cast(source.types[field.name])
        for field in df.schema
        if field.dataType != source.types.get(field.name, field.dataType)
    }
    return df.withColumns(casts) if casts else df


def _nan_to_null(field: StructField) -> Column:
    """Replace NaN with null, since tools such as pandas export nullable integer columns as floats with NaN."""
    column = col(field.name)
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return when(~isnan(column), column) if is_float else column
