"""Synthetic corpora and helpers for the corpus operator tests."""

import random
import string
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "document",
    "score",
    "rank",
    "lines",
    "removed",
    "slot",
    "size",
    "value",
    "values",
    "tile",
    "vector",
    "component",
    "other",
    "kept",
    "hits",
    "votes",
    "file",
    "word",
    "index",
    "features",
    "with.dot",
)


def make_arrow_table(schema_ddl: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_corpus_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build a corpus DataFrame with extra columns whose names collide with internal columns."""
    arrow_table = make_arrow_table(SCHEMAS[table_name], rows)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array(["extra"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema_ddl, tables.get(name, [])),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(connection.sql(sql))


def random_words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words of three to eight letters."""
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of ``df`` as sorted tuples, nulls first."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
