"""Many-to-one joins that handle key skew by salting.

Adaptive query execution cannot split a skewed join whose other side has just been aggregated, which is
the usual case here. Hot keys are salted instead: their rows are distributed across all tasks, and only
those keys are replicated on the other side. The choice of hot keys does not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from claimcast.functions.columns import quoted

# Spark config key for the minimum row count of a hot key.
ROWS_PER_HOT_KEY = "spark.claimcast.rowsPerHotKey"
_DEFAULT_ROWS_PER_HOT_KEY = 50_000
_SAMPLES_PER_HOT_KEY = 50
_MAX_HOT_KEYS = 1000
_SALTS_PER_PARTITION = 8


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent values of ``key``, including null, estimated from a sample.

    Any key excluded by the ``_MAX_HOT_KEYS`` limit accounts for at most about 0.1% of the rows.
    """
    threshold = int(
        df.sparkSession.conf.get(ROWS_PER_HOT_KEY, str(_DEFAULT_ROWS_PER_HOT_KEY))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_key_counts = counts.filter(col("count") >= threshold * fraction).orderBy(
        desc("count")
    )
    return [row[key] for row in hot_key_counts.take(_MAX_HOT_KEYS)]


def skew_aware_left_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: Sequence | None = None
) -> DataFrame:
    """Left-join ``left`` to ``right``, which must have one row per ``key``.

    Detecting hot keys scans the join key column, so pass ``hot_keys`` when ``left`` is expensive to compute.
    """
    columns = [*left.columns, *[name for name in right.columns if name != key]]
    hot_keys = find_hot_keys(left, key) if hot_keys is None else hot_keys
    return _salted_join(left, right, key, hot_keys).select(*map(quoted, columns))


def _salted_join(
    left: DataFrame, right: DataFrame, key: str, hot_keys: Sequence
) -> DataFrame:
    if not hot_keys:
        return left.join(right, key, "left")
    n_salts = _SALTS_PER_PARTITION * int(
        left.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    is_hot = col(key).isNull() | col(key).isin(list(hot_keys))
    # One non-key column distinguishes most rows, and the partition id separates duplicates.
    # Unlike a random salt, both are stable across task retries.
    hash_cols = [quoted(name) for name in left.columns if name != key][:1]
    salt = pmod(F.hash(spark_partition_id(), *hash_cols), lit(n_salts))
    salted_left = left.withColumn("_salt", when(is_hot, salt).otherwise(0))
    salt_values = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    return salted_left.join(
        right.withColumn("_salt", explode(salt_values)), [key, "_salt"], "left"
    )
