"""Repartitioning, hot key detection and salted joins for mitigating data skew."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
# Keys below this row count are not worth splitting, regardless of their share of the data.
MIN_HOT_ROWS_SETTING = "spark.skyledger.minHotKeyRows"
_MIN_HOT_ROWS = 5_000
_SAMPLES_PER_PARTITION = 2_000
# Target number of numeric values held in memory per task.
VALUES_PER_TASK_SETTING = "spark.skyledger.valuesPerTask"
_VALUES_PER_TASK = 4_000_000
_SMALL_INPUT_BYTES = 2**18
# Spark's default for `spark.sql.files.openCostInBytes`.
_MIN_SPLIT_BYTES = 2**22


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, or a pessimistic estimate after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, copies: int = 1) -> bool:
    """Whether that many copies of the rows are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return not df.isStreaming and estimated_bytes(df) * copies <= threshold


def repartition_small_input(
    df: DataFrame, size_reference_df: DataFrame | None = None
) -> DataFrame:
    """Repartition input from a few small files across all cores before expensive per-row work such as parsing.

    Input that Spark already splits sufficiently is returned unchanged. Streaming input needs `size_reference_df`.
    """
    reference_df = df if size_reference_df is None else size_reference_df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        reference_df.isStreaming
        or not _SMALL_INPUT_BYTES
        < estimated_bytes(reference_df)
        < parallelism * _MIN_SPLIT_BYTES / 2
    ):
        return df
    return (
        df.repartition(parallelism)
        if len(reference_df.inputFiles()) < parallelism / 2
        else df
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], value_count: int
) -> DataFrame:
    """Repartition by `keys` into enough partitions for a downstream step holding `value_count` values in total.

    Spark sizes tasks by compressed input bytes, which is a poor estimate when rows are exploded or widened.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(
        value_count
        / int(spark.conf.get(VALUES_PER_TASK_SETTING, str(_VALUES_PER_TASK)))
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


@dataclass(frozen=True)
class HotKeys:
    """Row counts, indexed by key hash, for key values large enough to fill half a shuffle partition.

    The counts are estimates. They only affect how work is partitioned, never the results.
    """

    keys: Sequence[str]
    counts: Mapping[int, int]
    rows_per_partition: float = 1.0

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Detect hot keys from a random sample with a fixed size per shuffle partition, regardless of input size."""
        conf = df.sparkSession.conf
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        total_rows = 0 if df.isStreaming else df.count()
        min_hot_rows = max(
            total_rows / num_partitions / 2,
            int(conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS))),
            1,
        )
        if total_rows < min_hot_rows:
            return cls(keys, {})
        sample_fraction = min(_SAMPLES_PER_PARTITION * num_partitions / total_rows, 1.0)
        sample_counts_df = (
            df.sample(sample_fraction, seed=0)
            .groupBy(F.expr(_key_hash_sql(keys)))
            .count()
        )
        # Safe to collect: only about two keys per partition can reach this threshold.
        hot_key_counts = sample_counts_df.filter(
            F.col("count") >= min_hot_rows * sample_fraction
        ).collect()
        return cls(
            keys,
            {
                key_hash: round(count / sample_fraction)
                for key_hash, count in hot_key_counts
            },
            total_rows / num_partitions,
        )

    def __bool__(self) -> bool:
        return bool(self.counts)

    def by_count(self, value_fn: Callable[[int], int]) -> Column:
        """Return a column with `value_fn(row count rounded up to a power of two)` for hot keys, otherwise null."""
        if not self:
            return F.lit(None).cast("bigint")
        hashes_by_value = defaultdict(list)
        for key_hash, count in self.counts.items():
            hashes_by_value[value_fn(2 ** count.bit_length())].append(f"{key_hash}L")
        cases = [
            f"WHEN {_key_hash_sql(self.keys)} IN ({', '.join(hashes)}) THEN {value}L"
            for value, hashes in hashes_by_value.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} END")

    def scatter(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Assign each row a salt, hashed from `id_cols` so that task retries are deterministic."""
        return df.withColumn(SALT, F.pmod(F.xxhash64(*id_cols), self._salt_count()))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return df.withColumn(
            SALT, F.explode(F.sequence(F.lit(0).cast("bigint"), self._salt_count() - 1))
        )

    def _salt_count(self) -> Column:
        """Return the number of salt buckets needed to keep each within a quarter of a partition."""
        return F.coalesce(
            self.by_count(lambda count: math.ceil(4 * count / self.rows_per_partition)),
            F.lit(1),
        )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with few rows per key, using an inner, left, semi or anti join.

    Spark broadcasts a side that fits the broadcast threshold. Otherwise, the hot keys of `df` are salted, because
    adaptive query execution does not split a skewed join whose other side is an aggregate. Detecting hot keys
    rescans the key columns; pass `keys_like` to scan instead when `df` is streaming or expensive to compute.
    """
    join_keys = list(keys)
    can_broadcast = fits_broadcast(lookup_df) or (how == "inner" and fits_broadcast(df))
    if not can_broadcast and (
        hot_keys := HotKeys.find(df if keys_like is None else keys_like, keys)
    ):
        if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
            raise TypeError(
                f"both sides must have the same types in {join_keys}, or their salts would differ"
            )
        df, lookup_df, join_keys = (
            hot_keys.scatter(df, id_cols),
            hot_keys.replicate(lookup_df),
            [*keys, SALT],
        )
    if condition is None:
        return df.join(lookup_df, join_keys, how).drop(SALT)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    ).drop(SALT, *key_aliases.values())


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
