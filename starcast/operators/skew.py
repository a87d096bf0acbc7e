"""Skew-resistant joins, repartitioning and row expansion for data with hot keys."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.shards import explode_shards, shard_count, assign_shard
from starcast.session import (
    get_block_size,
    get_hot_key_threshold,
    get_shuffle_partitions,
)

MAX_HOT_KEYS = 10_000
_SALTS_PER_HOT_KEY_ROWS = 8
_SAMPLED_PER_HOT_KEY = 1000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew_from: DataFrame | None = None,
    n_partitions: int | None = None,
    salt_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has a bounded number of rows per join key.

    A lookup table under the session's broadcast threshold is left for Spark to broadcast. Otherwise
    the rows of hot keys are salted and the matching lookup rows are replicated for every salt.
    ``skew_from`` is a cheaper DataFrame with the key distribution of ``df``, used to find hot keys.
    ``n_partitions`` sets the partition count of a shuffle join whose output far exceeds its input.

    The salt is derived from ``salt_by``, or the whole row by default, so duplicate rows share a
    salt. Callers pre-aggregate duplicates where they can; Spark's adaptive skew join splits any
    that remain.
    """
    keys = list(keys)
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, keys, how)
    hot_keys = estimate_hot_keys(df if skew_from is None else skew_from, keys)
    if hot_keys:
        n_salts = _salt_count(df.sparkSession, keys, hot_keys)
        df = df.withColumn("_salt", assign_shard(n_salts, *(salt_by or df.columns)))
        lookup_df = lookup_df.withColumn("_salt", explode_shards(n_salts))
        keys.append("_salt")
    if n_partitions:
        df, lookup_df = (
            side.repartition(n_partitions, *keys) for side in (df, lookup_df)
        )
    return df.join(lookup_df, keys, how).drop("_salt")


def join_lookup_tables(
    df: DataFrame, lookups: Mapping[str, DataFrame], skew_from: DataFrame | None = None
) -> DataFrame:
    """Left join several lookup tables, given as a mapping from join key to table."""
    skew_df = df if skew_from is None else skew_from
    # Run shuffle joins before broadcast joins, while the rows are still narrow.
    for key in sorted(lookups, key=lambda key: is_broadcastable(lookups[key])):
        df = lookup_join(df, lookups[key], [key], "left", skew_df)
    return df


def join_user_and_business(
    pairs: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Left join ``users`` on ``user_id`` and ``businesses`` on ``business_id``."""
    return join_lookup_tables(
        pairs, {"user_id": users, "business_id": businesses}, skew_from
    )


def join_on_both_keys(
    pairs: DataFrame, lookup_df: DataFrame, key: str, skew_from: DataFrame | None = None
) -> DataFrame:
    """Left join ``lookup_df`` on ``<key>_1`` and on ``<key>_2``, suffixing its columns to match."""
    suffixed_lookups = {
        f"{key}_{side}": lookup_df.toDF(
            *(f"{name}_{side}" for name in lookup_df.columns)
        )
        for side in (1, 2)
    }
    return join_lookup_tables(pairs, suffixed_lookups, skew_from)


def repartition_with_salt(
    df: DataFrame,
    keys: Sequence[str],
    skew_from: DataFrame | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Repartition by ``keys``, salting hot keys to spread them over several partitions."""
    spark = df.sparkSession
    hot_keys = estimate_hot_keys(df if skew_from is None else skew_from, keys)
    salt_cols = (
        [assign_shard(_salt_count(spark, keys, hot_keys), *df.columns)]
        if hot_keys
        else []
    )
    partition_args = [n_partitions] if n_partitions else []
    return df.repartition(*partition_args, *keys, *salt_cols)


def repartition_by_group(
    df: DataFrame, key: str, member_col: str
) -> tuple[DataFrame, list[str]]:
    """Repartition by ``key``; return the result and its partitioning columns.

    Hot keys are salted by ``member_col``, so duplicates of a member stay in one partition. The salt
    column ``part`` is added only if there is a hot key, and is null for all other keys.
    """
    spark = df.sparkSession
    hot_keys = estimate_hot_keys(df, [key])
    if not hot_keys:
        return df.repartition(key), [key]
    n_salts = _salt_count(spark, [key], hot_keys)
    salted = df.withColumn(
        "part", F.when(n_salts > 1, assign_shard(n_salts, member_col))
    )
    return salted.repartition(key, "part"), [key, "part"]


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return int(str(size_bytes)) <= sql_conf.autoBroadcastJoinThreshold()


def estimate_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hashes of the hottest keys, at most ``MAX_HOT_KEYS``, to their estimated row counts.

    Counts are estimated from a sample. They affect only partitioning, never which rows are kept.
    A DataFrame small enough to broadcast is treated as having no hot keys.
    """
    if is_broadcastable(df):
        return {}
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / threshold)
    key_counts = (
        df.select(F.xxhash64(*keys).alias("key"))
        .sample(fraction, 0)
        .groupBy("key")
        .count()
    )
    hot_key_counts = key_counts.filter(F.col("count") >= threshold * fraction).orderBy(
        F.desc("count")
    )
    return {
        key_hash: int(count / fraction)
        for key_hash, count in hot_key_counts.take(MAX_HOT_KEYS)
    }


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Emit each row ``count_col`` times. Large counts are split into chunks across many tasks."""
    spark = df.sparkSession
    block_size = get_block_size(spark)
    n_copies = F.col(count_col)
    oversized = df.filter(n_copies > block_size).withColumn(
        "_chunk", explode_shards(shard_count(count_col, block_size))
    )
    repartitioned = oversized.repartition(
        get_shuffle_partitions(spark), *oversized.columns
    )
    chunk_size = F.least(
        n_copies - F.col("_chunk").cast("long") * block_size, F.lit(block_size)
    )
    chunks = df.filter(n_copies <= block_size).union(
        repartitioned.withColumn(count_col, chunk_size).drop("_chunk")
    )
    return chunks.withColumn("_copy", explode_shards(n_copies)).drop(count_col, "_copy")


def _salt_count(
    spark: SparkSession, keys: Sequence[str], hot_keys: dict[int, int]
) -> Column:
    """Return a key's salt count: proportional to its rows, rounded up to a power of 4, capped."""
    threshold = get_hot_key_threshold(spark)
    max_salts = 4 * get_shuffle_partitions(spark)
    hashes_by_salt_count = defaultdict(list)
    for key_hash, n_rows in hot_keys.items():
        n_salts = 4 ** ceil(log(_SALTS_PER_HOT_KEY_ROWS * n_rows / threshold, 4))
        hashes_by_salt_count[min(n_salts, max_salts)].append(key_hash)
    hash_col = F.xxhash64(*keys)
    return F.coalesce(
        *(
            F.when(hash_col.isin(hashes), n)
            for n, hashes in hashes_by_salt_count.items()
        ),
        F.lit(1),
    )
