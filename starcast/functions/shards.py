"""Expressions for splitting large groups into shards of bounded size."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def shard_count(group_size: Column | str, rows_per_shard: int) -> Column:
    """Return the number of shards of about ``rows_per_shard`` rows, or 1 if the size is null."""
    return F.greatest(
        F.ceil(F.try_divide(group_size, F.lit(rows_per_shard))), F.lit(1)
    ).cast("int")


def assign_shard(n_shards: Column | str, *cols: Column | str) -> Column:
    """Assign a shard by hashing ``cols``, so the result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*cols), n_shards).cast("int")


def explode_shards(n_shards: Column) -> Column:
    """Generate one output row per shard ID."""
    return F.explode(F.sequence(F.lit(0), n_shards - 1))


def uniform(*cols: Column | str) -> Column:
    """Hash ``cols`` to a uniform value in [0, 1), deterministic across reruns and task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)
