"""Aggregate prediction error metrics. ``weight`` is the number of matches a row represents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute error buckets: [0, 1), [1, 2), [2, 3), [3, 4) and [4, infinity).
BUCKET_COLUMNS = tuple(f"n_bucket_{bucket}" for bucket in range(5))


def total(weight: Column) -> Column:
    """Return the sum of the weights, or 0 for empty input."""
    return F.coalesce(F.sum(weight), F.lit(0)).cast("long")


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def rmse(error: Column, weight: Column) -> Column:
    """Return the weighted root mean squared error."""
    return F.sqrt(weighted_mean(error * error, weight))


def mae(error: Column, weight: Column) -> Column:
    """Return the weighted mean absolute error."""
    return weighted_mean(F.abs(error), weight)


def bucket_counts(error: Column, weight: Column) -> list[Column]:
    """Return one aliased weighted count per absolute error bucket."""
    last_bucket = len(BUCKET_COLUMNS) - 1
    bucket = F.when(F.abs(error) >= last_bucket, last_bucket).otherwise(
        F.floor(F.abs(error))
    )
    return [
        total(F.when(bucket == i, weight)).alias(name)
        for i, name in enumerate(BUCKET_COLUMNS)
    ]
