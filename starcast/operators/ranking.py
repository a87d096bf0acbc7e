"""Deduplication, ranking and row numbering within groups of any size."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.sources.scratch import materialize

# Size of the ``seq`` range reserved for each appended table.
SEQ_STRIDE = 1 << 44


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: str = "seq"
) -> DataFrame:
    """Return the row with the highest ``order`` for each non-null key, preserving null values.

    ``order`` must be unique within a key. Map-side aggregation keeps hot keys from causing skew.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, order)]
    latest_values = [F.max_by(name, order).alias(name) for name in value_cols]
    return rows.dropna(subset=list(keys)).groupBy(*keys).agg(*latest_values)


def top_per_group(
    rows: DataFrame,
    group: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank_no``.

    Spark also applies the limit before the shuffle, so a hot group sends ``k`` rows per map task.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(F.col("rank_no") <= k)


def with_sortable_id(rows: DataFrame, key: str, id_col: str) -> DataFrame:
    """Add a unique long id that sorts like ``key``. Materialize the result to keep ids stable."""
    return rows.orderBy(key).withColumn(id_col, F.monotonically_increasing_id())


def store_with_row_index(
    rows: DataFrame, index_col: str, table_name: str
) -> tuple[DataFrame, int]:
    """Materialize the rows and index them from 0 in their current order; also return the row count.

    Only one summary row per partition is collected to the driver.
    """
    position_cols = {
        "_run": F.spark_partition_id(),
        index_col: F.monotonically_increasing_id(),
    }
    materialized = materialize(rows.withColumns(position_cols), table_name, large=True)
    partition_stats = (
        materialized.groupBy("_run").agg(F.min(index_col), F.count("*")).collect()
    )
    offsets, n_rows = {}, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = n_rows - first_id
        n_rows += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(i, 0)}L" for i in range(max(offsets, default=0) + 1)
    )
    return (
        materialized.withColumn(
            index_col, F.expr(f"{index_col} + array({offsets_sql})[_run]")
        ).drop("_run"),
        n_rows,
    )


def distributed_row_number(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    output_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Compute ``row_number`` without moving a whole group to one task. Group keys must not be null.

    A range sort spreads a large group over as many partitions as it needs. If ``size_col`` is
    given, the group size is added under that name.
    """
    sorted_df = rows.orderBy(*group, *order)
    return number_sorted_runs(
        sorted_df, group, {"_range": F.spark_partition_id()}, output_col, size_col
    )


def number_sorted_runs(
    rows: DataFrame,
    group: Sequence[str],
    run_cols: dict[str, Column],
    output_col: str,
    size_col: str | None = None,
) -> DataFrame:
    """Number presorted rows that are laid out in consecutive runs ordered by ``run_cols``.

    Only one summary row per run passes through a window, to compute the run's starting offset.
    """
    if not group:
        single_group = rows.withColumn("_all", F.lit(True))
        return number_sorted_runs(
            single_group, ["_all"], run_cols, output_col, size_col
        ).drop("_all")
    materialized = materialize(
        rows.withColumns({**run_cols, "_slot": F.monotonically_increasing_id()}),
        "placed",
    )
    keys = [*group, *run_cols]
    run_stats = materialized.groupBy(keys).agg(
        F.min("_slot").alias("_first"), F.count("*").alias("_length")
    )
    group_window = Window.partitionBy(*group)
    n_preceding = F.sum("_length").over(group_window.orderBy(*run_cols)) - F.col(
        "_length"
    )
    size_exprs = (
        [F.sum("_length").over(group_window).alias(size_col)] if size_col else []
    )
    offsets = run_stats.select(
        *keys, (n_preceding + 1 - F.col("_first")).alias("_shift"), *size_exprs
    )
    joined = materialized.join(materialize(offsets, "shifts"), keys)
    return joined.withColumn(output_col, F.col("_slot") + F.col("_shift")).drop(
        "_slot", "_shift", *run_cols
    )


def with_exclusive_prefix_sums(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add each value's sum over the group's preceding rows, without moving a group to one task.

    Range partitioning splits a large group into runs. Each run is summed independently, then offset
    by the totals of earlier runs. ``order`` must be unique within a group, and no key may be null.
    """
    partitioned = rows.repartitionByRange(*group, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned.withColumns(values), "placed")
    keys = [*group, "_range"]

    def sum_preceding(
        name: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return F.zeroifnull(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    run_totals = materialized.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in values)
    )
    offsets = run_totals.select(
        *keys, *(sum_preceding(n, group, ["_range"]).alias(f"_{n}") for n in values)
    )
    prefix_sums = (
        (F.col(f"_{name}") + sum_preceding(name, keys, order)).alias(name)
        for name in values
    )
    return materialized.join(offsets, keys).select(*rows.columns, *prefix_sums)


def union_in_sequence(existing: DataFrame, appended: Sequence[DataFrame]) -> DataFrame:
    """Union the tables, offsetting ``seq`` so that it orders rows by table first.

    Existing rows get ``seq`` values up to 0. Each appended table, whose ``seq`` is a line number,
    starts at the next multiple of ``SEQ_STRIDE``. ``seq`` stays a long so that selecting the latest
    row per key can still use a hash aggregation.
    """
    (max_seq,) = existing.agg(F.max("seq")).first()
    offsets = [
        -max(max_seq or 0, 0),
        *(i * SEQ_STRIDE for i in range(1, len(appended) + 1)),
    ]
    dfs_with_offsets = zip([existing, *appended], offsets)
    shifted = (
        df.withColumn("seq", F.col("seq") + offset) for df, offset in dfs_with_offsets
    )
    return reduce(DataFrame.unionByName, shifted)
