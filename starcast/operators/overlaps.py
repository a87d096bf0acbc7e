"""Count the co-raters of given business pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.shards import explode_shards, shard_count, assign_shard
from starcast.operators.skew import lookup_join
from starcast.session import get_block_size, run_concurrently
from starcast.sources.scratch import materialize


def count_co_raters(pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``n_common``, the number of users who rated both businesses, to ``pairs``.

    ``pairs`` has one row per ``item_1, item_2``, with ``n_raters_1`` and ``n_raters_2``; ``cells``
    has ``user, item, n_raters``. The smaller business's raters are joined to each pair as arrays.
    If the larger business's raters fit in one array, the arrays are intersected. Otherwise the
    smaller side is exploded and joined by user, so a pair with a hot business costs no more than
    any other.
    """
    spark = pairs.sparkSession
    block_size = get_block_size(spark)
    raters, pair_shards = run_concurrently(
        spark,
        lambda: materialize(_shard_raters(cells, block_size), "raters", large=True),
        lambda: materialize(
            _explode_by_smaller_item(pairs, block_size), "walks", large=True
        ),
    )
    fits_in_block = F.greatest("n_raters_1", "n_raters_2") <= block_size
    small_pairs, hot_pairs = (
        lookup_join(pair_shards.filter(condition), raters, ["item", "shard"], "left")
        for condition in (fits_in_block, ~fits_in_block)
    )

    larger_raters = raters.selectExpr("item AS larger", "raters AS others")
    overlap = F.size(F.array_intersect("others", "raters")).cast("long")
    small_joined = lookup_join(
        small_pairs,
        larger_raters,
        ["larger"],
        "left",
        skew_from=pair_shards.filter(fits_in_block),
    )

    hot_item_raters = raters.filter(F.col("n_raters") > block_size).selectExpr(
        "item AS larger", "explode(raters) AS user", "true AS shared"
    )
    hot_joined = hot_pairs.withColumn("user", F.explode("raters")).join(
        hot_item_raters, ["larger", "user"], "left"
    )
    return small_joined.select(*pairs.columns, overlap.alias("n_common")).union(
        hot_joined.groupBy(pairs.columns).agg(F.count("shared"))
    )


def _shard_raters(cells: DataFrame, block_size: int) -> DataFrame:
    sharded = cells.withColumn(
        "shard", assign_shard(shard_count("n_raters", block_size), "user")
    )
    partitioned = sharded.repartition("item", "shard")
    return partitioned.groupBy("item", "shard", "n_raters").agg(
        F.collect_list("user").alias("raters")
    )


def _explode_by_smaller_item(pairs: DataFrame, block_size: int) -> DataFrame:
    """Return one row per pair and ``shard`` of its smaller ``item``; the other is ``larger``."""
    return pairs.select(
        "*",
        F.expr("if(n_raters_1 <= n_raters_2, item_1, item_2) AS item"),
        F.expr("if(n_raters_1 <= n_raters_2, item_2, item_1) AS larger"),
        explode_shards(
            shard_count(F.least("n_raters_1", "n_raters_2"), block_size)
        ).alias("shard"),
    )
