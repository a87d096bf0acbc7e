"""Compute exact sums over co-raters, the users who rated both businesses of a pair."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.operators.blocks import Blocks
from starcast.operators.ranking import top_per_group
from starcast.operators.skew import estimate_hot_keys, lookup_join
from starcast.session import choose_partition_count
from starcast.sources.scratch import materialize

# Small tasks keep the aggregation hash table within the CPU cache.
_PAIRS_PER_TASK = 600_000


def aggregate_co_rater_pairs(
    histories: Blocks,
    min_common: int,
    terms_fn: Callable[[Column, Column], dict[str, Column]] | None = None,
    item_fields: Sequence[str] = (),
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return ``item_1, item_2, n_common`` and the sum of each term over the pair's co-raters.

    ``histories`` holds each ``user``'s entries, with at least ``item`` and ``in_focus``.
    ``terms_fn`` maps one user's entries for the two items to the terms to sum. ``item_fields`` are
    entry fields that describe the item; they are returned with the suffixes ``_1`` and ``_2``.
    ``finish`` is applied directly after aggregation, to subsets that each contain all pairs for
    their ``item_1`` values.

    Every pair with an in-focus item and at least ``min_common`` co-raters is returned once, in
    either order, including self-pairs. Some pairs with fewer co-raters may also be returned; all
    sums are exact.

    Allowing pairs below the threshold to be missed enables prefix filtering, which avoids pair
    generation for the most active users. Each business defers up to ``min_common - 1`` of its
    raters, the most active among those with multiple blocks. The least active of ``min_common``
    co-raters is deferred by neither business, so the pair is still generated, and the deferred
    ratings are then joined to the candidate pairs. A user who rated every business thus costs one
    lookup per pair instead of being quadratic in the number of businesses. This requires
    materializing all candidate pairs, so it is only done if these users account for most pairs.
    """
    a, b = F.col("a"), F.col("b")
    sum_exprs = {
        "n_common": F.lit(1).cast("long"),
        **(terms_fn(a, b) if terms_fn else {}),
    }
    group_keys = {
        f"{field}_{side}": entry[field]
        for field in ("item", *item_fields)
        for side, entry in ((1, a), (2, b))
    }

    def select_terms(entry_pairs: DataFrame, lead_col: str = "a.item") -> DataFrame:
        columns = group_keys | {"item_1": F.col(lead_col)} | sum_exprs
        return entry_pairs.select(
            *(value.alias(name) for name, value in columns.items())
        )

    def sum_terms(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in sum_exprs)
        )

    def aggregate_pairs(blocks: Blocks) -> list[DataFrame]:
        term_dfs = (
            select_terms(blocks.meet(stripes), blocks.lead)
            for stripes in _partition_stripes(blocks)
        )
        return [sum_terms(df) for df in term_dfs]

    if min_common <= 1 or not histories.is_worth_sparing_large():
        return reduce(DataFrame.union, map(finish, aggregate_pairs(histories)))

    heavy_user_entries = (
        histories.large().entries().withColumn("item", F.col("entry.item"))
    )
    top_raters = top_per_group(
        heavy_user_entries, ["item"], [F.desc("n_blocks"), "user"], min_common - 1
    )
    deferred = materialize(top_raters.drop("rank_no"), "deferred")
    non_deferred = materialize(
        heavy_user_entries.join(deferred, ["user", "item"], "left_anti"), "prompt"
    )
    candidate_pairs = reduce(
        DataFrame.union,
        aggregate_pairs(histories.with_large(non_deferred.drop("item"))),
    )
    candidate_pairs = materialize(candidate_pairs, "found_pairs", large=True)

    deferred_pairs = _join_deferred_entries(
        candidate_pairs, deferred, 1, heavy_user_entries
    ).unionByName(_join_deferred_entries(candidate_pairs, deferred, 2, non_deferred))
    return finish(sum_terms(candidate_pairs.unionByName(select_terms(deferred_pairs))))


def _partition_stripes(histories: Blocks) -> list[DataFrame]:
    """Repartition stripes by lead item, so that their pairs are summed without another shuffle.

    Stripes of hot items are returned separately and not repartitioned, to be partially aggregated
    and then merged.
    """
    stripes = histories.stripes()
    spark = stripes.sparkSession
    n_partitions = choose_partition_count(spark, histories.n_pairs, _PAIRS_PER_TASK)
    hot_keys = estimate_hot_keys(histories.flat(), ["item"])
    is_hot = F.xxhash64(histories.lead).isin(list(hot_keys))
    repartitioned = stripes.filter(~is_hot).repartition(n_partitions, histories.lead)
    return [repartitioned, stripes.filter(is_hot)] if hot_keys else [repartitioned]


def _join_deferred_entries(
    pairs: DataFrame, deferred: DataFrame, side: int, other_entries: DataFrame
) -> DataFrame:
    """Return entries ``a, b`` of users deferred on ``side`` who match in ``other_entries``."""

    def alias_for_side(entries: DataFrame, side_no: int) -> DataFrame:
        return entries.select(
            "user",
            F.col("item").alias(f"item_{side_no}"),
            F.col("entry").alias("ab"[side_no - 1]),
        )

    other_side = 3 - side
    probes = lookup_join(
        pairs.select("item_1", "item_2"),
        alias_for_side(deferred, side),
        [f"item_{side}"],
    )
    return lookup_join(
        probes,
        alias_for_side(other_entries, other_side),
        ["user", f"item_{other_side}"],
    ).select("a", "b")
