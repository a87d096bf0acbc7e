"""Pearson similarity between businesses.

Ratings are centered on a business's mean over all its raters, not just the co-raters, so the result
differs from the built-in ``corr``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import round9
from starcast.operators.blocks import Blocks, pack_sized_groups, group_size_aggregates
from starcast.operators.co_raters import aggregate_co_rater_pairs
from starcast.operators.matrix import RatingMatrix
from starcast.operators.pair_names import PairIdDecoder
from starcast.operators.ranking import top_per_group
from starcast.operators.skew import join_on_both_keys
from starcast.schema import BUSINESS_PAIR_KEYS, PAIR_KEYS
from starcast.session import get_block_size
from starcast.sources.scratch import materialize

MIN_COMMON = 3


def correlations(matrix: RatingMatrix, min_common: int = MIN_COMMON) -> DataFrame:
    """Return ``item_1, item_2, n_common, pearson`` once per item pair, including self-pairs."""
    pair_sums = aggregate_co_rater_pairs(
        _mean_center(matrix.histories), min_common, _deviation_products
    )
    eligible_pairs = pair_sums.filter(F.col("n_common") >= min_common)
    return eligible_pairs.select("item_1", "item_2", "n_common", _pearson_column())


def to_directed_pairs(pairs: DataFrame) -> DataFrame:
    """Expand unordered ``item_1, item_2`` pairs into one ``target, item`` row per direction."""
    endpoints = F.expr("if(item_1 = item_2, array(item_1), array(item_1, item_2))")
    other_item = F.when(F.col("target") == F.col("item_1"), F.col("item_2")).otherwise(
        F.col("item_1")
    )
    directed_pairs = pairs.withColumn("target", F.explode(endpoints)).withColumn(
        "item", other_item
    )
    return directed_pairs.drop("item_1", "item_2")


def top_k_neighbors(directed_pairs: DataFrame, k: int) -> DataFrame:
    """Return each target's ``k`` most positively correlated other items; lowest id breaks ties."""
    candidates = directed_pairs.filter(
        (F.col("pearson") > 0) & (F.col("target") != F.col("item"))
    )
    return top_per_group(candidates, ["target"], [F.desc("pearson"), "item"], k)


def pearson_table(matrix: RatingMatrix, min_common: int = MIN_COMMON) -> DataFrame:
    """Return the similarity of distinct business pairs with at least ``min_common`` co-raters."""
    return _decode_pair_ids(matrix, correlations(matrix, min_common))


def correlations_from_table(
    matrix: RatingMatrix, similarities: DataFrame, min_common: int
) -> DataFrame:
    """Derive ``correlations`` from a ``pearson_table`` of the same ratings, without recomputing."""
    encoded = join_on_both_keys(
        similarities, matrix.businesses.select("business_id", "item"), "business_id"
    )
    self_pairs = matrix.businesses.selectExpr(
        "item", "item", "n_raters", "double(has_spread)"
    )
    pairs = encoded.select("item_1", "item_2", "n_common", "pearson").union(self_pairs)
    return pairs.filter(F.col("n_common") >= min_common)


def build_neighbor_index(
    matrix: RatingMatrix, k: int = 10, min_common: int = MIN_COMMON
) -> DataFrame:
    """Return each business's ``k`` most positively correlated businesses."""
    neighbors = top_k_neighbors(to_directed_pairs(correlations(matrix, min_common)), k)
    decoded = matrix.decode(
        materialize(neighbors, "index"), target="business_id", item="neighbor_id"
    )
    return decoded.select(
        "business_id", "rank_no", "neighbor_id", "n_common", "pearson"
    )


def co_rater_table(matrix: RatingMatrix) -> DataFrame:
    """Count the co-raters of every pair of distinct businesses that has at least one."""
    decoder = PairIdDecoder(matrix)

    def bundle_pairs(pair_counts: DataFrame) -> DataFrame:
        return decoder.bundle(pair_counts.filter("item_1 != item_2"))

    return decoder.name(
        aggregate_co_rater_pairs(matrix.rated_items, min_common=1, finish=bundle_pairs)
    )


def sampled_pearson_table(
    matrix: RatingMatrix,
    ratings_per_user: int = 200,
    min_common: int = MIN_COMMON,
    seed: int = 42,
) -> DataFrame:
    """Estimate ``pearson_table`` by downsampling heavy users to about ``ratings_per_user`` ratings.

    This bounds the work per user. Means still use all ratings, so a pair without a downsampled
    co-rater is exact. ``n_sampled`` counts the sampled co-raters, and ``n_common_estimate`` weights
    each by the inverse of their inclusion probability.
    """
    sample_rate = F.least(F.lit(1.0), ratings_per_user / F.col("n_rated"))
    uniform_hash = F.pmod(F.xxhash64(F.lit(seed), *PAIR_KEYS), F.lit(2**40)) / 2**40
    n_expected = F.least("n_rated", F.lit(ratings_per_user)).alias("n_expected")
    sample = matrix.cells.filter(uniform_hash < sample_rate).select(
        "user",
        n_expected,
        "item",
        "stars",
        "mean",
        "in_focus",
        sample_rate.alias("chance"),
    )
    packed = materialize(
        pack_sized_groups(sample, ["user"], "n_expected"), "sample", large=True
    )
    size_aggs = group_size_aggregates("n_expected", get_block_size(matrix.spark))
    size_stats = matrix.users.select(n_expected).agg(*size_aggs).first()
    pair_sums = aggregate_co_rater_pairs(
        _mean_center(Blocks(packed, ["user"], **size_stats.asDict())),
        min_common,
        lambda a, b: {
            **_deviation_products(a, b),
            "n_common_estimate": 1 / (a["chance"] * b["chance"]),
        },
    )
    estimates = pair_sums.filter(F.col("n_common") >= min_common).select(
        "item_1",
        "item_2",
        F.col("n_common").alias("n_sampled"),
        "n_common_estimate",
        _pearson_column(),
    )
    return _decode_pair_ids(matrix, estimates)


def _mean_center(histories: Blocks) -> Blocks:
    return histories.with_field(
        "deviation", lambda entry: entry["stars"] - entry["mean"]
    )


def _deviation_products(a: Column, b: Column) -> dict[str, Column]:
    x, y = a["deviation"], b["deviation"]
    return {"xy": x * y, "xx": x * x, "yy": y * y}


def _pearson_column() -> Column:
    denominator = F.sqrt(F.col("xx") * F.col("yy"))
    return (
        F.when(denominator > 0, round9(F.col("xy") / denominator))
        .otherwise(0.0)
        .alias("pearson")
    )


def _decode_pair_ids(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and decode item codes to business ids, the lower id first."""
    value_cols = pairs.drop("item_1", "item_2").columns
    ordered = pairs.filter("item_1 != item_2").withColumns(
        {
            "item_1": F.least("item_1", "item_2"),
            "item_2": F.greatest("item_1", "item_2"),
        }
    )
    materialized = materialize(ordered, "pairs", large=True)
    decoded = matrix.decode(
        materialized, item_1="business_id_1", item_2="business_id_2"
    )
    return decoded.select(*BUSINESS_PAIR_KEYS, *value_cols)
