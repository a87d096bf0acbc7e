"""History-based features for user-business pairs that avoid label leakage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.ranking import top_per_group, with_exclusive_prefix_sums
from starcast.operators.ratings import (
    DEFAULT_MEAN,
    distinct_pairs,
    filter_valid_rows,
    drop_null_ids,
)
from starcast.operators.skew import lookup_join, join_user_and_business
from starcast.schema import PAIR_KEYS, REVIEW_FIELDS
from starcast.sources.scratch import materialize

_SIDES = ("user", "business")


def leak_free_reviews(
    ratings: DataFrame, requests: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return the user's latest review of a different business for each rated or requested pair.

    ``is_leaked`` indicates whether the user's latest review overall is of the pair's business.
    Only the latest reviews of a user's two most recently reviewed businesses can be selected, so
    only those are joined.
    """
    latest_aggs = (
        F.max_by(name, "seq").cast("double").alias(f"r_{name}")
        for name in REVIEW_FIELDS
    )
    by_pair = reviews.filter(F.isnotnull("user_id")).groupBy(PAIR_KEYS)
    latest_reviews = by_pair.agg(F.max("seq").alias("review_seq"), *latest_aggs)
    feature_cols = latest_reviews.drop(*PAIR_KEYS).columns
    latest_first = F.sort_array(
        F.collect_list(F.struct(*feature_cols, "business_id")), asc=False
    )
    two_latest = top_per_group(latest_reviews, ["user_id"], [F.desc("review_seq")], 2)
    candidates = materialize(
        two_latest.groupBy("user_id").agg(latest_first.alias("two")), "reviews"
    )

    pairs = _tag_dataset(filter_valid_rows(ratings), "train").union(
        _tag_dataset(drop_null_ids(requests), "request")
    )
    joined = lookup_join(
        pairs.distinct(), candidates, ["user_id"], "left", skew_from=pairs
    )
    is_leaked = F.get("two", 0)["business_id"].eqNullSafe(F.col("business_id"))
    review = F.get("two", is_leaked.cast("int"))
    return joined.select(
        "dataset",
        *PAIR_KEYS,
        is_leaked.alias("is_leaked"),
        *(review[n].alias(n) for n in feature_cols),
    )


def expanding_means(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute the count and mean of the user's and the business's ratings before each rating.

    Requested pairs use the full history and get a ``seq`` of -1. The mean defaults to 3.5 when
    there are no prior ratings.
    """
    valid_df = train_df = filter_valid_rows(ratings)
    totals, feature_cols = [], []
    for entity in _SIDES:
        count_col = f"{entity}_count"
        stars_col = f"{entity}_stars"
        sum_cols = {count_col: F.lit(1), stars_col: F.col("stars")}
        train_df = with_exclusive_prefix_sums(
            train_df, [f"{entity}_id"], ["seq"], **sum_cols
        )
        sum_aggs = (F.sum(column).alias(name) for name, column in sum_cols.items())
        totals.append(
            materialize(valid_df.groupBy(f"{entity}_id").agg(*sum_aggs), "totals")
        )
        mean = F.coalesce(F.try_divide(stars_col, count_col), F.lit(DEFAULT_MEAN))
        feature_cols += [
            F.zeroifnull(count_col).alias(count_col),
            mean.alias(f"{entity}_mean"),
        ]
    request_df = join_user_and_business(
        distinct_pairs(requests), *totals, skew_from=drop_null_ids(requests)
    )
    return train_df.select(
        F.lit("train").alias("dataset"), "seq", *PAIR_KEYS, *feature_cols
    ).union(request_df.select(F.lit("request"), F.lit(-1), *PAIR_KEYS, *feature_cols))


def _tag_dataset(df: DataFrame, dataset: str) -> DataFrame:
    return df.select(F.lit(dataset).alias("dataset"), *PAIR_KEYS)
