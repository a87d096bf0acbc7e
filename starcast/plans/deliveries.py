"""Incremental jobs that merge a delivery (a batch of new records) into keyed tables.

The first run initializes a job's tables under ``store`` from the stored inputs. Every run then
applies the delivery in the data directory. Applying a delivery is idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import features, jaccard, pearson, upserts
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ratings import distinct_pairs, rating_cells
from starcast.plans import loading
from starcast.plans.features import business_features
from starcast.plans.profiles import id_dictionary
from starcast.schema import (
    BUSINESS_FEATURES,
    BUSINESS_PAIR_KEYS,
    ENTITY_KEYS,
    PAIR_KEYS,
)
from starcast.session import run_concurrently
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.parsers import get_valid_rows
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import read_table


def merge_rating_delivery(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the delivered ratings into the ratings table, keyed by user and business."""
    ratings = read_table(spark, data_dir, "ratings")
    table, delivered = run_concurrently(
        spark,
        lambda: _open(
            spark, store, "ratings", PAIR_KEYS, lambda: rating_cells(ratings)
        ),
        lambda: get_valid_rows(loading.load_rating_csv(spark, data_dir)),
    )
    return upserts.merge_ratings(table, delivered)


def merge_business_delivery(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the delivered business records into the business feature table."""

    def build_initial_rows() -> DataFrame:
        return business_features(spark, data_dir)

    table, delivered = run_concurrently(
        spark,
        lambda: _open(
            spark, store, "business_features", ["business_id"], build_initial_rows
        ),
        lambda: get_valid_rows(loading.load_business_json(spark, data_dir)),
    )
    merged = upserts.merge_businesses(table, delivered)
    return merged.select("business_id", "outcome", *BUSINESS_FEATURES)


def merge_user_delivery(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the delivered user records and reviews into the user feature table."""

    def build_initial_rows() -> DataFrame:
        users = features.user_feature_records(
            read_table(spark, data_dir, "user_profiles")
        )
        reviews = features.review_feature_records(
            read_table(spark, data_dir, "reviews")
        )
        return upserts.build_user_features(users, reviews, "stored")

    table, users, reviews = run_concurrently(
        spark,
        lambda: _open(spark, store, "user_features", ["user_id"], build_initial_rows),
        lambda: get_valid_rows(loading.load_user_json(spark, data_dir)),
        lambda: get_valid_rows(loading.load_review_json(spark, data_dir)),
    )
    return upserts.merge_user_features(table, users, reviews)


def extend_id_dictionary(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Assign indices to the delivery's new users and businesses, preserving existing indices."""

    def build_initial_rows() -> DataFrame:
        return id_dictionary(spark, data_dir).select(*ENTITY_KEYS, "idx")

    table, ratings, requests = run_concurrently(
        spark,
        lambda: _open(spark, store, "id_dictionary", ENTITY_KEYS, build_initial_rows),
        lambda: get_valid_rows(loading.load_rating_csv(spark, data_dir)),
        lambda: get_valid_rows(loading.load_request_csv(spark, data_dir)),
    )
    return upserts.extend_dictionary(table, ratings.unionByName(requests))


def update_item_pearson(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the stored Pearson correlations and return the pairs affected by the delivery."""
    latest_ratings = rating_cells(read_table(spark, data_dir, "ratings"))
    ratings_table, delivered = run_concurrently(
        spark,
        lambda: _open(
            spark, store, "pearson/ratings", PAIR_KEYS, lambda: latest_ratings
        ),
        lambda: get_valid_rows(loading.load_rating_csv(spark, data_dir)),
    )

    def build_initial_rows() -> DataFrame:
        return pearson.pearson_table(RatingMatrix.from_cells(ratings_table.read()))

    similarity_table = _open(
        spark, store, "pearson/pairs", BUSINESS_PAIR_KEYS, build_initial_rows
    )
    return upserts.update_correlations(ratings_table, similarity_table, delivered)


def update_similar_businesses(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Update the stored Jaccard-similar pairs and return the kept, added and removed pairs."""
    rated_pairs = distinct_pairs(read_table(spark, data_dir, "ratings"))
    rated_pairs_table, delivered = run_concurrently(
        spark,
        lambda: _open(spark, store, "jaccard/ratings", PAIR_KEYS, lambda: rated_pairs),
        lambda: get_valid_rows(loading.load_rating_csv(spark, data_dir)),
    )

    def build_initial_rows() -> DataFrame:
        similar_pairs = jaccard.similar_pairs(
            jaccard.RaterSets(rated_pairs_table.read())
        )
        return similar_pairs.select(*BUSINESS_PAIR_KEYS, "similarity")

    similarity_table = _open(
        spark, store, "jaccard/pairs", BUSINESS_PAIR_KEYS, build_initial_rows
    )
    return upserts.update_similar_pairs(rated_pairs_table, similarity_table, delivered)


def _open(
    spark: SparkSession,
    store: str | None,
    name: str,
    keys: Sequence[str],
    initial_rows: Callable[[], DataFrame],
) -> KeyedTable:
    table = KeyedTable(
        spark, f"{store or new_scratch_path(spark, 'store')}/{name}", keys
    )
    if not table.exists():
        table.replace(initial_rows())
    return table
