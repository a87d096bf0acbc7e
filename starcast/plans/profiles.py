"""Rating aggregates per pair, user and business, and dense integer encoding of their IDs."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import biases, ids, ratings
from starcast.operators.matrix import RatingMatrix
from starcast.sources.outputs import publish_table
from starcast.sources.scratch import new_scratch_path
from starcast.sources.tables import read_table, read_tables


def last_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix: the latest valid rating for each user-business pair."""
    return ratings.latest_ratings(read_table(spark, data_dir, "ratings"))


def business_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean for each business."""
    return ratings.means(read_table(spark, data_dir, "ratings"), "business_id")


def user_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count and mean for each user."""
    return ratings.means(read_table(spark, data_dir, "ratings"), "user_id")


def mean_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating of every user and business with a record, or 3.5 if it has none."""
    return ratings.entity_means_with_default(
        *read_tables(spark, data_dir, "ratings", "user_profiles", "businesses")
    )


def bias_adjusted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean ratings adjusted to separate business quality from user rating bias."""
    return biases.adjusted_means(
        RatingMatrix.from_ratings(read_table(spark, data_dir, "ratings"))
    )


def business_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's ratings, one per row, numbered in file order."""
    return ratings.rating_lists(read_table(spark, data_dir, "ratings"), "business_id")


def user_rating_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ratings, one per row, numbered in file order."""
    return ratings.rating_lists(read_table(spark, data_dir, "ratings"), "user_id")


def cold_start_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each requested pair by whether its user and its business have ratings."""
    return ratings.classify_requests(
        *read_tables(spark, data_dir, "ratings", "rating_requests")
    )


def id_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense integer index to every user and business in the ratings or the requests."""
    return ids.build_id_dictionary(
        *read_tables(spark, data_dir, "ratings", "rating_requests")
    )


def encode_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the valid ``ratings`` with integer-encoded IDs, along with the ID ``dictionary``."""
    output = output or new_scratch_path(spark, "encoded")
    dictionary = publish_table(id_dictionary(spark, data_dir), f"{output}/dictionary")
    encoded = ids.encode(
        ratings.filter_valid_rows(read_table(spark, data_dir, "ratings")), dictionary
    )
    columns = ["seq", "user_idx", "business_idx", "stars"]
    return publish_table(encoded.select(columns), f"{output}/ratings")
