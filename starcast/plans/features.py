"""Feature tables for the tree model, and reports on their coverage and distributions."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import features, history_features
from starcast.operators.features import SideFeatures
from starcast.operators.ranking import latest_per_key
from starcast.sources import parsers
from starcast.sources.scratch import materialize
from starcast.sources.tables import read_table, read_tables

_FEATURE_SOURCE_TABLES = ("user_profiles", "businesses", "reviews")
_DELIVERY_PARSERS = {
    "rating_lines": parsers.parse_ratings,
    "user_lines": parsers.parse_users,
    "business_lines": parsers.parse_businesses,
    "review_lines": parsers.parse_reviews,
}


def read_side_features(spark: SparkSession, data_dir: str) -> SideFeatures:
    """Read the feature lookup tables from a data directory."""
    return SideFeatures.from_stored(
        *read_tables(spark, data_dir, *_FEATURE_SOURCE_TABLES)
    )


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 features from each user's latest record."""
    records = features.user_feature_records(
        read_table(spark, data_dir, "user_profiles")
    )
    return latest_per_key(records, ["user_id"])


def business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 features from each business's latest record."""
    records = features.business_feature_records(
        read_table(spark, data_dir, "businesses")
    )
    return latest_per_key(records, ["business_id"])


def last_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four features from each user's last review in file order."""
    records = features.review_feature_records(read_table(spark, data_dir, "reviews"))
    return latest_per_key(records, ["user_id"])


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid rating with its 39 features and its label."""
    side_features = read_side_features(spark, data_dir)
    return side_features.training_table(read_table(spark, data_dir, "ratings"))


def request_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 39 finite features per requested pair, imputing missing values with training means."""
    side_features = read_side_features(spark, data_dir)
    return side_features.complete_request_table(
        *read_tables(spark, data_dir, "ratings", "rating_requests")
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rated and requested pairs that are missing a user, business or review record."""
    source_tables = read_tables(spark, data_dir, *_FEATURE_SOURCE_TABLES)
    return features.coverage_gaps(_read_pair_tables(spark, data_dir), *source_tables)


def review_label_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often a user's last review is the target rating, in training and held-out data."""
    reviews = read_table(spark, data_dir, "reviews")
    return features.label_leakage(_read_pair_tables(spark, data_dir), reviews)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate quantiles and missing values for each feature in the training set."""
    side_features = read_side_features(spark, data_dir)
    return side_features.training_quantiles(
        read_table(spark, data_dir, "ratings"), (1, 25, 50, 75, 99)
    )


def leak_free_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review features for each rated and requested pair, excluding its own reviews."""
    tables = read_tables(spark, data_dir, "ratings", "rating_requests", "reviews")
    return history_features.leak_free_reviews(*tables)


def prior_mean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time user and business means per rating and request, from prior ratings."""
    return history_features.expanding_means(
        *read_tables(spark, data_dir, "ratings", "rating_requests")
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the stored training set and the delivery."""
    ratings, *feature_records = (
        parsers.get_valid_rows(parse(read_table(spark, data_dir, name)))
        for name, parse in _DELIVERY_PARSERS.items()
    )
    return features.compute_drift(
        read_side_features(spark, data_dir).value_counts(
            read_table(spark, data_dir, "ratings")
        ),
        SideFeatures(*feature_records).value_counts(materialize(ratings, "delivered")),
    )


def _read_pair_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name)
        for name in ("ratings", "rating_requests")
    }
