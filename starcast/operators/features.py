"""The 39 model features: 15 user, 20 business and 4 from the user's latest review."""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from math import isfinite

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.attributes import business_feature_columns
from starcast.functions.errors import total
from starcast.functions.numbers import finite_or
from starcast.operators.quantiles import weighted_quantiles
from starcast.operators.ranking import latest_per_key, with_exclusive_prefix_sums
from starcast.operators.ratings import distinct_pairs, filter_valid_rows, drop_null_ids
from starcast.operators.skew import lookup_join, join_user_and_business
from starcast.schema import (
    BUSINESS_FEATURES,
    FEATURES,
    PAIR_KEYS,
    REVIEW_FIELDS,
    USER_FIELDS,
)
from starcast.session import run_concurrently
from starcast.sources.scratch import materialize


def user_feature_records(user_profiles: DataFrame) -> DataFrame:
    """Select ``seq, user_id`` and the ``u_`` features from the stored user records."""
    return user_profiles.select(
        "seq", "user_id", *_to_feature_columns(USER_FIELDS, "u_")
    )


def business_feature_records(businesses: DataFrame) -> DataFrame:
    """Select ``seq, business_id`` and the ``b_`` features from the stored business records."""
    features = (
        column.alias(name) for name, column in business_feature_columns().items()
    )
    return businesses.select("seq", "business_id", *features)


def review_feature_records(reviews: DataFrame) -> DataFrame:
    """Select ``seq, user_id`` and the ``r_`` features from the stored reviews."""
    return reviews.select("seq", "user_id", *_to_feature_columns(REVIEW_FIELDS, "r_"))


def _to_feature_columns(fields: Sequence[str], prefix: str) -> list[Column]:
    return [F.col(field).cast("double").alias(prefix + field) for field in fields]


def imputation_value(mean: float | None) -> float:
    """Return a feature's fill value: its mean, or 0 if the mean is missing or not finite."""
    return mean if mean is not None and isfinite(mean) else 0.0


class SideFeatures:
    """Lookup tables holding the latest features of each user and business.

    Profiles and reviews are joined first, so the much larger pairs table is joined only twice.
    """

    def __init__(self, users: DataFrame, businesses: DataFrame, reviews: DataFrame):
        user_features = latest_per_key(users, ["user_id"]).join(
            latest_per_key(reviews, ["user_id"]), "user_id", "full"
        )
        self.users, self.businesses = run_concurrently(
            users.sparkSession,
            lambda: materialize(user_features, "user_features", large=True),
            lambda: materialize(
                latest_per_key(businesses, ["business_id"]), "business_features"
            ),
        )

    @classmethod
    def from_stored(
        cls, user_profiles: DataFrame, businesses: DataFrame, reviews: DataFrame
    ) -> "SideFeatures":
        """Build the lookup tables from the stored user, business and review tables."""
        return cls(
            user_feature_records(user_profiles),
            business_feature_records(businesses),
            review_feature_records(reviews),
        )

    def attach(self, pairs: DataFrame, skew_from: DataFrame | None = None) -> DataFrame:
        """Left join all features onto ``pairs``. A missing record leaves its features null."""
        joined = join_user_and_business(
            pairs, self.users, self.businesses, skew_from=skew_from
        )
        return joined.select(*pairs.columns, *FEATURES)

    def training_table(self, ratings: DataFrame) -> DataFrame:
        """Return the valid ratings with their features, with ``stars`` renamed to ``label``."""
        features_df = self.attach(filter_valid_rows(ratings))
        return features_df.withColumn("label", F.col("stars")).drop("stars")

    def request_table(self, requests: DataFrame) -> DataFrame:
        """Return the distinct requested pairs with their features, excluding ``stars``."""
        return self.attach(distinct_pairs(requests), skew_from=drop_null_ids(requests))

    def complete_request_table(
        self, ratings: DataFrame, requests: DataFrame
    ) -> DataFrame:
        """Return ``request_table`` with missing values imputed from ``training_table`` means."""

        def compute_weighted_means(df: DataFrame) -> dict:
            names = df.drop("weight").columns
            finite_df = df.select(
                "weight", *(finite_or(name).alias(name) for name in names)
            )
            mean_exprs = (
                f"sum({n} * weight) / sum(nvl2({n}, weight, NULL)) AS {n}"
                for n in names
            )
            return finite_df.selectExpr(*mean_exprs).first().asDict()

        tasks = (
            partial(compute_weighted_means, df) for df in self._weighted_sides(ratings)
        )
        means = ChainMap(*run_concurrently(ratings.sparkSession, *tasks))

        def impute(name: str) -> Column:
            mean = imputation_value(means[name])
            is_never_nan = name in BUSINESS_FEATURES
            return (
                F.coalesce(name, F.lit(mean)) if is_never_nan else finite_or(name, mean)
            )

        return self.request_table(requests).withColumns(
            {name: impute(name) for name in FEATURES}
        )

    def training_quantiles(
        self, ratings: DataFrame, percentiles: Sequence[int]
    ) -> DataFrame:
        """Compute approximate quantiles and exact missing counts per ``training_table`` feature."""
        return _with_feature_names(
            weighted_quantiles(self.value_counts(ratings), "feature_no", percentiles)
        )

    def value_counts(self, ratings: DataFrame) -> DataFrame:
        """Count ``training_table`` rows per feature value, as ``feature_no, value, weight``.

        Missing and non-finite values are counted under null.
        """
        # Zero-weight rows keep every feature in the report when there are no ratings.
        values = ratings.sparkSession.range(len(FEATURES), numPartitions=1).selectExpr(
            "int(id) AS feature_no", "0L AS weight", "double(NULL) AS value"
        )
        for df in self._weighted_sides(ratings):
            names = df.drop("weight").columns
            exploded = df.select(
                "weight", F.posexplode(F.array(*names)).alias("place", "value")
            )
            feature_no = F.get(F.lit([FEATURES.index(name) for name in names]), "place")
            values = values.union(
                exploded.select(feature_no, "weight", finite_or("value"))
            )
        return values.groupBy("feature_no", "value").agg(
            F.sum("weight").alias("weight")
        )

    def _weighted_sides(self, ratings: DataFrame) -> list[DataFrame]:
        """Return the user and business feature tables, with each rating count as ``weight``.

        Weighted statistics over these match those of the training table, which avoids building it.
        """
        return [
            filter_valid_rows(ratings)
            .groupBy(key)
            .agg(F.count("*").alias("weight"))
            .join(lookup_df, key, "left")
            .drop(key)
            for key, lookup_df in zip(PAIR_KEYS, (self.users, self.businesses))
        ]


def compute_drift(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Compare two ``value_counts`` by sample size and exact Kolmogorov-Smirnov distance."""
    samples = {"stored": stored, "delivered": delivered}
    renamed_dfs = (
        df.withColumnRenamed("weight", sample) for sample, df in samples.items()
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), renamed_dfs
    )
    counts = combined.groupBy("feature_no", "value").agg(
        *(total(F.col(s)).alias(s) for s in samples)
    )
    counts = materialize(counts, "value_counts")
    sample_sizes = counts.groupBy("feature_no").agg(
        *(
            total(F.when(condition, F.col(sample))).alias(f"n_{sample}{suffix}")
            for sample in samples
            for suffix, condition in (
                ("", F.isnotnull("value")),
                ("_missing", F.isnull("value")),
            )
        )
    )
    sum_cols = {f"{sample}_below": F.col(sample) for sample in samples}
    cumulative = with_exclusive_prefix_sums(
        counts.dropna(), ["feature_no"], ["value"], **sum_cols
    )
    stored_cdf, delivered_cdf = (
        F.try_divide(F.col(f"{s}_below") + F.col(s), F.col(f"n_{s}")) for s in samples
    )
    # Safe to broadcast: sample_sizes has one row per feature.
    by_feature = cumulative.join(F.broadcast(sample_sizes), "feature_no").groupBy(
        "feature_no"
    )
    ks_distances = by_feature.agg(
        F.max(F.abs(stored_cdf - delivered_cdf)).alias("max_gap")
    )
    return _with_feature_names(sample_sizes.join(ks_distances, "feature_no", "left"))


def _with_feature_names(report: DataFrame) -> DataFrame:
    feature_name = F.get(F.lit(list(FEATURES)), "feature_no").alias("feature")
    return report.select(feature_name, "*").drop("feature_no")


def coverage_gaps(
    sources: Mapping[str, DataFrame],
    users: DataFrame,
    businesses: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """Return the distinct pairs in each source that lack a user, business or review record."""
    user_flags = (
        users.select("user_id", F.lit(True).alias("is_profile"))
        .union(reviews.select("user_id", F.lit(False)))
        .groupBy("user_id")
        .agg(
            F.bool_or("is_profile").alias("has_user"),
            F.bool_or(~F.col("is_profile")).alias("has_review"),
        )
    )
    business_flags = businesses.select(
        "business_id", F.lit(True).alias("has_business")
    ).distinct()
    flag_cols = ["has_user", "has_business", "has_review"]
    flagged = join_user_and_business(
        drop_null_ids(_union_sources(sources)).drop("stars"), user_flags, business_flags
    )
    unmatched = flagged.fillna(False, flag_cols).filter(~F.least(*flag_cols))
    return unmatched.select("source_table", *PAIR_KEYS, *flag_cols).distinct()


def label_leakage(sources: Mapping[str, DataFrame], reviews: DataFrame) -> DataFrame:
    """Measure how often the ``r_stars`` feature leaks the label.

    The feature comes from the user's latest review, and ``same_business`` indicates whether that
    review is of the business being rated. ``n_equal`` counts the labelled rows whose stars equal
    the feature. If training has many more such rows than the held-out data, the model relies too
    heavily on the feature.
    """
    latest_reviews = latest_per_key(
        reviews.select("seq", *PAIR_KEYS, "stars"), ["user_id"]
    )
    latest_reviews = latest_reviews.toDF("user_id", "reviewed_business", "r_stars")
    same_business = F.col("business_id").eqNullSafe(F.col("reviewed_business"))
    return (
        lookup_join(
            filter_valid_rows(_union_sources(sources)),
            latest_reviews,
            ["user_id"],
            "left",
        )
        .groupBy("source_table", same_business.alias("same_business"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("stars") == F.col("r_stars")).alias("n_equal"),
        )
    )


def _union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(name).alias("source_table"), *PAIR_KEYS, "stars")
        for name, df in sources.items()
    )
    return reduce(DataFrame.union, tagged_dfs)
