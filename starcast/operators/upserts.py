"""Upsert a delivery (a batch of incoming records) into stored tables.

Each function commits once per table and writes only incoming or affected rows. Upserts are
idempotent: reapplying a delivery changes no stored value, so an interrupted run can be retried.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators import ids, jaccard, pearson
from starcast.operators.matrix import RatingMatrix
from starcast.operators.ranking import latest_per_key
from starcast.operators.ratings import distinct_pairs, rating_cells
from starcast.operators.skew import join_on_both_keys
from starcast.schema import (
    BUSINESS_PAIR_KEYS,
    ENTITY_KEYS,
    PAIR_KEYS,
    REVIEW_FEATURES,
    USER_FEATURES,
)
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.scratch import materialize

# The user feature columns owned by each source, keyed by the column that records their provenance.
_USER_FEATURES_BY_SOURCE = {
    "profile_source": USER_FEATURES,
    "review_source": REVIEW_FEATURES,
}


def merge_ratings(table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Upsert ratings; return the table with ``outcome`` inserted, updated or unchanged."""
    existing = table.read().withColumnRenamed("stars", "stored_stars")
    changes = (
        rating_cells(incoming)
        .join(existing, PAIR_KEYS, "left")
        .filter("NOT stars <=> stored_stars")
    )
    outcome = F.when(F.isnull("stored_stars"), "inserted").otherwise("updated")
    return _upsert_with_outcome(
        table, changes.withColumn("outcome", outcome), "unchanged"
    )


def merge_businesses(table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Upsert business features; return the table with ``outcome`` inserted, replaced or kept."""
    existing = table.read().select("business_id", F.lit("replaced").alias("outcome"))
    changes = latest_per_key(incoming, ["business_id"]).join(
        existing, "business_id", "left"
    )
    return _upsert_with_outcome(table, changes.fillna({"outcome": "inserted"}), "kept")


def _upsert_with_outcome(
    table: KeyedTable, changes: DataFrame, default_outcome: str
) -> DataFrame:
    changes = materialize(changes, "changes")
    table.upsert(changes)
    outcomes = changes.select(*table.keys, "outcome")
    return (
        table.read()
        .join(outcomes, table.keys, "left")
        .fillna({"outcome": default_outcome})
    )


def build_user_features(users: DataFrame, reviews: DataFrame, source: str) -> DataFrame:
    """Join each user's latest profile and review, each tagged ``source``, or ``none`` if absent."""
    latest_profiles, latest_reviews = (
        latest_per_key(df, ["user_id"]).withColumn(source_col, F.lit(source))
        for source_col, df in zip(_USER_FEATURES_BY_SOURCE, (users, reviews))
    )
    merged = latest_profiles.join(latest_reviews, "user_id", "full").fillna(
        "none", list(_USER_FEATURES_BY_SOURCE)
    )
    return merged.select(
        "user_id", *_USER_FEATURES_BY_SOURCE, *USER_FEATURES, *REVIEW_FEATURES
    )


def merge_user_features(
    table: KeyedTable, users: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Upsert profiles and reviews, each into its own columns only, and return the table.

    Either input may be empty, so the two files can also be applied separately, in any order.
    """
    incoming = build_user_features(users, reviews, "delivery").alias("new")
    joined = incoming.join(table.read().alias("old"), "user_id", "left")
    merged_cols = (
        F.when(F.col(f"new.{source_col}") == "delivery", F.col(f"new.{name}"))
        .otherwise(F.col(f"old.{name}"))
        .alias(name)
        for source_col, feature_cols in _USER_FEATURES_BY_SOURCE.items()
        for name in (source_col, *feature_cols)
    )
    table.upsert(
        joined.select("user_id", *merged_cols).fillna(
            "none", list(_USER_FEATURES_BY_SOURCE)
        )
    )
    return table.read()


def extend_dictionary(table: KeyedTable, pairs: DataFrame) -> DataFrame:
    """Assign indexes to the new ids in ``pairs``; return the table with each id's ``old_idx``."""
    existing = table.read()
    table.upsert(ids.new_dictionary_entries(existing, pairs))
    extended = table.read().join(
        existing.withColumnRenamed("idx", "old_idx"), ENTITY_KEYS, "left"
    )
    return extended.select(
        *ENTITY_KEYS, F.isnull("old_idx").alias("is_new"), "old_idx", "idx"
    )


def update_correlations(
    ratings: KeyedTable, similarities: KeyedTable, incoming: DataFrame
) -> DataFrame:
    """Upsert ratings and recompute the Pearson pairs of every business in ``incoming``.

    A rating changes its business's mean, which affects all of that business's pairs but no others.
    Returns the recomputed pairs with their ``old_pearson``.
    """
    cells = materialize(rating_cells(incoming), "delivered")
    matrix = RatingMatrix.from_ratings(
        _upsert_and_union_existing(ratings, cells), focus=cells
    )
    recomputed = pearson.pearson_table(matrix)
    existing = similarities.read().select(
        *BUSINESS_PAIR_KEYS, F.col("pearson").alias("old_pearson")
    )
    changes = materialize(
        recomputed.join(existing, BUSINESS_PAIR_KEYS, "left"), "changes", large=True
    )
    similarities.upsert(changes)
    return changes.select(*BUSINESS_PAIR_KEYS, "n_common", "old_pearson", "pearson")


def update_similar_pairs(
    rated_pairs: KeyedTable,
    similarities: KeyedTable,
    incoming: DataFrame,
    threshold: float = jaccard.THRESHOLD,
) -> DataFrame:
    """Upsert rated pairs and recompute the similar pairs of every business in ``incoming``.

    Returns all pairs that are similar before or after, with ``outcome`` added, removed or kept.
    """
    incoming_pairs = materialize(distinct_pairs(incoming), "delivered")
    rater_sets = jaccard.RaterSets(
        _upsert_and_union_existing(rated_pairs, incoming_pairs), focus=incoming_pairs
    )
    recomputed = materialize(jaccard.similar_pairs(rater_sets, threshold), "changes")

    existing = similarities.read()
    affected_ids = incoming_pairs.select(
        "business_id", F.lit(True).alias("touched")
    ).distinct()
    affected_pairs = join_on_both_keys(existing, affected_ids, "business_id").filter(
        "touched_1 OR touched_2"
    )
    similarities.upsert(
        recomputed,
        removed=affected_pairs.join(recomputed, BUSINESS_PAIR_KEYS, "left_anti"),
    )

    before = existing.withColumnRenamed("similarity", "old_similarity")
    after = similarities.read().withColumnRenamed("similarity", "new_similarity")
    outcome = (
        F.when(F.isnull("old_similarity"), "added")
        .when(F.isnull("new_similarity"), "removed")
        .otherwise("kept")
    )
    return before.join(after, BUSINESS_PAIR_KEYS, "full").withColumn("outcome", outcome)


def _upsert_and_union_existing(table: KeyedTable, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming``; return its rows with ``seq`` 1 and all pre-existing rows with ``seq`` 0.

    This lets a caller that deduplicates anyway skip the join that filters out superseded rows.
    """
    combined = incoming.withColumn("seq", F.lit(1))
    if table.exists():
        combined = (
            table.read()
            .select(*incoming.columns, F.lit(0).alias("seq"))
            .union(combined)
        )
    table.upsert(incoming)
    return combined
