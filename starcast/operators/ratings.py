"""Rating validation, means, per-entity rating lists and request classification."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.numbers import is_finite
from starcast.operators.ranking import distributed_row_number
from starcast.operators.skew import lookup_join, join_user_and_business
from starcast.schema import ENTITY_KEYS, PAIR_KEYS
from starcast.sources.scratch import materialize

# Fallback mean when there are no ratings.
DEFAULT_MEAN = 3.5
REQUEST_CASES = ("both_known", "new_user", "new_business", "both_new")


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``business_id``."""
    return df.filter(F.isnotnull("user_id") & F.isnotnull("business_id"))


def filter_valid_rows(df: DataFrame, value_col: str = "stars") -> DataFrame:
    """Keep rows with non-null ids and a finite ``value_col``."""
    return drop_null_ids(df).filter(is_finite(value_col))


def distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct (user, business) pairs with non-null ids."""
    return drop_null_ids(df).select(PAIR_KEYS).distinct()


def explode_by_entity(df: DataFrame) -> DataFrame:
    """Emit each row twice, keyed by the ``(kind, entity_id)`` of its user and of its business."""
    entity_structs = (
        F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("entity_id"))
        for kind in ("user", "business")
    )
    return df.select(F.inline(F.array(*entity_structs)), "*").drop(*PAIR_KEYS)


def with_focus_flag(businesses: DataFrame, focus: DataFrame | None) -> DataFrame:
    """Add ``in_focus``: true for the businesses in ``focus``, or for all if ``focus`` is None."""
    if focus is None:
        return businesses.withColumn("in_focus", F.lit(True))
    focus_ids = (
        focus.select("business_id").distinct().withColumn("in_focus", F.lit(True))
    )
    return businesses.join(focus_ids, "business_id", "left").fillna({"in_focus": False})


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each pair's latest valid rating, its ``last_seq`` and the pair's ``n_ratings``."""
    return (
        filter_valid_rows(ratings)
        .groupBy(PAIR_KEYS)
        .agg(
            F.max_by("stars", "seq").alias("stars"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("n_ratings"),
        )
    )


def rating_cells(ratings: DataFrame) -> DataFrame:
    """The rating matrix as ``(user_id, business_id, stars)``, one row per pair."""
    return latest_ratings(ratings).select(*PAIR_KEYS, "stars")


def means(ratings: DataFrame, key: str) -> DataFrame:
    """Return the count and mean of valid ratings per user or business, without deduplicating."""
    return _mean_stars(filter_valid_rows(ratings), key)


def entity_means(ratings: DataFrame) -> DataFrame:
    """Compute ``means`` for users and businesses in one pass. Supports streaming input."""
    return _mean_stars(explode_by_entity(filter_valid_rows(ratings)), *ENTITY_KEYS)


def _mean_stars(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_ratings"), F.avg("stars").alias("mean_stars")
    )


def entity_means_with_default(
    ratings: DataFrame,
    users: DataFrame,
    businesses: DataFrame,
    default: float = DEFAULT_MEAN,
) -> DataFrame:
    """Return a mean for every given user and business, or ``default`` if it has no ratings."""
    entities = users.select(
        F.lit("user").alias("kind"), F.col("user_id").alias("entity_id")
    ).union(businesses.select(F.lit("business"), "business_id"))
    joined = (
        entities.dropna().distinct().join(entity_means(ratings), ENTITY_KEYS, "left")
    )
    return joined.fillna({"n_ratings": 0, "mean_stars": default})


def rating_lists(ratings: DataFrame, group_key: str) -> DataFrame:
    """List all valid ratings per ``group_key`` (an id column) in file order, one row per entry."""
    (other_key,) = (key for key in PAIR_KEYS if key != group_key)
    entries = distributed_row_number(
        filter_valid_rows(ratings), [group_key], ["seq"], "entry_no", "n_entries"
    )
    return entries.select(group_key, "entry_no", other_key, "stars", "n_entries")


def rater_sets(ratings: DataFrame) -> DataFrame:
    """Return the binary matrix: each business's distinct users, one per row, and their count."""
    rated_pairs = materialize(distinct_pairs(ratings), "rated_pairs")
    set_sizes = rated_pairs.groupBy("business_id").agg(F.count("*").alias("n_users"))
    return lookup_join(
        rated_pairs, materialize(set_sizes, "set_sizes"), ["business_id"], "left"
    )


def request_case(user_known: Column, business_known: Column) -> Column:
    """Map the two flags to the matching label in ``REQUEST_CASES``."""
    return (
        F.when(user_known & business_known, "both_known")
        .when(business_known, "new_user")
        .when(user_known, "new_business")
        .otherwise("both_new")
    )


def classify_requests(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Classify each requested pair by whether its user, its business and the pair have ratings."""
    valid_ratings = filter_valid_rows(ratings)

    def flag_rated_keys(keys: list[str], flag_col: str) -> DataFrame:
        return valid_ratings.select(keys).distinct().withColumn(flag_col, F.lit(True))

    valid_requests = drop_null_ids(requests)
    pairs = valid_requests.groupBy(PAIR_KEYS).agg(F.count("*").alias("n_requests"))
    flagged = join_user_and_business(
        pairs.join(flag_rated_keys(PAIR_KEYS, "pair_seen"), PAIR_KEYS, "left"),
        flag_rated_keys(["user_id"], "user_seen"),
        flag_rated_keys(["business_id"], "business_seen"),
        skew_from=valid_requests,
    )
    return flagged.select(
        *PAIR_KEYS,
        request_case(F.isnotnull("user_seen"), F.isnotnull("business_seen")).alias(
            "request_case"
        ),
        F.isnotnull("pair_seen").alias("already_rated"),
        "n_requests",
    )
