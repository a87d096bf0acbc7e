"""Dictionary encoding of user and business ids as dense indices (``kind, entity_id, idx``)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.ranking import distributed_row_number
from starcast.operators.ratings import explode_by_entity
from starcast.operators.skew import join_lookup_tables, join_user_and_business
from starcast.schema import ENTITY_KEYS, PAIR_KEYS


def distinct_entity_ids(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct users and businesses, flagged with ``in_ratings`` and ``in_requests``."""
    all_pairs = ratings.select(*PAIR_KEYS, F.lit(True).alias("is_rating")).union(
        requests.select(*PAIR_KEYS, F.lit(False))
    )
    return (
        explode_by_entity(all_pairs)
        .filter(F.isnotnull("entity_id"))
        .groupBy(ENTITY_KEYS)
        .agg(
            F.bool_or("is_rating").alias("in_ratings"),
            F.bool_or(~F.col("is_rating")).alias("in_requests"),
        )
    )


def build_id_dictionary(ratings: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign zero-based indices per ``kind``, in id order so that rebuilds are deterministic."""
    indexed = distributed_row_number(
        distinct_entity_ids(ratings, requests), ["kind"], ["entity_id"], "idx"
    )
    return indexed.select(
        *ENTITY_KEYS, (F.col("idx") - 1).alias("idx"), "in_ratings", "in_requests"
    )


def new_dictionary_entries(dictionary: DataFrame, pairs: DataFrame) -> DataFrame:
    """Index the ids in ``pairs`` missing from ``dictionary``, after each kind's highest index."""
    entity_ids = explode_by_entity(pairs.select(PAIR_KEYS)).dropna().distinct()
    new_ids = entity_ids.join(dictionary, ENTITY_KEYS, "left_anti")
    indexed = distributed_row_number(new_ids, ["kind"], ["entity_id"], "place")
    offsets = dictionary.groupBy("kind").agg(F.max("idx").alias("last_idx"))
    idx = F.coalesce("last_idx", F.lit(-1)) + F.col("place")
    # There are only two kinds, so the broadcast table has at most two rows.
    return indexed.join(F.broadcast(offsets), "kind", "left").select(
        *ENTITY_KEYS, idx.alias("idx")
    )


def encode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace the ids with ``user_idx`` and ``business_idx``. Null or unknown ids map to null."""
    return join_user_and_business(
        df,
        _dictionary_for_kind(dictionary, "user"),
        _dictionary_for_kind(dictionary, "business"),
    ).drop(*PAIR_KEYS)


def decode(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the original ids by looking up ``user_idx`` and ``business_idx``."""
    lookups = {
        f"{kind}_idx": _dictionary_for_kind(dictionary, kind)
        for kind in ("user", "business")
    }
    return join_lookup_tables(df, lookups)


def _dictionary_for_kind(dictionary: DataFrame, kind: str) -> DataFrame:
    return dictionary.filter(F.col("kind") == kind).select(
        F.col("entity_id").alias(f"{kind}_id"), F.col("idx").alias(f"{kind}_idx")
    )
