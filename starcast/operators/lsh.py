"""Find similar businesses with MinHash locality-sensitive hashing (LSH) over their rater sets.

With 32 bands of 2 rows, a pair with similarity 0.5 shares a band with probability 0.9999
(Leskovec, Rajaraman and Ullman, *Mining of Massive Datasets*, chapter 3).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions import minhash
from starcast.functions.errors import total
from starcast.operators import jaccard
from starcast.operators.blocks import Blocks, meet
from starcast.operators.copies import Copies
from starcast.operators.evaluation import build_summary_rows, with_precision_recall
from starcast.operators.jaccard import THRESHOLD, RaterSets
from starcast.operators.overlaps import count_co_raters
from starcast.operators.ratings import drop_null_ids
from starcast.operators.skew import (
    repartition_with_salt,
    lookup_join,
    join_on_both_keys,
)
from starcast.sources.scratch import materialize

BAND_ROWS = 2
N_BANDS = minhash.N_HASHES // BAND_ROWS


def compute_signatures(ratings: DataFrame) -> DataFrame:
    """Return ``business_id, signature``. Needs no deduplication and supports streaming input."""
    return _aggregate_signatures(drop_null_ids(ratings), "user_id", ["business_id"])


def candidate_pairs(signatures: DataFrame, band_rows: int = BAND_ROWS) -> DataFrame:
    """Return business pairs that match on at least one band, with the count as ``n_bands``."""
    duplicates = Copies(signatures)
    matches = _band_matches(duplicates.classes.select("item", "signature"), band_rows)
    match_counts = matches.select(
        "item_1", "item_2", F.bit_count("band_bits").alias("n_bands")
    )
    total_bands = F.size(minhash.band_hashes(F.col("signature"), band_rows))
    return duplicates.expand(match_counts.union(duplicates.self_pairs(total_bands)))


def similar_pairs(
    rater_sets: RaterSets, threshold: float = THRESHOLD, band_rows: int = BAND_ROWS
) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity is at least ``threshold``.

    Hot buckets are not expanded into all pairs. Instead, the similar pairs among their businesses
    are computed first and then filtered to those sharing a band, which gives the same result.
    """
    signatures = materialize(
        _aggregate_signatures(rater_sets.cells, "user", ["item", "n_raters"]),
        "signatures",
    )
    buckets = _build_buckets(signatures, band_rows)
    size_filtered = _pairs_in_buckets(buckets.small()).filter(
        jaccard.sizes_allow(F.col("a"), F.col("b"), threshold)
    )
    candidates = jaccard.sized_pairs(size_filtered).distinct()
    scored = jaccard.with_similarity(count_co_raters(candidates, rater_sets.cells))
    similar = scored.filter(F.col("similarity") >= threshold)
    if buckets.any_split:
        hot_bucket_items = buckets.large().flat().select("item").distinct()
        hot_cells = materialize(
            lookup_join(rater_sets.cells, hot_bucket_items, ["item"]), "crowd"
        )
        hot_pairs = materialize(
            jaccard.similar_classes(hot_cells, threshold), "crowd_pairs"
        )
        item_bands = signatures.select(
            "item", minhash.band_hashes(F.col("signature"), band_rows).alias("bands")
        )
        n_bands = minhash.count_matching_positions(F.col("bands_1"), F.col("bands_2"))
        same_bucket_pairs = join_on_both_keys(hot_pairs, item_bands, "item").filter(
            n_bands > 0
        )
        similar = similar.union(same_bucket_pairs.select(similar.columns)).distinct()
    return rater_sets.copies.expand(
        similar.unionByName(rater_sets.equal_pairs()).drop("n_common")
    )


def estimate_similar_pairs(signatures: DataFrame) -> DataFrame:
    """Return the pairs whose ``estimate``, the fraction of matching signature values, exceeds 0.5.

    Such a pair must match on at least one two-row band, so banding causes no false negatives.
    """
    duplicates = Copies(signatures)
    unique_signatures = duplicates.classes.select("item", "signature")
    candidates = materialize(
        _band_matches(unique_signatures, 2).drop("band_bits"), "candidates"
    )
    estimate = minhash.count_matching_positions(
        F.col("signature_1"), F.col("signature_2")
    ) / F.size("signature_1")
    pairs = join_on_both_keys(candidates, unique_signatures, "item")
    similar = pairs.select("item_1", "item_2", estimate.alias("estimate")).filter(
        "estimate > 0.5"
    )
    return duplicates.expand(similar.union(duplicates.self_pairs(F.lit(1.0))))


def evaluate_band_configs(
    rater_sets: RaterSets,
    threshold: float = THRESHOLD,
    band_rows: Sequence[int] = (2, 4, 8),
) -> DataFrame:
    """Compute precision and recall of unverified candidates against exact pairs, per band size.

    A wide band matches only if all its narrow bands do, so one pass covers every configuration.
    """
    if any(size % BAND_ROWS or minhash.N_HASHES % size for size in band_rows):
        raise ValueError(f"Band sizes must be even and divide {minhash.N_HASHES}")
    signatures = materialize(
        _aggregate_signatures(rater_sets.cells, "user", ["item"]), "signatures"
    )
    ground_truth = jaccard.similar_classes(rater_sets.cells, threshold).select(
        "item_1", "item_2", F.lit(True).alias("is_true")
    )
    labelled = _band_matches(signatures, BAND_ROWS).join(
        ground_truth, ["item_1", "item_2"], "full"
    )
    identical_pairs = rater_sets.copies.self_pairs(F.lit(2**N_BANDS - 1), F.lit(True))

    def count_pairs(condition: Column) -> Column:
        return total(F.when(condition, F.col("n_pairs")))

    def build_metrics(band_size: int) -> list[Column]:
        is_candidate = minhash.has_matching_wide_band(
            F.col("band_bits"), N_BANDS, band_size // BAND_ROWS
        )
        return [
            F.lit(minhash.N_HASHES // band_size).alias("n_bands"),
            F.lit(band_size).alias("band_rows"),
            count_pairs(F.col("is_true")).alias("n_true"),
            count_pairs(is_candidate).alias("n_candidates"),
            count_pairs(is_candidate & F.col("is_true")).alias("n_hits"),
        ]

    counts = build_summary_rows(
        rater_sets.copies.with_pair_counts(labelled.union(identical_pairs)),
        map(build_metrics, band_rows),
    )
    return with_precision_recall(counts, found="n_candidates", wanted="n_true")


def _aggregate_signatures(df: DataFrame, member_col: str, keys: list[str]) -> DataFrame:
    """Compute each key's MinHash signature from ``member_col``, which holds raw or hashed ids."""
    is_hashed = member_col == "user" and dict(df.dtypes)[member_col] == "bigint"
    hashed = df.select(
        *keys, (F.col if is_hashed else F.xxhash64)(member_col).alias("member")
    )
    if not df.isStreaming:
        # Repartition first: a map task sees few rows per business, so map-side partial
        # signatures would be larger than the rows they replace.
        hashed = repartition_with_salt(hashed, keys)
    return hashed.groupBy(keys).agg(
        minhash.minhash_signature("member").alias("signature")
    )


def _build_buckets(signatures: DataFrame, band_rows: int) -> Blocks:
    """Group items into LSH buckets by band hash. Entries keep their other columns and ``band``."""
    bands = F.posexplode(minhash.band_hashes(F.col("signature"), band_rows)).alias(
        "band", "values"
    )
    banded = signatures.select("*", bands, F.lit(True).alias("in_focus")).drop(
        "signature"
    )
    return Blocks.pack(
        banded.withColumn("band_no", F.col("band")), ["values", "band_no"]
    )


def _pairs_in_buckets(buckets: Blocks) -> DataFrame:
    """Return the entry pairs ``a, b`` within each bucket where ``a.item < b.item``."""
    return meet(buckets.stripes()).filter("a.item < b.item")


def _band_matches(signatures: DataFrame, band_rows: int) -> DataFrame:
    """Return pairs ``item_1 < item_2`` with ``band_bits``, a bitmask of their matching bands."""
    pairs = _pairs_in_buckets(_build_buckets(signatures, band_rows))
    bits = pairs.selectExpr(
        "a.item AS item_1", "b.item AS item_2", "shiftleft(1L, a.band) AS bit"
    )
    return bits.groupBy("item_1", "item_2").agg(F.bit_or("bit").alias("band_bits"))
