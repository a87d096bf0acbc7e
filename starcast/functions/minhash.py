"""MinHash signatures and LSH banding (Broder 1997; Indyk and Motwani 1998)."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

N_HASHES = 64


def minhash_signature(member_hash: str, n_hashes: int = N_HASHES) -> Column:
    """Aggregate a group into its MinHash signature: the minimum value of each hash function."""
    return F.array(
        *(F.min(F.xxhash64(F.lit(seed), member_hash)) for seed in range(n_hashes))
    )


def band_hashes(signature: Column, rows_per_band: int) -> Column:
    """Return a 64-bit hash of each band of ``rows_per_band`` consecutive signature values."""
    starts = F.sequence(
        F.lit(1), F.size(signature) - rows_per_band + 1, F.lit(rows_per_band)
    )
    return F.transform(
        starts, lambda start: F.xxhash64(F.slice(signature, start, rows_per_band))
    )


def count_matching_positions(left: Column, right: Column) -> Column:
    """Count the positions at which two arrays have equal values."""
    return F.size(F.array_remove(F.zip_with(left, right, lambda a, b: a == b), False))


def has_matching_wide_band(match_mask: Column, n_bands: int, width: int) -> Column:
    """Check whether a bitmask of matching bands has an aligned run of ``width`` set bits."""
    run_mask = (1 << width) - 1
    return reduce(
        or_,
        (
            F.shiftrightunsigned(match_mask, start).bitwiseAND(run_mask) == run_mask
            for start in range(0, n_bands, width)
        ),
    )
