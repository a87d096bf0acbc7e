"""Near-duplicate detection using 64-bit SimHash fingerprints of word shingles (Charikar 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starcast.llm.corpus import (
    DOC_KEY,
    attach,
    document_key,
    temp_column_name,
    text_bytes,
)
from starcast.llm.popcount_join import find_spanning_edges
from starcast.llm.tasks import make_text_udf
from starcast.operators.components import connected_components
from starcast.operators.skew import lookup_join
from starcast.sources.scratch import materialize

_HASH_SEED = 42
_SHINGLES_PER_CHUNK = 50_000


def simhash_fingerprint(spark: SparkSession, shingle_words: int = 4) -> Column:
    """Return the SimHash of ``text`` as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters
    are lowercased, words are split on ASCII whitespace, and every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words forms a single shingle. A null or blank text has
    fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> list[int]:
        return [_simhash(text, shingle_words) for text in texts.to_pylist()]

    return make_text_udf(spark, compute_fingerprints, "long")(text_bytes())


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row, including duplicate rows.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    lowest ``doc_id`` in the connected component. Rows are connected only by their text, never by a
    shared id. Rows with a null id are clustered like any other; a component containing only such
    rows has a null ``component_id``.
    """
    fingerprints, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    component_ids = clusters.groupBy("root").agg(
        F.min("lowest_id").alias("component_id")
    )
    labeled = lookup_join(
        clusters.select("fingerprint", "root"), component_ids, ["root"]
    )
    components = materialize(labeled.drop("root"), "components")
    members = lookup_join(
        fingerprints.select("doc_id", "fingerprint"), components, ["fingerprint"]
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with its columns unchanged.

    The row with the lowest ``doc_id`` is kept, nulls last. Ties are broken by row content.
    """
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = (
        clusters.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    tiebreak_cols = [
        F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name != "text"
    ]
    row_number_col = temp_column_name()

    def rank_duplicates(key: Column) -> dict[str, Column]:
        key_window = Window.partitionBy(*(key[field] for field in DOC_KEY))
        return {
            row_number_col: F.row_number().over(
                key_window.orderBy(F.struct(*tiebreak_cols).cast("string"))
            )
        }

    ranked = attach(docs, materialize(canonical_keys, "kept"), rank_duplicates, "inner")
    return ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints, and the distinct fingerprints with their component ``root``.

    Fingerprints are deduplicated before the similarity search, so exact copies add no cost to it.
    """
    fingerprint = simhash_fingerprint(docs.sparkSession, shingle_words).alias(
        "fingerprint"
    )
    fingerprints = materialize(
        docs.select("doc_id", *document_key(), fingerprint), "fingerprints"
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("lowest_id"), F.min(F.struct(*DOC_KEY)).alias("first")
    )
    distinct = materialize(distinct, "distinct_fingerprints")
    roots = connected_components(find_spanning_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    clusters = distinct.join(roots, "fingerprint", "left")
    return fingerprints, clusters.withColumn("root", F.coalesce("root", "fingerprint"))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_HASH_SEED)
    )
    bit_votes = np.zeros(64, np.int64)
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(chunk)
    return int(np.packbits(bit_votes > 0).view("<i8")[0])
