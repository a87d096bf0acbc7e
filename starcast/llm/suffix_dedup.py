"""Exact substring deduplication: remove every long repeated byte string (after Lee et al. 2022).

A ``SuffixIndex`` ingests the corpus in batches and reports candidate duplicates. Most candidates
lie in the interior of a duplicated span, where entire contexts match. Text is fetched and compared
window by window only at span boundaries, which makes the removed ranges exact to the byte.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starcast.functions.binding import let
from starcast.functions.shards import shard_count, assign_shard
from starcast.llm.corpus import DOC_KEY, attach, text_bytes
from starcast.llm.ranges import map_gaps, merge_ranges, total_length
from starcast.llm.suffix_index import SuffixIndex
from starcast.llm.tasks import map_batches, rebatch_by_group
from starcast.operators.skew import lookup_join
from starcast.session import get_block_size, session_settings
from starcast.sources.scratch import materialize, drop_materialized

# Every step is materialized, so shuffle files can be deleted without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_RANGE_COLUMNS = (*DOC_KEY, "start", "end")
_RANGE_SCHEMA = "doc long, version long, start int, end int"
_SHARD_KEY = ("seed", "shard")
_WINDOW_DIGEST_DTYPE = np.dtype(
    [("digest", "S16"), ("doc", "<i8"), ("version", "<i8"), ("start", "<i8")]
)


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, n_batches: int = 4
) -> DataFrame:
    """Remove duplicate substrings, adding ``n_bytes``, ``n_removed``, ``removed_runs``, ``kept``.

    A byte of the UTF-8 text is removed if it lies in a substring of length ``min_bytes`` that also
    occurs at another position, in the same text or another. All occurrences are removed, including
    overlapping ones. ``removed_runs`` holds the maximal removed ``start, end`` ranges. ``kept`` is
    the remaining text as binary, since a range may split a multi-byte character. Null text is
    treated as empty, and duplicate rows count as separate occurrences.

    The corpus is indexed in ``n_batches`` batches, which does not affect the result.
    """
    index = SuffixIndex(min_bytes)
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(n_batches))
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        matches = [
            index.add(docs.filter(bucket == batch_no)) for batch_no in range(n_batches)
        ]
        drop_materialized(*(level.blocks for level in index.levels))
        result = remove_matched_ranges(docs, matches, min_bytes)
    drop_materialized(*matches)
    return result


def remove_matched_ranges(
    docs: DataFrame, matches: Sequence[DataFrame], min_bytes: int
) -> DataFrame:
    """Compute the result of ``remove_duplicate_substrings`` from precomputed matches.

    ``matches`` must hold the output of ``SuffixIndex.add`` for every batch of ``docs``.
    """
    entries = reduce(DataFrame.union, matches)
    runs = _find_duplicate_runs(docs.select("doc_id", "text"), entries, min_bytes)

    def build_columns(match: Column) -> dict[str, Column]:
        removed_runs = F.coalesce(match["runs"], F.array())

        def remove_runs(text: Column) -> Column:
            segments = map_gaps(removed_runs, F.length(text), text.substr)
            return F.array_join(segments.cast("array<string>"), "").cast("binary")

        return {
            "n_bytes": F.length(text_bytes()).cast("long"),
            "n_removed": total_length(removed_runs),
            "removed_runs": removed_runs,
            "kept": let(text_bytes(), remove_runs),
        }

    return attach(docs, runs, build_columns)


def _find_duplicate_runs(
    docs: DataFrame, entries: DataFrame, min_bytes: int
) -> DataFrame:
    context_key = ["seed", "context"]
    contexts = entries.groupBy(context_key).agg(
        F.count("*").alias("n_copies"), F.min(F.struct(*_RANGE_COLUMNS)).alias("first")
    )
    contexts = materialize(
        contexts.select(*context_key, "n_copies", "first.*"), "contexts"
    )
    full_matches = lookup_join(
        entries,
        contexts.filter("n_copies > 1").select(context_key),
        context_key,
        "left_semi",
    )

    boundaries = materialize(_extract_context_texts(docs, contexts), "edges")
    in_shard = map_batches(
        _partition_by_shard(boundaries),
        partial(_find_duplicates_in_shard, min_bytes),
        _RANGE_SCHEMA,
    )
    cross_shard = _find_duplicates_across_shards(
        boundaries.filter("n_shards > 1"), min_bytes
    )
    ranges = full_matches.select(*_RANGE_COLUMNS).union(in_shard).union(cross_shard)
    runs = materialize(merge_ranges(ranges), "removed_runs")
    drop_materialized(contexts, boundaries)
    return runs


def _extract_context_texts(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """Fetch the ``text`` of each distinct context whose seed needs a window-level comparison.

    These are the seeds with multiple contexts, at least one of which occurs only once.
    """
    seed_stats = contexts.groupBy("seed").agg(
        F.count("*").alias("n_contexts"), F.min("n_copies").alias("fewest")
    )
    n_shards = shard_count("n_contexts", get_block_size(docs.sparkSession)).alias(
        "n_shards"
    )
    unresolved_seeds = seed_stats.filter("n_contexts > 1 AND fewest = 1").select(
        "seed", n_shards
    )
    shard = assign_shard("n_shards", "context").alias("shard")
    boundary = F.struct("seed", "n_shards", shard, "n_copies", *_RANGE_COLUMNS)
    by_document = lookup_join(
        contexts, materialize(unresolved_seeds, "seeds"), ["seed"]
    ).groupBy(*DOC_KEY)
    doc_boundaries = by_document.agg(F.collect_list(boundary).alias("all"))

    def with_context_text(boundaries: Column, text: Column) -> Column:
        return F.transform(
            boundaries,
            lambda x: x.withField(
                "text", text.substr(x["start"] + 1, x["end"] - x["start"])
            ),
        )

    def build_columns(match: Column) -> dict[str, Column]:
        return {"edges": let(text_bytes(), partial(with_context_text, match["all"]))}

    return (
        attach(docs, doc_boundaries, build_columns, "inner")
        .select(F.inline_outer("edges"))
        .distinct()
    )


def _partition_by_shard(df: DataFrame) -> DataFrame:
    return df.repartition(*_SHARD_KEY).sortWithinPartitions(*_SHARD_KEY)


def _find_duplicates_in_shard(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Compare sliding windows within each ``seed, shard`` group and yield the duplicate ranges."""
    for rows, bounds in rebatch_by_group(batches, *_SHARD_KEY):
        texts, is_unique = rows["text"].to_pylist(), rows["n_copies"].to_numpy() == 1
        duplicate_runs = [np.empty((0, 3), int)]
        for group_start, group_end in pairwise(bounds.tolist()):
            windows = [
                _sliding_windows(text, min_bytes)
                for text in texts[group_start:group_end]
            ]
            counts = Counter(chain.from_iterable(windows))
            for row_no in group_start + np.flatnonzero(
                is_unique[group_start:group_end]
            ):
                is_duplicate = (
                    np.array([1, *map(counts.get, windows[row_no - group_start]), 1])
                    > 1
                )
                runs = np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1]).reshape(
                    -1, 2
                )
                duplicate_runs.append(
                    np.column_stack([np.full(len(runs), row_no), runs])
                )
        row_nos, starts, stops = np.concatenate(duplicate_runs).T
        offset = rows["start"].to_numpy()[row_nos]
        keys = (rows[name].to_numpy()[row_nos] for name in DOC_KEY)
        yield [*keys, offset + starts, offset + stops + min_bytes - 1]


def _find_duplicates_across_shards(boundaries: DataFrame, min_bytes: int) -> DataFrame:
    """Find the windows that occur in more than one shard of a skewed seed.

    Duplicates within a shard are already handled, so each shard emits each distinct window once, as
    a 128-bit digest. The digests are hash-partitioned into the same number of shards, with one
    packed row per destination shard.
    """
    schema = "seed long, shard int, parcel binary"
    digests = map_batches(
        _partition_by_shard(boundaries),
        partial(_pack_window_digests, min_bytes),
        schema,
    )
    return map_batches(
        _partition_by_shard(digests),
        partial(_compare_window_digests, min_bytes),
        _RANGE_SCHEMA,
    )


def _pack_window_digests(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for rows, bounds in rebatch_by_group(batches, *_SHARD_KEY):
        for group_start, group_end in pairwise(bounds.tolist()):
            contexts, records_by_shard = rows[
                group_start:group_end
            ].to_pylist(), defaultdict(list)
            location_by_digest = {
                xxh3_128_digest(window): (context["doc"], context["version"], start)
                for context in contexts
                for start, window in enumerate(
                    _sliding_windows(context["text"], min_bytes), context["start"]
                )
            }
            for digest, location in location_by_digest.items():
                records_by_shard[crc32(digest) % contexts[0]["n_shards"]].append(
                    (digest, *location)
                )
            packed = [
                np.array(records, _WINDOW_DIGEST_DTYPE).tobytes()
                for records in records_by_shard.values()
            ]
            yield [[contexts[0]["seed"]] * len(packed), list(records_by_shard), packed]


def _compare_window_digests(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for rows, bounds in rebatch_by_group(batches, *_SHARD_KEY):
        for group_start, group_end in pairwise(bounds.tolist()):
            records = np.frombuffer(
                b"".join(rows["parcel"][group_start:group_end].to_pylist()),
                _WINDOW_DIGEST_DTYPE,
            )
            _, inverse, counts = np.unique(
                records["digest"], return_inverse=True, return_counts=True
            )
            duplicates = records[counts[inverse] > 1]
            yield [
                duplicates["doc"],
                duplicates["version"],
                duplicates["start"],
                duplicates["start"] + min_bytes,
            ]


def _sliding_windows(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(len(text) - size + 1)]
