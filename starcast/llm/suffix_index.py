"""An incremental index of sparse suffix arrays using the logarithmic method (Bentley and Saxe 1980).

Every window of ``min_bytes`` bytes selects one anchor position based only on its content
(winnowing, Schleimer et al. 2003), so identical windows select the same anchor wherever they occur.
Only the suffixes at anchors are indexed, about one in 80, and no duplicate window is missed. An
entry's context is the span of text covered by the windows that selected its anchor.

Each level is a sharded suffix array, with each shard sorted by a fixed-length prefix. Entries are
hash-partitioned on that prefix, so one task can scan and merge the same shard of every level.
Entries with the same prefix are reported and deduplicated at every merge, starting map-side in the
task that read them. A very frequent passage therefore costs the index no more than a rare one.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starcast.llm.corpus import document_key, text_bytes
from starcast.llm.tasks import map_batches, chunk_slices, run_starts
from starcast.session import get_shuffle_partitions
from starcast.sources.filesystem import Location
from starcast.sources.scratch import materialize, drop_materialized

# Entries are shuffled and stored in packed blocks, each holding matches or part of a suffix array.
_BLOCK_SCHEMA = "shard int, is_match boolean, entries binary"
_MATCH_SCHEMA = "seed long, context long, start int, end int, doc long, version long"
_ENTRIES_PER_BLOCK = 1 << 14
_WINDOWS_AT_ONCE = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class IndexLevel:
    """The suffix array of ``n_batches`` batches. ``name`` is its directory name once saved."""

    blocks: DataFrame
    n_batches: int
    name: str | None = None

    @property
    def array(self) -> DataFrame:
        return self.blocks.filter("NOT is_match")


@dataclass
class SuffixIndex:
    """An index with levels of 1, 2, 4, ... batches, so each entry is merged only O(log n) times.

    The index is about as large as the indexed text, and each task holds one shard in memory.
    ``n_shards`` defaults to the shuffle partition count of the session that adds the first batch.
    """

    min_bytes: int = 200
    n_shards: int | None = None
    levels: list[IndexLevel] = field(default_factory=list)

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return the entries, new or existing, that match for the first time.

        Entries match if their suffixes have the same prefix; ``seed`` is a hash of that prefix.
        Across all batches, every entry that has a match is returned exactly once.
        """
        self.n_shards = self.n_shards or get_shuffle_partitions(docs.sparkSession)
        n_batches, n_merged = 1, 0
        while (
            n_merged < len(self.levels)
            and self.levels[-1 - n_merged].n_batches == n_batches
        ):
            n_batches, n_merged = 2 * n_batches, n_merged + 1

        texts = docs.select(*document_key(), text_bytes().alias("text"))
        sorted_runs = map_batches(
            texts, partial(_sort_suffixes, self.min_bytes, self.n_shards), _BLOCK_SCHEMA
        )
        newest_first = [sorted_runs, *(level.array for level in reversed(self.levels))]
        with_age = (
            blocks.withColumn("age", F.lit(age))
            for age, blocks in enumerate(newest_first)
        )
        shards = reduce(DataFrame.union, with_age).repartitionById(
            self.n_shards, "shard"
        )
        merged = map_batches(
            shards, partial(_scan_and_merge, self.min_bytes, n_merged), _BLOCK_SCHEMA
        )
        merged = materialize(merged, "suffix_level", "zstd")
        drop_materialized(*(self.levels.pop().blocks for _ in range(n_merged)))
        self.levels.append(IndexLevel(merged, n_batches))
        matches = map_batches(
            merged.filter("is_match"),
            partial(_unpack_entries, self.min_bytes),
            _MATCH_SCHEMA,
        )
        return materialize(matches, "matches")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the levels missing from ``path``, then commit them by writing a state file."""
        index_dir = Location(spark, path)
        for i, level in enumerate(self.levels):
            if level.name not in index_dir.names():
                name = f"level-{uuid4().hex}"
                level.array.write.parquet(str(index_dir / name), compression="zstd")
                self.levels[i] = replace(level, name=name)
        levels = {level.name: level.n_batches for level in self.levels}
        state = {
            "min_bytes": self.min_bytes,
            "n_shards": self.n_shards,
            "levels": levels,
        }
        (
            index_dir / "states" / f"{len((index_dir / 'states').names()):09}.json"
        ).create_json(state)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SuffixIndex":
        """Load the latest version of the index committed by ``save``."""
        states_dir = Location(spark, path) / "states"
        state = (
            states_dir
            / max(name for name in states_dir.names() if name.endswith(".json"))
        ).read_json()
        levels = [
            IndexLevel(
                spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/{name}"),
                n_batches,
                name,
            )
            for name, n_batches in state["levels"].items()
        ]
        return cls(state["min_bytes"], state["n_shards"], levels)


def _sort_suffixes(
    min_bytes: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Build a suffix array for each Arrow batch of texts and partition it by shard."""
    dtype = _entry_dtype(min_bytes)

    def build_entries(rows: pa.RecordBatch) -> np.ndarray:
        records = zip(*(column.to_pylist() for column in rows.columns))
        entries = [
            (*e, *key, False)
            for *key, text in records
            for e in _build_text_entries(text, min_bytes)
        ]
        return np.array(entries, dtype)

    for batch in batches:
        suffix_array, matches = _merge_sorted_runs(
            [build_entries(batch[chunk]) for chunk in chunk_slices(batch["text"])]
        )
        shards = _seed_hashes(suffix_array) % n_shards
        order = np.argsort(shards, kind="stable")
        for start, end in pairwise([*run_starts(shards[order]), len(order)]):
            yield from _blocks(
                shards[order[start]], False, suffix_array[order[start:end]]
            )
        if len(matches):
            # Matches pass through the scan unchanged, so they can go to any shard.
            yield from _blocks(matches["doc"][0] % n_shards, True, matches)


def _scan_and_merge(
    min_bytes: int, n_merged: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Match a shard's new entries against all levels and merge in the newest ``n_merged`` levels."""
    matches = []
    runs_by_age = {0: [np.empty(0, _entry_dtype(min_bytes))]}
    shard = 0
    for block in (block for batch in batches for block in batch.to_pylist()):
        shard = block["shard"]
        entries = np.frombuffer(block["entries"], _entry_dtype(min_bytes))
        (
            matches if block["is_match"] else runs_by_age.setdefault(block["age"], [])
        ).append(entries)
    new_entries, intra_batch_matches = _merge_sorted_runs(runs_by_age.pop(0))
    to_merge = [new_entries]
    already_matched = np.zeros(len(new_entries), bool)
    for age in sorted(runs_by_age):
        old_entries = np.concatenate(
            sorted(runs_by_age.pop(age), key=lambda run: run["prefix"][0])
        )
        positions = np.minimum(
            old_entries["prefix"].searchsorted(new_entries["prefix"]),
            len(old_entries) - 1,
        )
        # A prefix that is also in a newer level was already reported when that level was added.
        is_hit = (
            old_entries["prefix"][positions] == new_entries["prefix"]
        ) & ~already_matched
        matches += [
            hits[~hits["reported"]]
            for hits in (old_entries[positions[is_hit]], new_entries[is_hit])
        ]
        new_entries["reported"] |= is_hit
        already_matched |= is_hit
        if age <= n_merged:
            to_merge.append(old_entries)
    yield from _blocks(shard, False, _merge_sorted_runs(to_merge)[0])
    yield from _blocks(shard, True, np.concatenate([intra_batch_matches, *matches]))


def _merge_sorted_runs(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted array of the first entry per prefix, and the matches not yet reported."""
    entries = np.concatenate(runs)
    entries = entries[np.argsort(entries["prefix"], kind="stable")]
    group_starts = run_starts(entries["prefix"])
    group_sizes = np.diff(group_starts, append=len(entries))
    deduplicated = entries[group_starts]
    deduplicated["reported"] |= group_sizes > 1
    return (
        deduplicated,
        entries[np.repeat(group_sizes > 1, group_sizes) & ~entries["reported"]],
    )


def _blocks(shard: int, is_match: bool, entries: np.ndarray) -> Iterator[list]:
    for start in range(0, len(entries), _ENTRIES_PER_BLOCK):
        yield [
            [shard],
            [is_match],
            [entries[start : start + _ENTRIES_PER_BLOCK].tobytes()],
        ]


def _unpack_entries(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for block in (block for batch in batches for block in batch["entries"]):
        entries = np.frombuffer(block.as_buffer(), _entry_dtype(min_bytes))
        yield [
            _seed_hashes(entries),
            *(entries[name].copy() for name in entries.dtype.names[1:-1]),
        ]


def _seed_hashes(entries: np.ndarray) -> np.ndarray:
    hashes = map(xxh3_64_intdigest, entries["prefix"].tolist())
    return np.fromiter(hashes, np.uint64).view(np.int64)


def _entry_dtype(min_bytes: int) -> np.dtype:
    names = ["prefix", "context", "start", "end", "doc", "version", "reported"]
    formats = [
        f"S{_sort_prefix_length(min_bytes)}",
        "<i8",
        "<i4",
        "<i4",
        "<i8",
        "<i8",
        "?",
    ]
    return np.dtype({"names": names, "formats": formats})


def _sort_prefix_length(min_bytes: int) -> int:
    """Return the number of leading bytes used as a suffix's sort key."""
    return max(min_bytes // 5, 1)


def _build_text_entries(text: bytes, min_bytes: int) -> list[tuple]:
    """Return ``prefix, context, start, end`` for the anchors of one text.

    A periodic text has an anchor in every period. Consecutive contexts that have already occurred
    twice in the text are guaranteed duplicates, so they are merged into one entry.
    """
    prefix_length = _sort_prefix_length(min_bytes)
    entries = []
    context_counts = Counter()
    in_duplicate_run = False
    for anchor, start, end in _find_anchors(text, min_bytes, prefix_length):
        context_hash = xxh3_64_intdigest(text[start:end]) - 2**63
        context_counts[context_hash] = n_seen = context_counts.get(context_hash, 0) + 1
        if in_duplicate_run and n_seen > 2:
            entries[-1] = (*entries[-1][:3], end)
        else:
            entries.append(
                (text[anchor : anchor + prefix_length], context_hash, start, end)
            )
        in_duplicate_run = n_seen > 2
    return entries


def _find_anchors(
    text: bytes, min_bytes: int, prefix_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each anchor position with the ``start, end`` range of its context.

    A window's anchor is its minimizer: the leftmost position with the lowest hash among those that
    have at least ``prefix_length`` bytes left in the window.
    """
    n_candidates = min_bytes - prefix_length + 1
    n_windows = len(text) - min_bytes + 1
    for offset in range(0, n_windows, _WINDOWS_AT_ONCE):
        n_positions = min(_WINDOWS_AT_ONCE, n_windows - offset) + n_candidates - 1
        padded = text[offset : offset + n_positions + 7] + bytes(7)
        kgrams = np.ndarray(n_positions, "<u8", padded, strides=1) << np.uint64(
            max(64 - 8 * prefix_length, 0)
        )
        minimizers = kgrams * _HASH_MULTIPLIER & ~_POSITION_MASK | np.arange(
            n_positions, dtype=np.uint64
        )
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        starts = run_starts(minimizers)
        ends = np.append(starts[1:], len(minimizers)) + min_bytes - 1
        local_positions = (minimizers[starts] & _POSITION_MASK, starts, ends)
        yield from zip(
            *((positions + offset).tolist() for positions in local_positions)
        )
