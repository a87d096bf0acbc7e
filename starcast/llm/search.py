"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes the documents it reads, so the build needs no shuffle and posting lists are
bounded by the shard size. Document frequencies and lengths are aggregated over all shards, which
makes scores comparable across shards: merging the per-shard top ``k`` gives the global top ``k``.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.characters import code_points, tokenize_words
from starcast.llm.corpus import text_bytes
from starcast.llm.tasks import map_batches, chunk_slices
from starcast.llm.wand import Hits, PostingLists
from starcast.operators.ranking import top_per_group
from starcast.operators.skew import lookup_join
from starcast.session import session_settings
from starcast.sources.outputs import publish
from starcast.sources.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

# Each row holds one shard or one query block. Terms are space-separated, and the binary columns
# are packed integers: the list sizes and the concatenated lists.
_SHARD_SCHEMA = """
    n_docs long, n_words long, doc_ids array<long>, lengths binary,
    terms string, sizes binary, docs binary, counts binary
"""
_QUERY_BLOCK_SCHEMA = """
    query_ids array<long>, asked_terms string, idfs array<double>, asked_sizes binary, asked binary
"""
# Term scores are rounded up to a multiple of this, so identical documents tie across shards.
_SCORE_UNIT = 2.0**-32
# A shard joined with a query block is a row of many megabytes, so send one row per Arrow batch.
_SINGLE_ROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
# Zstandard frame magic number. It is negative as an int32, so it cannot match a stored value.
_ZSTD_MAGIC = b"\x28\xb5\x2f\xfd"


class _TermCounts(NamedTuple):
    """Sparse term frequencies for a chunk of rows, with one entry per distinct (row, term) pair."""

    ids: pa.Array
    vocabulary: pa.Array
    row_no: np.ndarray
    term_no: np.ndarray
    counts: np.ndarray


class _TopKHits:
    """Running top ``k`` hits for each query in a block. ``floors`` holds the score thresholds."""

    def __init__(self, query_ids: list, k: int):
        self._query_ids = pa.array(query_ids, pa.int64())
        self._k = k
        self._kept = []
        self.floors = np.zeros(len(query_ids))

    def add(self, hits: list[Hits], doc_ids: pa.Array) -> None:
        new_hits = {
            "query": np.repeat(
                np.arange(len(hits)), [len(query_hits.docs) for query_hits in hits]
            ),
            "doc_id": doc_ids.take(
                np.concatenate([query_hits.docs for query_hits in hits])
            ),
            "score": np.concatenate([query_hits.scores for query_hits in hits]),
        }
        sort_keys = [
            ("query", "ascending"),
            ("score", "descending"),
            ("doc_id", "ascending"),
        ]
        ranked = pa.concat_tables([*self._kept, pa.table(new_hits)]).sort_by(sort_keys)
        query = ranked["query"].to_numpy()
        score = ranked["score"].to_numpy()
        rank = np.arange(1, len(query) + 1) - query.searchsorted(query)
        self.floors[query[rank == self._k]] = score[rank == self._k]
        self._kept = [ranked.filter(rank <= self._k)]

    def columns(self) -> list:
        query, doc_id, score = (
            column.combine_chunks() for column in self._kept[0].columns
        )
        return [self._query_ids.take(query), doc_id, score.to_numpy() * _SCORE_UNIT]


@dataclass(frozen=True)
class SearchIndex:
    """A materialized table of shards. Terms are lowercased runs of letters, marks and digits."""

    shards: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, shard_postings: int = 2_500_000) -> "SearchIndex":
        """Index the full ``text`` of every row.

        Null and empty texts count as zero-length documents and never match. Duplicate rows and
        rows with a null ``doc_id`` are indexed like any other document.
        """
        rows = docs.select(
            F.col("doc_id").cast("long").alias("id"), text_bytes().alias("text")
        )
        shards = map_batches(
            rows, partial(_build_index_shards, shard_postings), _SHARD_SCHEMA
        )
        return cls(materialize(shards, "search_index"))

    def save(self, path: str) -> str:
        """Publish the index to ``path`` for reuse in later runs."""
        return publish(self.shards.sparkSession, path, self.shards.write.parquet)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SearchIndex":
        """Load an index written by ``save``."""
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        block_terms: int = 400_000,
    ) -> DataFrame:
        """Return ``query_id, rank_no, doc_id, score`` for each query's top ``k`` documents.

        ``queries`` has an integer ``query_id`` and a ``text``. Each distinct query term counts
        once, with IDF ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Rows with the same id, including
        null, form one query. A document must contain a query term to match, so a query with no
        indexed terms returns no rows. Ties are broken by ascending ``doc_id``, nulls last.

        Queries are materialized in blocks of about ``block_terms`` terms and cross-joined with the
        shards, which are coalesced into one partition per core. Each query keeps a running top
        ``k`` within a partition, so it yields ``k`` rows per partition regardless of shard count.
        """
        spark = self.shards.sparkSession
        n_docs, n_words = self.shards.agg(F.sum("n_docs"), F.sum("n_words")).first()
        blocks = self._query_blocks(queries, n_docs or 0, block_terms)
        coalesced_shards = self.shards.filter("n_words > 0").coalesce(
            spark.sparkContext.defaultParallelism
        )
        shard_block_pairs = coalesced_shards.join(blocks.hint("shuffle_replicate_nl"))
        search_fn = partial(_search_partition, k, k1, b, (n_words or 1) / (n_docs or 1))
        hits = map_batches(
            shard_block_pairs, search_fn, "query_id long, doc_id long, score double"
        )
        with session_settings(spark, _SINGLE_ROW_BATCH_CONF):
            hits = materialize(hits, "hits")
        drop_materialized(blocks)
        top_hits = top_per_group(
            hits, ["query_id"], [F.desc("score"), F.asc_nulls_last("doc_id")], k
        )
        return top_hits.select("query_id", "rank_no", "doc_id", "score")

    def _query_blocks(
        self, queries: DataFrame, n_docs: int, block_terms: int
    ) -> DataFrame:
        """Pack each query's indexed terms and their global IDFs as ``_QUERY_BLOCK_SCHEMA`` rows."""
        rows = queries.select(F.col("query_id").cast("long"), text_bytes()).toDF(
            "id", "text"
        )
        query_terms = map_batches(
            rows, _extract_query_terms, "query_id long, term string"
        ).distinct()
        query_terms, metrics = materialize_with_metrics(
            query_terms, "query_terms", n_terms=F.count("*")
        )
        vocabularies = self.shards.filter("n_words > 0").select("terms", "sizes")
        doc_freqs = map_batches(
            vocabularies, _posting_list_sizes, "term string, size long"
        )
        idf = F.log1p((n_docs - F.sum("size") + 0.5) / (F.sum("size") + 0.5))
        weighted = lookup_join(
            query_terms, doc_freqs.groupBy("term").agg(idf.alias("idf")), ["term"]
        )

        n_blocks = max(ceil(metrics["n_terms"] / block_terms), 1)
        bucketed = weighted.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(n_blocks))
        )
        entries = F.collect_list(F.struct("query_id", "term", "idf")).alias("asked")
        packed = map_batches(
            bucketed.groupBy("block").agg(entries), _pack_queries, _QUERY_BLOCK_SCHEMA
        )
        blocks = materialize(packed, "query_blocks")
        drop_materialized(query_terms)
        return blocks


def _count_terms(batches: Iterator[pa.RecordBatch], **limits) -> Iterator[_TermCounts]:
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in chunk_slices(batch["text"], **limits)
    ):
        tokens = tokenize_words(map(code_points, rows["text"].to_pylist()))
        pairs, counts = np.unique_counts(tokens.term_no * len(rows) + tokens.text_no)
        term_no, row_no = (
            indices.astype(np.int32) for indices in np.divmod(pairs, len(rows))
        )
        # Copy the ids, since a slice would keep the whole batch of texts in memory.
        ids = pa.concat_arrays([rows["id"]])
        yield _TermCounts(
            ids, tokens.vocabulary, row_no, term_no, counts.astype(np.int32)
        )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for chunk in _count_terms(batches):
        yield [chunk.ids.take(chunk.row_no), chunk.vocabulary.take(chunk.term_no)]


def _build_index_shards(
    shard_postings: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield index shards, buffering 1.25 shards of postings first to avoid a tiny final shard."""
    chunks, offsets = [], [0]
    for chunk in _count_terms(batches, n_bytes=shard_postings):
        chunks.append(chunk)
        offsets.append(offsets[-1] + len(chunk.counts) + len(chunk.ids))
        if offsets[-1] - offsets[0] >= 1.25 * shard_postings:
            n_chunks = bisect_left(offsets, offsets[0] + shard_postings)
            shard_chunks = chunks[:n_chunks]
            chunks = chunks[n_chunks:]
            offsets = offsets[n_chunks:]
            yield _build_shard(shard_chunks)
    if chunks:
        yield _build_shard(chunks)


def _build_shard(chunks: list[_TermCounts]) -> list:
    """Build one ``_SHARD_SCHEMA`` row. Documents are numbered by length to tighten block maxima."""
    ids, terms, doc_no, term_no, counts = _drain_and_merge(chunks)
    pa.default_memory_pool().release_unused()
    lengths = np.zeros(len(ids), np.int32)
    np.add.at(lengths, doc_no, counts)
    length_order = np.argsort(lengths)
    doc_no = np.argsort(length_order).astype(np.int32)[doc_no]
    order = np.argsort(term_no.astype(np.int64) * len(ids) + doc_no)
    doc_fields = (
        len(ids),
        lengths.sum(),
        ids.take(length_order).to_pylist(),
        _pack(lengths[length_order]),
    )
    posting_fields = (
        _pack(np.bincount(term_no)),
        _pack(doc_no[order]),
        _pack(counts[order]),
    )
    return [[value] for value in (*doc_fields, _join_terms(terms), *posting_fields)]


def _drain_and_merge(chunks: list[_TermCounts]) -> _TermCounts:
    """Merge the chunks under a shared vocabulary. Clears the input list to free memory."""
    ids, vocabularies, row_nos, term_nos, counts = zip(*chunks)
    chunks.clear()

    def concat_with_offsets(index_arrays: tuple, value_arrays: tuple) -> np.ndarray:
        for indices, offset in zip(
            index_arrays, accumulate(map(len, value_arrays), initial=0)
        ):
            indices += offset
        return np.concatenate(index_arrays)

    terms = pa.concat_arrays(vocabularies).dictionary_encode()
    term_no = terms.indices.to_numpy()[concat_with_offsets(term_nos, vocabularies)]
    row_no = concat_with_offsets(row_nos, ids)
    counts = np.concatenate(counts)
    return _TermCounts(pa.concat_arrays(ids), terms.dictionary, row_no, term_no, counts)


def _posting_list_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for shard in _iter_unpacked_rows(batches):
        yield [_split_terms(shard["terms"]), shard["sizes"]]


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for block in (block for batch in batches for block in batch["asked"]):
        query_ids, terms, idfs = block.values.flatten()
        queries = query_ids.dictionary_encode("encode")
        terms = terms.dictionary_encode()
        query_no = queries.indices.to_numpy()
        term_no = terms.indices.to_numpy()
        weights = np.empty(len(terms.dictionary))
        weights[term_no] = idfs.to_numpy()
        term_lists = _pack(np.bincount(query_no)), _pack(term_no[np.argsort(query_no)])
        row = (
            queries.dictionary.to_pylist(),
            _join_terms(terms.dictionary),
            weights,
            *term_lists,
        )
        yield [[value] for value in row]


def _search_partition(
    k: int, k1: float, b: float, mean_length: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield each query's top hits over the partition, holding one shard in memory at a time."""
    top_hits_by_block: dict[int | None, _TopKHits] = {}
    for row in _iter_unpacked_rows(batches):
        _search_shard(k, k1, b, mean_length, row, top_hits_by_block)
        pa.default_memory_pool().release_unused()
    for top_hits in top_hits_by_block.values():
        yield top_hits.columns()


def _search_shard(
    k: int, k1: float, b: float, mean_length: float, row: dict, top_hits_by_block: dict
) -> None:
    """Update a query block's top hits from one shard, scoring only the queried posting lists."""
    query_term_no = pc.index_in(
        _split_terms(row["terms"]), _split_terms(row["asked_terms"])
    )
    is_queried = query_term_no.is_valid().to_numpy(zero_copy_only=False)
    if not is_queried.any():
        return
    query_term_no = query_term_no.drop_null().to_numpy()
    sizes = row["sizes"][is_queried]
    docs, counts = (
        row.pop(name)[np.repeat(is_queried, row["sizes"])]
        for name in ("docs", "counts")
    )
    weights = np.array(row["idfs"])[query_term_no] * (k1 + 1) / _SCORE_UNIT
    length_norm = k1 * (1 - b + b * row["lengths"] / mean_length)
    scores = length_norm[docs]
    scores += counts
    np.divide(counts, scores, out=scores)
    del counts
    scores *= np.repeat(weights, sizes)
    doc_ids = pa.array(row["doc_ids"], pa.int64())
    postings = PostingLists(
        sizes, docs, np.ceil(scores, out=scores), pc.rank(doc_ids).to_numpy()
    )

    posting_list_no = np.full(len(row["idfs"]), -1)
    posting_list_no[query_term_no] = np.arange(len(sizes))
    queries = np.split(
        posting_list_no[row["asked"]], np.cumsum(row["asked_sizes"])[:-1]
    )
    top_hits = top_hits_by_block.setdefault(
        row["query_ids"][0], _TopKHits(row["query_ids"], k)
    )
    query_thresholds = zip(queries, top_hits.floors.tolist())
    top_hits.add(
        [
            postings.top(terms[terms >= 0], k, threshold)
            for terms, threshold in query_thresholds
        ],
        doc_ids,
    )


def _iter_unpacked_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield one row at a time as a dict, with its binary columns unpacked."""
    for batch in batches:
        for i in range(len(batch)):
            (row,) = batch[i : i + 1].to_pylist()
            yield row | {
                name: _unpack(value)
                for name, value in row.items()
                if isinstance(value, bytes)
            }


def _pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 32-bit integers, since Spark holds many copies of each row."""
    byte_planes = np.ascontiguousarray(values, "<i4").view(np.uint8).reshape(-1, 4).T
    return pa.compress(np.concatenate(list(byte_planes)), "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``_pack``. Also reads indexes saved with uncompressed integers."""
    if not packed.startswith(_ZSTD_MAGIC):
        return np.frombuffer(packed, "<i4")
    byte_planes = np.frombuffer(
        pa.input_stream(pa.py_buffer(packed), "zstd").read(), np.uint8
    )
    return np.stack(list(byte_planes.reshape(4, -1)), axis=1).ravel().view("<i4")


def _join_terms(terms: pa.Array) -> str:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(terms)], terms), " ")[
        0
    ].as_py()


def _split_terms(terms: str) -> pa.Array:
    return pc.ascii_split_whitespace(pa.array([terms])).flatten()
