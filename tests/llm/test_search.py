"""Test BM25 search against brute-force scoring of every document."""

import random
import re
from collections import Counter
from math import log1p

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import search
from starcast.llm.search import SearchIndex
from starcast.llm.wand import PostingLists
from starcast.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    generate_text,
    with_passthrough_columns,
)


def brute_force_bm25(rows, queries, k):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    term_freqs = [Counter(tokenize(text)) for _, text in rows]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(term_freqs)
    for query_id, text in queries:
        hits = []
        for (doc_id, _), tf in zip(rows, term_freqs):
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
            matched_terms = sorted(tf.keys() & set(tokenize(text)))
            idfs = (
                log1p((len(rows) - doc_freqs[t] + 0.5) / (doc_freqs[t] + 0.5))
                for t in matched_terms
            )
            score = sum(
                idf * 2.2 * tf[t] / (tf[t] + length_norm)
                for idf, t in zip(idfs, matched_terms)
            )
            hits += [(-round(score, 9), doc_id is None, doc_id)] * bool(matched_terms)
        for rank, (score, _, doc_id) in enumerate(sorted(hits)[:k], 1):
            yield query_id, rank, doc_id, -score


def build_posting_lists(score_matrix: np.ndarray) -> PostingLists:
    terms, docs = np.nonzero(score_matrix)
    tiebreak_order = np.arange(score_matrix.shape[1])[::-1]
    return PostingLists(
        np.bincount(terms),
        docs,
        score_matrix[terms, docs].astype(float),
        tiebreak_order,
    )


@pytest.mark.parametrize(
    ("shard_postings", "block_terms"), [(10**6, 10**6), (2000, 300)]
)
def test_top_k_matches_brute_force_regardless_of_sharding(
    spark, tmp_path, shard_postings, block_terms
):
    rng = random.Random(2)
    texts = [
        generate_text(rng, rng.randint(1, 150), rng.choice(["en", "en", "fr"]))
        for _ in range(250)
    ]
    texts += [texts[0]] * 15 + [
        None,
        "",
        "?!",
        "Ünï-CODE, 42",
        generate_text(rng, 20_000),
    ]
    rows = [*enumerate(texts), (10, texts[10]), (None, texts[20])]
    queries = [
        *rows[:250:10],
        (1, None),
        (2, "absent"),
        (3, "th TH th"),
        (None, "ünï 42"),
    ]

    SearchIndex.build(
        with_passthrough_columns(make_documents_df(spark, rows)), shard_postings
    ).save(f"{tmp_path}/index")
    queries_df = create_small_dataframe(
        spark, "query_id long, text string", [*queries, queries[1]]
    )
    actual = SearchIndex.load(spark, f"{tmp_path}/index").search(
        queries_df, 5, block_terms=block_terms
    )
    actual, expected = sort_rows(actual.collect()), sort_rows(
        brute_force_bm25(rows, queries, 5)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-6
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6), st.integers(1, 200), st.integers(1, 40), st.integers(1, 60)
)
def test_pruning_preserves_top_k_and_tie_breaking(seed, n_docs, k, max_score):
    rng = np.random.default_rng(seed)
    has_term = rng.random((30, n_docs)) < rng.random((30, 1)) ** 3
    score_matrix = rng.integers(1, max_score + 1, (30, n_docs)) * has_term
    score_matrix[:, 0] += 1
    terms = rng.choice(30, rng.integers(1, 30), replace=False)
    doc_scores = score_matrix[terms].sum(axis=0)
    expected_docs = sorted(
        np.flatnonzero(doc_scores), key=lambda doc: (-doc_scores[doc], -doc)
    )[:k]
    hits = build_posting_lists(score_matrix).top(terms, k)
    assert (hits.docs.tolist(), hits.scores.tolist()) == (
        expected_docs,
        doc_scores[expected_docs].tolist(),
    )


def test_pruning_skips_most_matching_documents():
    rng = np.random.default_rng(1)
    doc_fractions = np.array([[0.9], [0.7], [0.5], [0.02], [0.01]])
    score_matrix = np.ceil(-np.log(doc_fractions) * rng.uniform(500, 1000, (5, 20_000)))
    score_matrix *= rng.random(score_matrix.shape) < doc_fractions
    assert build_posting_lists(score_matrix).top(np.arange(5), 10).n_scored < 200


def test_merge_input_does_not_grow_with_shard_count(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(doc_id, generate_text(rng, 60, "en")) for doc_id in range(200)]
    index = SearchIndex.build(make_documents_df(spark, rows), 200)
    hit_counts = []
    original_merge = search.top_per_group

    def count_hits_and_merge(hits_df, *args):
        hit_counts.append(hits_df.count())
        return original_merge(hits_df, *args)

    monkeypatch.setattr(search, "top_per_group", count_hits_and_merge)
    actual = index.search(
        create_small_dataframe(spark, "query_id long, text string", rows[:5]), 3
    ).collect()
    n_cores = spark.sparkContext.defaultParallelism
    assert index.shards.count() > 4 * n_cores and hit_counts[0] <= 5 * 3 * n_cores
    expected = sort_rows(brute_force_bm25(rows, rows[:5], 3))
    assert [row[:3] for row in sort_rows(actual)] == [row[:3] for row in expected]


def test_shards_use_under_three_bytes_per_posting(spark):
    rng = random.Random(5)
    index = SearchIndex.build(
        make_documents_df(
            spark, [(doc_id, generate_text(rng, 60, "en")) for doc_id in range(400)]
        )
    )
    shards = index.shards.collect()
    n_bytes = sum(len(shard.docs) + len(shard.counts) for shard in shards)
    rows = search._iter_unpacked_rows(index.shards.toArrow().to_batches())
    assert n_bytes < 3 * sum(row["sizes"].sum() for row in rows)


@pytest.mark.parametrize("numbers", [[], [0], [1, 255, 256, 70_000, 2**31 - 1]])
def test_unpack_decodes_packed_and_raw_integers(numbers):
    raw_array = np.array(numbers, "<i4")
    assert search._unpack(search._pack(raw_array)).tolist() == numbers
    assert search._unpack(raw_array.tobytes()).tolist() == numbers
