"""Test exact substring deduplication against a brute-force count of all byte windows."""

import random
from collections import Counter
from itertools import groupby

from starcast.llm import suffix_index
from starcast.llm.suffix_dedup import remove_matched_ranges, remove_duplicate_substrings
from starcast.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    assert_passthrough_preserved,
    make_documents_df,
    sort_rows,
    generate_text,
    with_passthrough_columns,
)


def brute_force_substring_dedup(rows, min_bytes):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + min_bytes]
        for text in texts
        for pos in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for pos in range(len(text) - min_bytes + 1):
            if window_counts[text[pos : pos + min_bytes]] > 1:
                removed_mask[pos : pos + min_bytes] = b"\1" * min_bytes
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removed_mask), sum(
            is_removed for is_removed, _ in groupby(removed_mask)
        ), deduped_bytes


def summarize_result(result):
    return sort_rows(
        (r.doc_id, r.n_bytes, r.n_removed, len(r.removed_runs), r.kept) for r in result
    )


def test_default_settings_handle_duplicates_shared_passages_and_edge_cases(
    spark, as_if_huge, small_batches
):
    rng = random.Random(7)
    passage = generate_text(rng, 70, "fr")
    base_text = generate_text(rng, 400)
    texts = [
        f"{generate_text(rng, rng.randint(0, 60))}{passage}{generate_text(rng, 30)}"
        for _ in range(25)
    ]
    texts += [
        base_text,
        base_text,
        base_text[:900] + "!" + base_text[900:],
        generate_text(rng, 30_000) + base_text[100:700],
    ]
    for length in (199, 200, 201):
        shared_text = generate_text(rng, 80)[:length]
        texts += [f"1{shared_text}2", f"3{shared_text}4{generate_text(rng, 50)}"]
    texts += [
        None,
        "",
        "x" * 200,
        "y" * 201,
        "ab" * 3000,
        "é" * 150 + "è",
        generate_text(rng, 60) * 3,
    ]
    rows = [
        *enumerate(texts),
        *[(90, generate_text(rng, 60))] * 2,
        (90, generate_text(rng, 60)),
        (None, passage),
    ]
    result = remove_duplicate_substrings(
        with_passthrough_columns(make_documents_df(spark, rows))
    ).collect()
    assert summarize_result(result) == sort_rows(brute_force_substring_dedup(rows, 200))
    assert_passthrough_preserved(result)


def test_reloaded_index_accepts_new_batches_and_merges_equal_levels(spark, tmp_path):
    rng = random.Random(3)
    rows = [(doc_id, "".join(rng.choices("ab", [3, 1], k=150))) for doc_id in range(56)]
    index = SuffixIndex(min_bytes=20)
    matches = []
    level_counts = []
    for batch_idx in range(7):
        matches.append(index.add(make_documents_df(spark, rows[batch_idx::7])))
        level_counts.append(len(index.levels))
        if batch_idx in (1, 2):
            index.save(spark, str(tmp_path))
            index = SuffixIndex.load(spark, str(tmp_path))
    assert level_counts == [1, 1, 2, 1, 2, 2, 3]
    assert len(list(tmp_path.glob("level-*"))) == 2
    result = remove_matched_ranges(
        make_documents_df(spark, rows), matches, 20
    ).collect()
    assert summarize_result(result) == sort_rows(brute_force_substring_dedup(rows, 20))


def test_entries_cover_each_window_once_and_stay_compact_for_periodic_text(monkeypatch):
    monkeypatch.setattr(suffix_index, "_WINDOWS_AT_ONCE", 1000)
    text = generate_text(random.Random(1), 2000).encode()
    entries = suffix_index._build_text_entries(text, 200)
    window_starts = [
        pos for _, _, start, end in entries for pos in range(start, end - 199)
    ]
    assert (
        window_starts == list(range(len(text) - 199)) and len(entries) < len(text) / 50
    )
    assert all(
        prefix in text[end - 200 : start + 200] for prefix, _, start, end in entries
    )
    assert len(suffix_index._build_text_entries(b"a" * 5000, 200)) == 3
