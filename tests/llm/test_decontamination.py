"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from starcast.llm.decontamination import drop_contaminated, find_contamination
from starcast.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    assert_passthrough_preserved,
    make_documents_df,
    sort_rows,
    generate_text,
    with_passthrough_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def words(text) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(rows, items):
    ngrams = {
        (item_id, tuple(field_words[pos : pos + 10]))
        for item_id, *fields in items
        for field_words in filter(None, map(words, fields))
        for pos in range(max(len(field_words) - 9, 1))
    }
    for doc_id, text in rows:
        doc_words = tuple(words(text))
        matched_positions = set()
        matched_ids = set()
        for item_id, ngram in ngrams:
            for pos in range(len(doc_words)):
                if (
                    doc_words[pos] == ngram[0]
                    and doc_words[pos : pos + len(ngram)] == ngram
                ):
                    matched_positions.update(range(pos, pos + len(ngram)))
                    matched_ids.add(item_id)
        yield doc_id, len(doc_words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


@pytest.fixture(scope="module")
def case():
    rng = random.Random(4)
    items = [
        (item_id, generate_text(rng, rng.randint(8, 16), "fr"), None)
        for item_id in range(8, 13)
    ]
    items += [
        (1, "short One", "É 42"),
        (2, None, "..."),
        (3, items[0][1], None),
        (None, "x y", ""),
    ]
    texts = [
        None,
        "",
        "short",
        "SHORT_one short ones",
        "é 42 X-Y",
        "É\n42",
        "x y x y z x y",
    ]
    for _, text, _ in items[:5]:
        texts += [
            generate_text(rng, 20) + " " + text.replace(" ", ", "),
            text.split(" ", 1)[1],
            f"a{text}",
        ]
    texts.append(f"{items[1][1]} {generate_text(rng, 50_000)} {items[2][1]}")
    return [*enumerate(texts), (7, texts[7]), (None, texts[10])], [*items, items[1]]


@pytest.mark.parametrize("max_pattern_bytes", [10**6, 700])
def test_matches_brute_force_with_single_or_multiple_automata(
    spark, case, max_pattern_bytes
):
    rows, items = case
    docs_df = with_passthrough_columns(make_documents_df(spark, rows))
    benchmark_df = create_small_dataframe(spark, BENCHMARK_SCHEMA, items)
    result = find_contamination(
        docs_df, benchmark_df, ["text", "answer"], 10, max_pattern_bytes
    ).collect()
    actual = ((row.doc_id, row.n_words, row.n_hit, row.item_ids) for row in result)
    assert sort_rows(actual) == sort_rows(brute_force_contamination(rows, items))
    assert_passthrough_preserved(result)


def test_span_offsets_refer_to_original_text(spark):
    text = "Ünï 🙂 -- WHAT is,\n six times seven? Then: what is six times SEVEN"
    benchmark_df = create_small_dataframe(
        spark, BENCHMARK_SCHEMA, [(1, "What is six times seven", None)]
    )
    (row,) = find_contamination(
        make_documents_df(spark, [(1, text)]), benchmark_df
    ).collect()
    assert [(span.first_word, text[span.start : span.end]) for span in row.spans] == [
        (2, "WHAT is,\n six times seven"),
        (8, "what is six times SEVEN"),
    ]


def test_drops_only_contaminated_rows(spark, case):
    rows, items = case
    docs_df = make_documents_df(spark, rows)
    clean_df = drop_contaminated(
        docs_df,
        create_small_dataframe(spark, BENCHMARK_SCHEMA, items),
        ["text", "answer"],
    )
    expected = [
        row
        for row, match_stats in zip(rows, brute_force_contamination(rows, items))
        if not match_stats[2]
    ]
    assert clean_df.columns == docs_df.columns
    assert sort_rows(row[:2] for row in clean_df.collect()) == sort_rows(expected)
    assert drop_contaminated(
        docs_df, create_small_dataframe(spark, BENCHMARK_SCHEMA, [])
    ).count() == len(rows)
