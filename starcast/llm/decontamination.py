"""Detect benchmark contamination in a corpus with an Aho-Corasick automaton.

Text is tokenized by lowercasing A-Z and splitting on non-alphanumeric ASCII characters. Each word
n-gram of a benchmark question or answer is a pattern. A single automaton holds all patterns, so
each document is scanned once, without a shuffle.
"""

import re
from collections.abc import Sequence
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.llm.corpus import temp_column_name, text_bytes
from starcast.llm.tasks import map_batches, make_text_udf
from starcast.sources.scratch import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
)

_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_SPAN_SCHEMA = "struct<first_word: long, n_words: long, start: long, end: long>"
_MATCH_RESULT_SCHEMA = (
    f"struct<n_words: long, item_ids: array<string>, spans: array<{_SPAN_SCHEMA}>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    text_cols: Sequence[str] = ("text",),
    ngram_size: int = 10,
    max_pattern_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` columns to ``docs``.

    ``benchmark_df`` has an ``item_id`` and the ``text_cols``, such as a question and an answer. A
    value shorter than ``ngram_size`` words yields one pattern; a null or wordless one yields none.
    ``spans`` are the maximal runs of matched words, with code point offsets such that
    ``text[start:end]`` is the run in the original text. ``item_ids`` are distinct and sorted as
    strings. Items with a null ID still match but are not listed. Null text has no words, and each
    row is scanned independently, including duplicates.

    An automaton uses up to 50 times the size of its patterns in memory. Above ``max_pattern_bytes``
    the patterns are partitioned across several automata, one pass each, with the same result.
    """
    scanned_df, matches_col = _scan(
        docs, benchmark_df, text_cols, ngram_size, max_pattern_bytes
    )
    matches = F.col(matches_col)
    n_hit = F.aggregate(
        matches["spans"]["n_words"], F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    columns = {field: matches[field] for field in ("n_words", "item_ids", "spans")}
    return scanned_df.withColumns({**columns, "n_hit": n_hit}).drop(matches_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    text_cols: Sequence[str] = ("text",),
    ngram_size: int = 10,
    max_pattern_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, with their columns unchanged."""
    scanned_df, matches_col = _scan(
        docs, benchmark_df, text_cols, ngram_size, max_pattern_bytes
    )
    return scanned_df.filter(F.size(F.col(matches_col)["spans"]) == 0).drop(matches_col)


def _scan(
    docs: DataFrame,
    benchmark_df: DataFrame,
    text_cols: Sequence[str],
    ngram_size: int,
    max_pattern_bytes: int,
) -> tuple[DataFrame, str]:
    """Return the documents with a temporary column of match results, and that column's name."""
    patterns_df, metrics = materialize_with_metrics(
        _build_patterns(benchmark_df, text_cols, ngram_size),
        "patterns",
        n_bytes=F.sum(F.length("pattern")),
    )
    n_passes = ceil((metrics["n_bytes"] or 1) / max_pattern_bytes)
    assigned_pass = F.pmod(F.xxhash64("pattern", "item_id"), F.lit(n_passes))
    matches_col = temp_column_name()
    materialized_dfs = []
    docs = docs.withColumn(matches_col, F.lit(None).cast(_MATCH_RESULT_SCHEMA))
    for pass_idx in range(n_passes):
        if pass_idx:
            docs = materialize(docs, "scanned")
            drop_materialized(*materialized_dfs)
            materialized_dfs = [docs]
        docs = docs.withColumn(
            matches_col,
            _accumulate_matches(
                patterns_df.filter(assigned_pass == pass_idx), F.col(matches_col)
            ),
        )
    drop_materialized(patterns_df)
    return docs, matches_col


def _build_patterns(
    benchmark_df: DataFrame, text_cols: Sequence[str], ngram_size: int
) -> DataFrame:
    def extract_ngrams(batches):
        for item in (item for batch in batches for item in batch.to_pylist()):
            words = _tokenize(item["text"])
            starts = range(max(len(words) - ngram_size + 1, 1) if words else 0)
            patterns = list(
                {_join_words(words[start : start + ngram_size]) for start in starts}
            )
            yield [[item["item_id"]] * len(patterns), patterns]

    texts = F.explode(F.array(*map(text_bytes, text_cols))).alias("text")
    texts_df = benchmark_df.select(F.col("item_id").cast("string"), texts)
    return map_batches(
        texts_df, extract_ngrams, "item_id string, pattern string"
    ).distinct()


def _accumulate_matches(patterns_df: DataFrame, prior_matches: Column) -> Column:
    """Match the text against ``patterns_df`` and merge the results with ``prior_matches``."""
    automaton = ahocorasick.Automaton()
    for item_id, pattern in patterns_df.collect():
        if pattern not in automaton:
            automaton.add_word(pattern, (pattern.count(" ") - 1, []))
        automaton.get(pattern)[1].append(item_id)
    automaton.make_automaton()
    broadcast_automaton = patterns_df.sparkSession.sparkContext.broadcast(
        automaton if len(automaton) else None
    )

    def scan_batch(texts: pa.Array, prior_results: pa.Array) -> list[tuple]:
        rows = zip(texts.to_pylist(), prior_results.to_pylist())
        return [
            _scan_text(broadcast_automaton.value, text, prior or {})
            for text, prior in rows
        ]

    return make_text_udf(patterns_df.sparkSession, scan_batch, _MATCH_RESULT_SCHEMA)(
        text_bytes(), prior_matches
    )


def _scan_text(
    automaton: ahocorasick.Automaton | None, text: bytes, prior_matches: dict
) -> tuple:
    words = _tokenize(text)
    normalized = _join_words(words)
    match_mask = np.zeros(len(words), bool)
    item_ids = set(prior_matches.get("item_ids", ()))
    for span in prior_matches.get("spans", ()):
        match_mask[span["first_word"] :][: span["n_words"]] = True
    char_offset = word_offset = 0
    for end, (n_words, matched_ids) in automaton.iter(normalized) if automaton else ():
        word_offset += normalized.count(" ", char_offset, end)
        char_offset = end
        match_mask[word_offset - n_words : word_offset] = True
        item_ids.update(matched_ids)
    return (
        len(words),
        sorted(item_ids - {None}),
        _matched_spans(text, match_mask) if match_mask.any() else [],
    )


def _matched_spans(text: bytes, match_mask: np.ndarray) -> list[tuple]:
    """Return the runs of matched words, with their offsets in the original text."""
    words = _WORD_PATTERN.finditer(text.decode(errors="replace"))
    offsets = np.fromiter((word.span() for word in words), np.dtype((np.int64, 2)))
    runs = (
        np.flatnonzero(np.diff(match_mask, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    return [
        (start, stop - start, offsets[start, 0], offsets[stop - 1, 1])
        for start, stop in runs
    ]


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_BYTE_NORMALIZATION_TABLE).split()


def _join_words(words: list[bytes]) -> str:
    """Join and pad words with spaces so only whole words match. Decodes one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "
