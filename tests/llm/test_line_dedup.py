"""Test the line ID suffix array and line deduplication against brute-force references."""

import random
from itertools import groupby, pairwise
from os.path import commonprefix

import pytest

from starcast.llm.line_dedup import dedup_lines, without_repeated_lines
from starcast.llm.prefix_doubling import build_suffix_array
from starcast.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    assert_passthrough_preserved,
    make_documents_df,
    sort_rows,
    with_passthrough_columns,
)


def brute_force_line_dedup(rows, min_lines, min_chars):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        lines = text.split("\n") if text else []
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
        nonblank_lines, removed_indices = [
            lines[i].strip(" \t\r") for i in nonblank_indices
        ], set()
        for start in range(len(nonblank_lines)):
            for end in range(start + 1, len(nonblank_lines) + 1):
                run = tuple(nonblank_lines[start:end])
                if run in seen and (
                    len(run) >= min_lines or len("".join(run)) >= min_chars
                ):
                    removed_indices.update(
                        range(nonblank_indices[start], nonblank_indices[end - 1] + 1)
                    )
                seen.add(run)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        n_runs = sum(
            is_removed
            for is_removed, _ in groupby(
                i in removed_indices for i in range(len(lines))
            )
        )
        yield doc_id, deduped_text, len(lines), len(removed_indices), n_runs


def summarize_result(result):
    return sort_rows(
        (r.doc_id, r.text, r.n_lines, r.n_removed, len(r.removed_runs)) for r in result
    )


def test_suffix_array_matches_naive_sort(spark, small_batches):
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 14)) for _ in range(25)]
    sequences += [[0] * 16, [0] * 9, [0, 1] * 7, sequences[0], sequences[1][1:] or [2]]
    sequences_df = create_small_dataframe(
        spark, "seq long, symbols array<long>", enumerate(sequences)
    )
    rows = sorted(build_suffix_array(sequences_df).collect())

    suffixes = [sequences[row.suffix.seq][row.suffix.pos :] for row in rows]
    assert suffixes == sorted(s[pos:] for s in sequences for pos in range(len(s)))
    assert [row["index"] for row in rows] == list(range(1, len(rows) + 1))
    assert [row.previous for row in rows] == [None, *(row.suffix for row in rows[:-1])]
    assert [row.lcp for row in rows] == [
        0,
        *(len(commonprefix(p)) for p in pairwise(suffixes)),
    ]


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 1), (2, 12), (4, 15)])
def test_line_dedup_matches_brute_force(spark, as_if_huge, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = [
        *"abcdefg",
        "hot",
        "hot",
        "hot",
        " hot\r",
        "",
        " \t",
        "seven é",
        "a rather long line",
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                rng.choice([*line_pool, f"once {doc_id} {i}"])
                for i in range(rng.randint(1, 9))
            ),
        )
        for doc_id in range(-3, 70)
    ]
    rows += [
        (100, None),
        (101, ""),
        (102, "\n\n"),
        (103, rows[5][1]),
        (None, rows[8][1]),
    ]
    rows += [(104, "z\n" * 7), (105, "only\nhere")]
    result = dedup_lines(
        with_passthrough_columns(make_documents_df(spark, rows)), min_lines, min_chars
    ).collect()
    assert summarize_result(result) == sort_rows(
        brute_force_line_dedup(rows, min_lines, min_chars)
    )
    assert_passthrough_preserved(result)


def test_deduplicates_short_line_between_unique_lines(spark):
    rows = [
        (doc_id, f"above {doc_id}\nShare this\nbelow {doc_id}") for doc_id in range(5)
    ]
    rows += [(5, "x\nbetween\nx"), (6, "above 0\n\nShare this\nend")]
    expected = {doc_id: f"above {doc_id}\nbelow {doc_id}" for doc_id in range(1, 5)}
    expected |= {0: rows[0][1], 5: "x\nbetween", 6: "end"}
    for dedup in (dedup_lines, without_repeated_lines):
        assert {
            row.doc_id: row.text
            for row in dedup(make_documents_df(spark, rows)).collect()
        } == expected


def test_handles_long_texts_and_duplicate_rows(spark):
    lines = [f"shared {i}" if i % 9 else f"own {{}} {i}" for i in range(27_000)]
    text_a, text_b = ("\n".join(line.format(name) for line in lines) for name in "ab")
    rows = [
        (1, text_a),
        (1, text_a),
        (2, text_b),
        (2, text_b),
        (2, "other text, same id"),
    ]
    unique_lines = "\n".join(line.format("b") for line in lines[::9])
    assert summarize_result(dedup_lines(make_documents_df(spark, rows)).collect()) == [
        *[(1, text_a, 27_000, 0, 0)] * 2,
        (2, "other text, same id", 1, 0, 0),
        *[(2, unique_lines, 27_000, 24_000, 3_000)] * 2,
    ]
