"""Tests for toxicity scoring on held-out texts. All texts and insults are synthetic."""

import random

import numpy as np
import pytest

from starcast.llm.boosting import BoostingSettings
from starcast.llm.toxicity import ToxicityModel
from starcast.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    SYLLABLES,
    assert_passthrough_preserved,
    make_documents_df,
    generate_text,
    with_passthrough_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def generate_labelled_texts(rng, doc_ids):
    """Yield ``(doc_id, text, toxic)`` rows.

    A fifth contain synthetic insults. A tenth are uppercase and toxic only half of the time.
    """
    for doc_id in doc_ids:
        words = generate_text(
            rng, rng.randint(20, 120), rng.choice(list(SYLLABLES))
        ).split()
        if doc_id % 5 == 0:
            for _ in range(3):
                insult = rng.choice(["grobl", "vurzk"]) + generate_text(rng, 1)
                words.insert(rng.randrange(len(words)), insult)
        text = " ".join(words)
        is_uppercase = doc_id % 10 == 1
        toxic = doc_id % 5 == 0 or is_uppercase and rng.random() < 0.5
        yield doc_id, text.upper() if is_uppercase else text, int(toxic)


@pytest.fixture(scope="module")
def model(spark):
    rows = list(generate_labelled_texts(random.Random(1), range(1500)))
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows]
    labels += [(0, 0), (2, None), (None, 1), (-1, 1)]
    docs_df = make_documents_df(
        spark, [row[:2] for row in rows] + [(3, None), (None, "x")]
    )
    return ToxicityModel.fit(
        docs_df,
        create_small_dataframe(spark, LABEL_SCHEMA, labels),
        1400,
        boosting=BoostingSettings(4),
    )


def scores(spark, model, texts) -> list[float]:
    rows = model.score(
        with_passthrough_columns(make_documents_df(spark, list(enumerate(texts))))
    ).collect()
    assert_passthrough_preserved(rows)
    return [row.score for row in sorted(rows, key=lambda row: row.doc_id)]


def test_held_out_scores_are_accurate_and_calibrated(spark, model):
    doc_ids, texts, _ = map(
        np.array, zip(*generate_labelled_texts(random.Random(2), range(400)))
    )
    text_scores = np.array(scores(spark, model, texts.tolist()))
    has_insults = doc_ids % 5 == 0
    is_uppercase = doc_ids % 10 == 1
    assert (text_scores[has_insults] >= 0.5).mean() > 0.95
    assert (text_scores[~has_insults & ~is_uppercase] < 0.5).mean() > 0.98
    assert 0.25 < text_scores[is_uppercase].mean() < 0.75


def test_detects_obfuscated_insults_and_scores_edge_case_texts(spark, model):
    rng = random.Random(3)
    obfuscated_text = (
        f"{generate_text(rng, 40)} you 1d10t, you m0r0n, you cr3tin, you id!ot"
    )
    text_scores = scores(
        spark, model, [obfuscated_text, None, "", "!", generate_text(rng, 400_000)]
    )
    assert text_scores[0] >= 0.5 > text_scores[1] == text_scores[2] and all(
        0 <= score <= 1 for score in text_scores
    )


def test_scores_are_zero_without_training_labels(spark):
    untrained_model = ToxicityModel.fit(
        make_documents_df(spark, [(1, "text")]),
        create_small_dataframe(spark, LABEL_SCHEMA, []),
    )
    assert scores(spark, untrained_model, ["text", None]) == [0, 0]


def test_duplicate_toxic_texts_do_not_add_benign_words_to_lexicon(spark):
    rng = random.Random(4)
    rows = list(generate_labelled_texts(rng, range(600)))
    benign_text = " ".join(f"quiet{i}" for i in range(80))
    for i in range(300):
        suffix = generate_text(rng, 2) if i % 2 else ""
        rows.append((1000 + i, f"{benign_text} grobla vurzko groblu {suffix}", 1))
    labels_df = create_small_dataframe(
        spark, LABEL_SCHEMA, [(doc_id, toxic) for doc_id, _, toxic in rows]
    )
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    trained_model = ToxicityModel.fit(docs_df, labels_df, boosting=BoostingSettings(3))
    assert not any(
        term.startswith("quiet")
        for term in trained_model.lexicon.value.terms.to_pylist()
    )
    benign_score, toxic_score = scores(
        spark,
        trained_model,
        [benign_text, f"{generate_text(rng, 50)} grobla vurzko groblu"],
    )
    assert benign_score < 0.5 <= toxic_score
