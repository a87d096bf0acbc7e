"""Test rank-order n-gram language identification against a pure-Python reference."""

import random
import re
from base64 import b64encode
from collections import Counter

import pytest

from corpus_pipeline import keep_known_languages
from starcast.llm.corpus import read_corpus_table
from starcast.llm.language_id import LanguageProfiles
from tests.llm.corpora import (
    SYLLABLES,
    assert_passthrough_preserved,
    make_documents_df,
    generate_text,
    with_passthrough_columns,
)


def build_ngram_profile(text: str, size: int) -> dict[str, int]:
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngram_counts = Counter(
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3)
        for i in range(len(w) - n + 1)
    )
    ranked = sorted(
        ngram_counts.keys() - {" "},
        key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram),
    )
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    rows = [
        (doc_id, generate_text(rng, 200, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(8)
    ]
    return [
        *rows,
        rows[0],
        (None, None, "en"),
        (9, "", "fr"),
        (9, "zzz", None),
        (9, "12", "xx"),
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return LanguageProfiles.fit(make_documents_df(spark, training), size=200)


def test_distances_match_reference_implementation(spark, training, model):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, n, lang).title(), lang)
        for lang in SYLLABLES
        for n in (4, 50, 30_000)
    ]
    lang_profiles = {
        lang: build_ngram_profile(
            " ".join(text or "" for _, text, doc_lang in training if doc_lang == lang),
            200,
        )
        for lang in SYLLABLES
    }
    result = model.identify(
        with_passthrough_columns(make_documents_df(spark, rows)), document_size=100
    ).collect()
    for row in result:
        doc_profile, lang_profile = (
            build_ngram_profile(row.text, 100),
            lang_profiles[row.lang],
        )
        distance = sum(
            abs(lang_profile[g] - rank) if g in lang_profile else 200
            for g, rank in doc_profile.items()
        )
        assert row.lang_pred == row.lang
        assert row.score == pytest.approx(1 - distance / 200 / len(doc_profile))
    assert_passthrough_preserved(result)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 15_000, 'de')} {generate_text(rng, 90_000, 'fr')}"
    assert (
        model.identify(make_documents_df(spark, [(1, text)])).first().lang_pred == "fr"
    )


def test_rejects_text_without_letters_or_in_unknown_script(spark, model):
    rows = [(1, None), (2, ""), (3, "12 + \u0301 🙂"), (4, "привет"), (None, "thing")]
    docs_df = make_documents_df(spark, rows)
    predictions = {
        r.doc_id: (r.lang_pred, r.score > 0) for r in model.identify(docs_df).collect()
    }
    undetermined = dict.fromkeys([1, 2, 3], ("und", False))
    assert predictions == {**undetermined, 4: ("de", False), None: ("en", True)}
    assert model.keep_identified(docs_df).collect() == [(None, "thing", None, None)]


def test_drops_only_out_of_distribution_text_in_known_script(spark, medium_dir):
    # The sentences and the noise are synthetic, created for this test.
    rng = random.Random(4)
    unknown_texts = [
        "Wczoraj wieczorem poszliśmy z przyjaciółmi do małej restauracji przy rynku.",
        "Eilen illalla menimme ystävien kanssa pieneen ravintolaan torin laidalle syömään.",
        b64encode(rng.randbytes(300)).decode(),
        " ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(50)),
    ]
    rows = [(-1, text, lang) for text in unknown_texts for lang in (None, "en")]
    corpus_df = read_corpus_table(spark, medium_dir, "documents").drop("n_chars")
    filtered_df = keep_known_languages(
        spark, corpus_df.unionByName(make_documents_df(spark, rows)), medium_dir
    )
    assert Counter(filtered_df.select("doc_id").collect()) == Counter(
        corpus_df.select("doc_id").collect()
    )


def test_thresholds_are_saved_with_profiles(spark, training, model, tmp_path):
    calibrated = model.calibrated(make_documents_df(spark, training))
    calibrated.save(spark, f"{tmp_path}/model")
    assert calibrated.bars.keys() == SYLLABLES.keys()
    assert LanguageProfiles.load(spark, f"{tmp_path}/model").bars == calibrated.bars


def test_predicts_undetermined_without_labeled_training_data(spark):
    docs_df = make_documents_df(spark, [(1, "thing")])
    assert LanguageProfiles.fit(docs_df).identify(docs_df).first()[-2:] == ("und", 0.0)
