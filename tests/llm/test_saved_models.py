"""Test that models produce identical predictions after a save/load round trip."""

import pytest

from starcast.llm.boosting import BoostingSettings
from starcast.llm.corpus import read_corpus_table
from starcast.llm.language_id import LanguageProfiles
from starcast.llm.toxicity import ToxicityModel
from starcast.llm.url_filter import UrlClassifier, build_weak_labels
from starcast.sources.scratch import scratch_scope
from tests.llm.corpora import sort_rows


def languages(spark, data_dir):
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return LanguageProfiles.fit(docs_df), lambda model: model.identify(docs_df)


def toxicity(spark, data_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    fitted_model = ToxicityModel.fit(docs_df, labels_df, boosting=BoostingSettings(2))
    assert fitted_model.calibration is not None
    return fitted_model, lambda model: model.score(docs_df)


def urls(spark, data_dir):
    pages_df = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    fitted_model = UrlClassifier.fit(
        build_weak_labels(pages_df), boosting=BoostingSettings(2)
    )
    return fitted_model, lambda model: model.score(pages_df)


@pytest.mark.parametrize("fit", [languages, toxicity, urls])
def test_model_round_trips_after_overwrite_and_scratch_cleanup(
    spark, medium_dir, tmp_path, fit
):
    path = str(tmp_path / "model")
    with scratch_scope(spark):
        fitted_model, predict = fit(spark, medium_dir)
        expected = predict(fitted_model).collect()
        for _ in range(2):
            fitted_model.save(spark, path)
    assert len({row[-1] for row in expected}) > 1
    assert sort_rows(
        predict(type(fitted_model).load(spark, path)).collect()
    ) == sort_rows(expected)
