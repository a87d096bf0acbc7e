"""Tests for URL parsing, rule matching and classifier accuracy on held-out URLs. All URLs are synthetic."""

import random
from math import log2

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from starcast.llm import urls
from starcast.llm.boosting import BoostingSettings, bounded_sample
from starcast.llm.jobs import URL_RULES
from starcast.llm.url_filter import (
    UrlClassifier,
    apply_rules,
    classify_urls,
    build_weak_labels,
)
from starcast.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    assert_passthrough_preserved,
    sort_rows,
    generate_text,
    with_passthrough_columns,
)


def generate_urls(rng, n_urls):
    """Yield ``(url, blocked)`` rows.

    Blocked URLs have a random hex host, many query parameters or a suspicious top-level domain.
    """
    for _ in range(n_urls):
        host = generate_text(rng, 1)
        tld = rng.choice(["org", "edu"])
        path_and_query = generate_text(rng, 2).replace(" ", "/")
        variant = rng.randrange(6)
        host = f"{rng.getrandbits(48):x}" if variant == 0 else host
        path_and_query += (
            "?a=1&b=2&c=3&d=4" if variant == 1 else rng.choice(["", "?page=2"])
        )
        yield f"https://{host}.{'top' if variant == 2 else tld}/{path_and_query}", variant < 3


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://WWW.Example.com/en/a?x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://awww.example.com/en/": ("awww.example.com", "/en/", "example.com/en/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/"),
        "http://example.com?/en/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "a?b://net/fr/\nx://y": ("net", "/fr/\nx://y", "net/fr/"),
        "http://É.planet/es/": ("É.planet", "/es/", None),
        **dict.fromkeys([None, "", "example.com/en/", "://"], ("", "", None)),
    }
    rows = apply_rules(
        create_small_dataframe(spark, "url string", zip(cases)), URL_RULES
    ).collect()
    assert {row.url: (row.host, row.path, row.rule) for row in rows} == cases
    assert all(row.verdict == URL_RULES.get(row.rule) for row in rows)


def test_lexical_features(spark):
    url = F.lit("x://a1-a.bb/c/%20/?utm_x=1&y=22#z=3")
    features = urls.lexical_features(
        url, urls.extract_host(url), urls.extract_path(url)
    )
    row = spark.range(1).withColumns(features).first()
    assert (row.length, row.host_depth, row.path_depth, row.escapes) == (35, 2, 2, 1)
    assert (row.parameters, row.tracking_parameters, row.digit_ratio) == (2, 1, 7 / 35)
    assert row.host_entropy == pytest.approx(log2(7) - 4 / 7)


def test_classifies_held_out_urls_and_rules_take_precedence(spark, as_if_huge):
    rng = random.Random(1)
    schema = "url string, blocked boolean"
    training_rows = [*generate_urls(rng, 900), (None, True), ("x://y", None)]
    classifier = UrlClassifier.fit(
        create_small_dataframe(spark, schema, training_rows),
        600,
        BoostingSettings(4, 4),
    )
    spam_url = "https://8f3a9c1d77e2.com/x?a=1&b=2&c=3&d=4"
    edge_cases = [
        (url, None) for url in (None, "", spam_url, spam_url, "x://y/" + "é9" * 50_000)
    ]
    pages_df = with_passthrough_columns(
        create_small_dataframe(spark, schema, [*generate_urls(rng, 300), *edge_cases])
    )
    classified_rows = classify_urls(pages_df, URL_RULES, classifier).collect()

    assert len(classified_rows) == 305 and {row.verdict for row in classified_rows} == {
        "allow",
        "block",
    }
    assert (
        sum((row.verdict == "block") == row.blocked for row in classified_rows)
        >= 0.97 * 300
    )
    assert {
        (r.verdict, r.block_score > 0.5) for r in classified_rows if r.url == spam_url
    } == {("allow", True)}
    assert_passthrough_preserved(classified_rows)


def test_weak_labels_match_whole_words_only(spark):
    cases = {"x://Big-CASINO.org/": True, "x://roads.org/adulthood": False, None: None}
    assert (
        dict(
            build_weak_labels(
                create_small_dataframe(spark, "url string", zip(cases))
            ).collect()
        )
        == cases
    )


def test_sql_tree_probabilities_match_fitted_model(spark, monkeypatch):
    model_scores, original_fit = [], GBTClassifier.fit

    def fit_spy(estimator, df):
        model = original_fit(estimator, df)
        model_scores.extend(
            (list(r.features), r.probability[1]) for r in model.transform(df).collect()
        )
        return model

    monkeypatch.setattr(GBTClassifier, "fit", fit_spy)
    training_df = spark.range(300).selectExpr(
        "array(sin(id) / 1e6, -double(id)) AS features",
        "int(sin(id) > id % 3 / 4) AS label",
    )
    ensemble = BoostingSettings(n_trees=3).fit(training_df)
    sql_scores = sort_rows(
        training_df.select("features", ensemble.probability("features")).collect()
    )
    assert [row[1] for row in sql_scores] == pytest.approx(
        [row[1] for row in sorted(model_scores)]
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        bounded_sample(spark.range(0, 5000, 1, n), 40).collect() for n in (1, 7)
    )
    assert (
        len(single_partition_sample) == 40
        and single_partition_sample == multi_partition_sample
    )
