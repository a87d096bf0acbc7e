"""Test source mixing against hand-computed targets, and the guarantees of pivotal sampling."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starcast.llm.mixing import Mixture, cyclic_weights, named_weights
from starcast.llm.pivotal import pivotal_sample
from tests.llm.corpora import (
    assert_passthrough_preserved,
    make_documents_df,
    with_passthrough_columns,
)


@pytest.fixture(scope="module")
def rows():
    """Return documents from sources B, a, é and null, with 6000, 100, 1200 and 2700 words."""
    sizes_by_source = {
        "B": [5, 10, 45] * 100,
        "a": [30, 70],
        "é": [20, 60] * 15,
        None: [90] * 28 + [60],
    }
    texts = [
        ("w\t" * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    texts += [(None, "a"), (" \n", "é"), ("", "zero")]
    rows = [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)]
    return [*rows, *[(None, "w " * 60, None, None)] * 2]


def test_plan_redistributes_capped_excess_and_meets_targets(spark, rows, as_if_huge):
    # With weights 1, 2, 3, 1, 2, sources "a" and "zero" are capped immediately, leaving 9,700 words.
    plan = (
        Mixture(cyclic_weights([1, 2, 3]))
        .plan(with_passthrough_columns(make_documents_df(spark, rows)))
        .collect()
    )
    targets = {"B": 2425, "a": 300, "zero": 0, "é": 2425, None: 4850}
    assert (
        len(plan) == len(rows) and {row.source: row.target for row in plan} == targets
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        max_size = 120 if source is None else max(row.size for row in source_rows)
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max_size / 2
        )
        for row in source_rows:
            assert (
                abs(row.copies - target / row.source_size) < 1
                if row.size
                else row.copies == 0
            )
    assert_passthrough_preserved(plan)


def test_mixture_matches_plan_regardless_of_row_order(spark, rows):
    # Source "é" exceeds its cap only after the excess from source "a" is redistributed.
    mixture = Mixture(named_weights({"a": 10, "é": 2, "B": 0}, default=3))
    plan = mixture.plan(make_documents_df(spark, rows)).collect()
    targets = {"B": 0, "a": 300, "zero": 0, "é": 3600, None: pytest.approx(6100)}
    assert {row.source: row.target for row in plan} == targets
    shuffled_df = with_passthrough_columns(
        make_documents_df(spark, random.Random(1).sample(rows, len(rows)), 5)
    )
    mixed_rows = mixture.apply(shuffled_df).collect()
    expected = Counter((row.doc_id, i + 1) for row in plan for i in range(row.copies))
    assert Counter((row.doc_id, row.copy_no) for row in mixed_rows) == expected
    assert_passthrough_preserved(mixed_rows)


def test_pivotal_sample_preserves_group_totals_and_inclusion_probabilities(spark):
    unit_type = F.col("id") % 4
    units_df = spark.range(24_000).select(
        F.col("id").alias("unit"),
        F.lit([1, 7, 20, 3])[unit_type].cast("long").alias("size"),
        F.lit([0.1, 0.8, 0.35, 0.5])[unit_type].alias("chance"),
        F.floor(F.col("id") / 600).alias("group"),
        F.lit(600).alias("n_units"),
    )
    sampled = units_df.join(
        pivotal_sample(units_df, seed=1, fan_in=8), "unit"
    ).toPandas()
    assert sampled.unit.is_unique
    expected_total = 150 * (0.1 + 5.6 + 7 + 1.5)
    assert (sampled.groupby("group")["size"].sum() - expected_total).abs().max() <= 10
    inclusion_rates = sampled.groupby("chance").size() / 6000
    assert inclusion_rates.tolist() == pytest.approx(
        inclusion_rates.index.tolist(), abs=0.02
    )
