"""Compare skew-safe operators with naive implementations and check the main physical plans."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F

from starcast.operators import ids
from starcast.operators.blocks import Blocks, meet
from starcast.operators.components import connected_components
from starcast.operators.ranking import (
    distributed_row_number,
    with_exclusive_prefix_sums,
)
from starcast.operators.skew import lookup_join, repeat_rows
from starcast.plans import features, profiles
from starcast.session import session_settings
from starcast.sources.scratch import materialize
from starcast.sources.tables import read_table, create_small_dataframe
from tests.support import assert_tables_equal, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Yield 6,000 rows, two thirds of them with key 0, with AQE partition coalescing disabled."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield spark.range(6000).selectExpr("id", "if(id % 3 > 0, 0, id % 500) AS key")


def max_partition_share(df, partition_col):
    counts = [
        count
        for _, count in df.select(partition_col.alias("p"))
        .groupBy("p")
        .count()
        .collect()
    ]
    return max(counts) / sum(counts)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_distributes_hot_key_and_matches_plain_join(
    spark, skewed, as_if_huge
):
    lookup_df = spark.range(400).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup_join(skewed, lookup_df, ["key"], "left")
    assert_tables_equal(joined_df, skewed.join(lookup_df, "key", "left"))
    assert max_partition_share(joined_df, F.spark_partition_id()) < 0.5


def test_row_number_distributes_hot_key_and_matches_window_function(skewed):
    numbered_df = distributed_row_number(skewed, ["key"], [F.desc("id")], "no", "size")
    window = Window.partitionBy("key")
    row_number = F.row_number().over(window.orderBy(F.desc("id"))).cast("long")
    expected_df = skewed.withColumns(
        {"no": row_number, "size": F.count("*").over(window)}
    )
    assert_tables_equal(numbered_df.select(expected_df.columns), expected_df)
    assert (
        max_partition_share(materialize(numbered_df, "numbered"), F.input_file_name())
        < 0.5
    )


def test_prefix_sums_match_window_function_on_skewed_data(skewed):
    prefix_sums_df = with_exclusive_prefix_sums(
        skewed, ["key"], ["id"], so_far=F.col("id")
    )
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assert_tables_equal(
        prefix_sums_df,
        skewed.withColumn("so_far", F.zeroifnull(F.sum("id").over(window))),
    )


def test_id_encoding_round_trips(spark, messy_dir, as_if_huge):
    dictionary_df = materialize(profiles.id_dictionary(spark, messy_dir), "dictionary")
    ratings_df = read_table(spark, messy_dir, "ratings").dropna(
        subset=["user_id", "business_id"]
    )
    encoded_df = ids.encode(ratings_df, dictionary_df).drop("user_id", "business_id")
    assert_tables_equal(
        ids.decode(encoded_df, dictionary_df).select(ratings_df.columns), ratings_df
    )


def test_repeat_rows_produces_exact_counts_across_partitions(spark, as_if_huge):
    counts = {"once": 1, "block": 6, "more": 7, "hot": 500}
    repeated_df = repeat_rows(
        create_small_dataframe(spark, "name string, n bigint", counts.items()), "n"
    )
    assert Counter(name for (name,) in repeated_df.collect()) == counts
    assert max_partition_share(repeated_df, F.spark_partition_id()) < 0.5


def test_blocks_are_bounded_and_generate_each_in_focus_pair_once(spark, as_if_huge):
    df = spark.range(90).selectExpr("least(id DIV 4, 5) AS g", "id AS item")
    blocks = Blocks.pack(df.withColumn("in_focus", F.col("item") % 3 == 1), ["g"])
    assert blocks.any_split
    assert blocks.rows.agg(F.max(F.size("entries"))).first()[0] < 18
    pairs_df = meet(blocks.stripes()).selectExpr(
        "least(a.item, b.item)", "greatest(a.item, b.item)"
    )
    assert collect_sorted_rows(pairs_df) == [
        (a, b)
        for a in range(90)
        for b in range(a, 90)
        if min(a // 4, 5) == min(b // 4, 5) and 1 in (a % 3, b % 3)
    ]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 25), st.integers(0, 25)), min_size=12, max_size=25
    )
)
def test_connected_components_match_label_propagation(spark, edges):
    labels = {node: node for edge in edges for node in edge}
    for _ in labels:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    components_df = connected_components(
        create_small_dataframe(spark, "a bigint, b bigint", edges)
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, label) for node, label in labels.items() if node != label
    )


def test_plans_use_column_pruning_filter_pushdown_and_partial_aggregation(
    spark, small_dir
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        means_plan = get_executed_plan(profiles.business_means(spark, small_dir))
        reviews_plan = get_executed_plan(
            features.last_review_features(spark, small_dir)
        )
    assert (
        "ReadSchema: struct<user_id:string,business_id:string,stars:double>"
        in means_plan
    )
    assert "IsNotNull(business_id)" in means_plan and "partial_avg" in means_plan
    assert "review_id" not in reviews_plan and "partial_max_by" in reviews_plan


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each Parquet write, keyed by table name."""
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        plans[path.rpartition("/")[2].rpartition("-")[0]] = get_executed_plan(
            writer._df
        )
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return plans
