"""Streaming jobs over the tables in a data folder.

Each job reads its tables as streams, processes the data added since its last run, writes to
``output``, and returns the stored result. If ``interval`` is set, it runs until stopped instead.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import lsh, trees
from starcast.operators.neighbors import NeighborModel
from starcast.operators.ratings import entity_means, latest_ratings, drop_null_ids
from starcast.operators.skew import repeat_rows
from starcast.operators.trees import TreeModel, TreeSettings
from starcast.plans.features import read_side_features
from starcast.schema import ENTITY_KEYS, PAIR_KEYS
from starcast.sources import parsers
from starcast.sources.filesystem import Location
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.outputs import publish_table
from starcast.sources.scratch import new_scratch_path, scratch_scope
from starcast.sources.tables import read_table, stream_table
from starcast.streaming import aggregates, sinks


def stream_rating_means(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the mean rating of each user and each business."""
    means = entity_means(stream_table(spark, data_dir, "ratings"))
    return _run_streaming_upsert(means, ENTITY_KEYS, output, interval)


def stream_last_review_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update the four features from each user's latest review."""
    features = aggregates.get_latest_reviews(stream_table(spark, data_dir, "reviews"))
    return _run_streaming_upsert(features, ["user_id"], output, interval)


def stream_monthly_review_stars(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update mean stars per business and month, including late-arriving reviews."""
    monthly_stars = aggregates.aggregate_monthly_stars(
        stream_table(spark, data_dir, "reviews")
    )
    return _run_streaming_upsert(
        monthly_stars, ["business_id", "month_start"], output, interval
    )


def stream_similar_businesses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Incrementally update MinHash signatures and estimate similar pairs from them alone.

    The pairs are published to the ``pairs`` subfolder of the output after each micro-batch.
    """
    table = KeyedTable(
        spark, output or new_scratch_path(spark, "stream"), ["business_id"]
    )

    def publish_pairs() -> None:
        publish_table(lsh.estimate_similar_pairs(table.read()), f"{table.path}/pairs")

    signatures = lsh.compute_signatures(stream_table(spark, data_dir, "ratings"))
    sinks.await_queries(
        sinks.upsert_updates(signatures, table, interval, publish_pairs)
    )
    return spark.read.parquet(f"{table.path}/pairs")


def stream_rating_file_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Parse raw rating lines and upsert the latest rating for each user-business pair.

    Rejected lines are appended to the table's ``refused`` subfolder.
    """
    table = KeyedTable(spark, output or new_scratch_path(spark, "stream"), PAIR_KEYS)
    parsed = parsers.parse_ratings(stream_table(spark, data_dir, "rating_lines"))
    latest = latest_ratings(parsers.get_valid_rows(parsed)).withColumnRenamed(
        "n_ratings", "n_lines"
    )
    sinks.await_queries(
        sinks.upsert_updates(latest, table, interval),
        sinks.append_rows(
            parsers.get_rejected_rows(parsed), f"{table.path}/refused", interval
        ),
    )
    return table.read()


def stream_error_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Track each scorer's RMSE and error buckets as predictions and actual ratings arrive."""
    table = KeyedTable(spark, output or new_scratch_path(spark, "stream"), ["scorer"])
    errors = aggregates.compute_matched_errors(
        stream_table(spark, data_dir, "past_scores"),
        stream_table(spark, data_dir, "rating_requests"),
    )
    sinks.await_queries(
        sinks.add_to_totals(errors, aggregates.error_totals, table, interval)
    )
    return aggregates.compute_error_metrics(table.read())


def stream_cf_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming requests with a neighbor model that is fitted and saved on the first run."""
    output = output or new_scratch_path(spark, "stream")
    model_path = Location(spark, f"{output}/_model")
    if not model_path.exists():
        with scratch_scope(spark):
            NeighborModel.fit(
                read_table(spark, data_dir, "ratings"), path=str(model_path)
            )
    model = NeighborModel.load(spark, str(model_path))

    def score_batch(requests: DataFrame) -> DataFrame:
        scored = model.predict(requests, keep=[*PAIR_KEYS, "n_requests"])
        return repeat_rows(
            scored.select(*PAIR_KEYS, "prediction", "n_requests"), "n_requests"
        )

    return _score_request_stream(spark, data_dir, score_batch, output, interval)


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    interval: str | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Score incoming requests with a tree model that is fitted and saved on the first run."""
    output = output or new_scratch_path(spark, "stream")
    side_features = read_side_features(spark, data_dir)
    model_path = Location(spark, f"{output}/_model")
    if not model_path.exists():
        trees.train(
            read_table(spark, data_dir, "ratings"), side_features, settings
        ).save(spark, str(model_path))
    model = TreeModel.load(spark, str(model_path))

    def score_batch(requests: DataFrame) -> DataFrame:
        features = side_features.attach(
            requests.groupBy(PAIR_KEYS).count(), skew_from=requests
        )
        scored = model.predict(features).withColumn("n_rounds", F.lit(model.n_rounds))
        return repeat_rows(scored, "count")

    return _score_request_stream(spark, data_dir, score_batch, output, interval)


def _run_streaming_upsert(
    updates: DataFrame, keys: list[str], output: str | None, interval: str | None
) -> DataFrame:
    spark = updates.sparkSession
    table = KeyedTable(spark, output or new_scratch_path(spark, "stream"), keys)
    sinks.await_queries(sinks.upsert_updates(updates, table, interval))
    return table.read()


def _score_request_stream(
    spark: SparkSession,
    data_dir: str,
    answer: Callable[[DataFrame], DataFrame],
    output: str | None,
    interval: str | None,
) -> DataFrame:
    output = output or new_scratch_path(spark, "stream")
    requests = drop_null_ids(stream_table(spark, data_dir, "rating_requests")).select(
        PAIR_KEYS
    )
    sinks.await_queries(sinks.append_batch_results(requests, answer, output, interval))
    return sinks.read_batch_results(spark, output)
