"""Offline evaluation of predictors: holdout splits, rolling backtests and delivery impact."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import backtests, evaluation
from starcast.operators.matrix import RatingMatrix
from starcast.operators.neighbors import NeighborModel
from starcast.operators.ranking import union_in_sequence
from starcast.schema import PAIR_KEYS
from starcast.session import run_concurrently
from starcast.sources import csv_files, parsers
from starcast.sources.outputs import publish_table
from starcast.sources.scratch import materialize, new_scratch_path
from starcast.sources.tables import read_table
from starcast.sources.text import read_lines

_HOLDOUT_TABLES = {
    "train": "ratings",
    "request": "rating_requests",
    "review": "reviews",
}


def publish_holdout(
    ratings: DataFrame, reviews: DataFrame, output: str, share: float = 0.2
) -> DataFrame:
    """Publish the ``ratings``, ``rating_requests`` and ``reviews`` tables under ``output``.

    Returns the union of all three, labeled by a ``dataset`` column.
    """

    def publish_split(dataset: str, df: DataFrame) -> DataFrame:
        path = f"{output}/{_HOLDOUT_TABLES[dataset]}.parquet"
        if dataset == "request":
            publish_table(df.drop("seq"), path)
        else:
            df = publish_table(df, path)
        return df.select(F.lit(dataset).alias("dataset"), "seq", *PAIR_KEYS, "stars")

    splits = backtests.hold_out_latest(ratings, reviews, share)._asdict()
    tasks = (partial(publish_split, *split) for split in splits.items())
    return reduce(DataFrame.union, run_concurrently(ratings.sparkSession, *tasks))


def prepare_holdout_job(
    spark: SparkSession, data_dir: str, output: str | None = None, share: float = 0.2
) -> DataFrame:
    """Split the history into training ratings, held-out requests and leakage-free reviews."""
    # Read without the declared schemas, to pass through columns that no job in this library uses.
    ratings, reviews = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("ratings", "reviews")
    )
    return publish_holdout(
        ratings, reviews, output or new_scratch_path(spark, "holdout"), share
    )


def rolling_backtest(
    spark: SparkSession, data_dir: str, n_periods: int = 5
) -> DataFrame:
    """Backtest item-based collaborative filtering, predicting each period from the earlier ones."""
    return backtests.walk_forward_backtest(
        read_table(spark, data_dir, "ratings"), n_periods
    )


def evaluate_delivery_impact(
    ratings: DataFrame, rating_file: str, request_file: str, output: str
) -> DataFrame:
    """Report errors on a raw request file ``before`` and ``after`` adding a raw ratings file.

    Each stage's predictions are published as CSV under ``output`` and read back for evaluation.
    """
    spark = ratings.sparkSession
    incoming, requests = (
        materialize(parsers.get_valid_rows(parse(read_lines(spark, path))), "lines")
        for parse, path in (
            (parsers.parse_ratings, rating_file),
            (parsers.parse_requests, request_file),
        )
    )

    def predict_stage(stage: str, matrix: RatingMatrix) -> DataFrame:
        predictions = NeighborModel(matrix).predict(requests)
        predictions_path = csv_files.write_predictions(predictions, f"{output}/{stage}")
        return csv_files.read_scores(spark, predictions_path, stage)

    combined = union_in_sequence(ratings, [incoming])
    is_existing = F.col("seq") <= 0
    matrices = RatingMatrix.in_stages(
        combined, [is_existing, F.lit(True)], focus=requests
    )
    stages = dict(zip(("before", "after"), matrices, strict=True))
    before, after = run_concurrently(
        spark, *(partial(predict_stage, *stage) for stage in stages.items())
    )
    ground_truth = csv_files.read_truth(spark, request_file)
    report = evaluation.error_report(before.union(after), ground_truth, rounded=True)
    return report.withColumnRenamed("scorer", "stage")
