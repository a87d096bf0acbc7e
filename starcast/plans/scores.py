"""Jobs that evaluate, blend and export score files produced by external scorers."""

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import blending, evaluation
from starcast.operators.ratings import filter_valid_rows
from starcast.sources import csv_files
from starcast.sources.tables import read_table, read_tables


def evaluate_files(
    spark: SparkSession, truth_csv: str, predictions_csv: str, quoted: bool = False
) -> DataFrame:
    """Compute RMSE and five error buckets for a predictions CSV, or for one directory per scorer.

    By default, the ground truth is parsed the same way as a prediction request file. Set ``quoted``
    for files exported from tables, whose IDs may contain commas, leading or trailing whitespace
    and line breaks.
    """
    scores = csv_files.read_scores(spark, predictions_csv, multi_line=quoted)
    return evaluation.error_report(
        scores, csv_files.read_truth(spark, truth_csv, quoted)
    )


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the absolute error of every scored request, to help find the worst predictions."""
    return evaluation.error_list(*_read_scores_and_requests(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and tail percentiles of each scorer's absolute errors."""
    percentiles = (25, 50, 75, 90, 95, 99)
    return evaluation.error_quantiles(
        *_read_scores_and_requests(spark, data_dir), percentiles
    )


def error_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each scorer's errors by the user's and the business's training rating counts."""
    ratings = read_table(spark, data_dir, "ratings")
    return evaluation.errors_by_activity(
        *_read_scores_and_requests(spark, data_dir), ratings
    )


def blend_scores(
    spark: SparkSession, data_dir: str, alpha: float = blending.ALPHA
) -> DataFrame:
    """Blend each pair's ``model`` and ``cf`` scores, both weighted by ``alpha`` and equally."""
    return blending.paired_scores(
        read_table(spark, data_dir, "past_scores")
    ).withColumns(
        {
            "prediction": blending.blend("model_score", "cf_score", alpha),
            "even_prediction": blending.blend("model_score", "cf_score", 0.5),
        }
    )


def blend_weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out RMSE of the blended scores for weights from 0 to 100% in 5% steps."""
    scores, requests = _read_scores_and_requests(spark, data_dir)
    return blending.weight_sweep(blending.paired_scores(scores), requests)


def export_sorted_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish one sorted CSV directory per scorer and read the files back, one row per line."""
    scores = filter_valid_rows(read_table(spark, data_dir, "past_scores"), "prediction")
    return csv_files.read_export(spark, csv_files.export_scores(scores, output))


def _read_scores_and_requests(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "past_scores", "rating_requests")
