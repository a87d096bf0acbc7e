"""Streaming aggregations whose results don't depend on arrival order or batch size.

No watermarks are used, because late data must always be included. State grows with the number of
keys, so use the RocksDB state store on a cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.errors import BUCKET_COLUMNS, bucket_counts, total
from starcast.functions.numbers import is_finite
from starcast.operators.features import review_feature_records
from starcast.operators.ranking import latest_per_key
from starcast.operators.ratings import filter_valid_rows
from starcast.schema import PAIR_KEYS

_MICROSECONDS_PER_DAY = 86_400_000_000


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return each user's latest review features by ``seq``, which is included as ``last_seq``."""
    records = review_feature_records(reviews)
    return latest_per_key(
        records.select(F.col("seq").alias("last_seq"), "*"), ["user_id"]
    )


def aggregate_monthly_stars(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews and compute the count and mean stars per business and UTC month."""
    dedup_keys = ["review_id", "business_id", "review_ts", "stars"]
    deduplicated = (
        reviews.select(dedup_keys).dropna().filter(is_finite("stars")).dropDuplicates()
    )
    # Use days since the epoch so the result doesn't depend on the session time zone.
    micros = F.unix_micros("review_ts")
    epoch_day = (
        micros - F.pmod(micros, F.lit(_MICROSECONDS_PER_DAY))
    ) / _MICROSECONDS_PER_DAY
    month = F.trunc(F.date_from_unix_date(epoch_day.cast("int")), "month")
    return deduplicated.groupBy("business_id", month.alias("month_start")).agg(
        F.count("*").alias("n_reviews"), F.avg("stars").alias("mean_stars")
    )


def compute_matched_errors(scores: DataFrame, requests: DataFrame) -> DataFrame:
    """Join both streams and return ``scorer, error, weight`` per match, in any arrival order."""
    predictions = filter_valid_rows(scores, "prediction").select(
        "scorer", *PAIR_KEYS, "prediction"
    )
    actuals = filter_valid_rows(requests).select(*PAIR_KEYS, "stars")
    matches = _preaggregate_counts(predictions, "n_scores").join(
        _preaggregate_counts(actuals, "n_requests"), PAIR_KEYS
    )
    return matches.select(
        "scorer",
        (F.col("stars") - F.col("prediction")).alias("error"),
        (F.col("n_scores") * F.col("n_requests")).alias("weight"),
    )


def _preaggregate_counts(stream: DataFrame, count_col: str) -> DataFrame:
    """Collapse duplicate rows within each Arrow batch, storing their count in ``count_col``.

    A stateful aggregation cannot precede a join without a watermark. This pre-aggregation is
    stateless, but still prevents a heavily duplicated pair from skewing a single join task.
    """
    columns = stream.columns

    def count_duplicates(batches):
        import pyarrow as pa

        for batch in batches:
            groups = pa.table(batch).group_by(columns, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": count_col}).to_batches()

    return stream.mapInArrow(
        count_duplicates, stream.withColumn(count_col, F.lit(None).cast("long")).schema
    )


def error_totals(errors: DataFrame) -> DataFrame:
    """Compute per-scorer error totals that are additive across batches."""
    error, weight = F.col("error"), F.col("weight")
    return errors.groupBy("scorer").agg(
        total(weight).alias("n_matched"),
        F.sum(error * error * weight).alias("squared_error"),
        *bucket_counts(error, weight),
    )


def compute_error_metrics(totals: DataFrame) -> DataFrame:
    """Return RMSE and bucket counts from the output of ``error_totals``."""
    rmse = F.sqrt(F.col("squared_error") / F.col("n_matched"))
    return totals.select("scorer", "n_matched", rmse.alias("rmse"), *BUCKET_COLUMNS)
