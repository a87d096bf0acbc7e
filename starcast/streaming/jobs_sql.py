"""DuckDB SQL for the final results of the streaming jobs."""

from starcast.plans.collaborative_sql import NEIGHBOR_PREDICTIONS
from starcast.plans.features_sql import latest_rows_sql
from starcast.plans.loading_sql import RATING_LINES
from starcast.plans.scores_sql import PREDICTION_ERRORS, bucket_counts_sql

LATEST_REVIEWS = f"""
SELECT user_id, seq AS last_seq, stars AS r_stars, useful::DOUBLE AS r_useful,
       funny::DOUBLE AS r_funny, cool::DOUBLE AS r_cool
FROM ({latest_rows_sql("reviews", "user_id")})
"""

MONTHLY_STARS = """
SELECT business_id, date_trunc('month', make_timestamp(epoch_us(review_ts)))::DATE AS month_start,
       count(*) AS n_reviews, avg(stars) AS mean_stars
FROM (SELECT DISTINCT review_id, business_id, review_ts, stars FROM reviews)
WHERE review_id IS NOT NULL AND business_id IS NOT NULL AND review_ts IS NOT NULL
  AND isfinite(stars)
GROUP BY 1, 2
"""

LATEST_RATING_LINES = f"""
SELECT user_id, business_id, arg_max(stars, seq) AS stars, max(seq) AS last_seq, count(*) AS n_lines
FROM ({RATING_LINES}) WHERE status = 'ok' GROUP BY user_id, business_id
"""

SCORER_METRICS = f"""
SELECT scorer, count(*) AS n_matched, sqrt(avg(abs_error * abs_error)) AS rmse,
       {bucket_counts_sql("abs_error")}
FROM ({PREDICTION_ERRORS}) GROUP BY scorer
"""

SCORED_REQUESTS = f"""
SELECT user_id, business_id, prediction
FROM rating_requests JOIN ({NEIGHBOR_PREDICTIONS}) USING (user_id, business_id)
"""
