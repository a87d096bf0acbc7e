"""DuckDB reference queries for the score jobs."""

from starcast.plans.profiles_sql import (
    BUSINESS_MEANS,
    HAS_IDS,
    LABELLED_REQUESTS,
    USER_MEANS,
)


def bucket_counts_sql(error_col: str) -> str:
    """Return SQL that counts the rows in each of the five absolute error buckets."""
    bounded_buckets = (
        f"count(*) FILTER (floor({error_col}) = {i}) AS n_bucket_{i}" for i in range(4)
    )
    return ", ".join(
        (*bounded_buckets, f"count(*) FILTER ({error_col} >= 4) AS n_bucket_4")
    )


_VALID_SCORES = f"SELECT * FROM past_scores WHERE {HAS_IDS} AND isfinite(prediction)"

PREDICTION_ERRORS = f"""
SELECT scorer, user_id, business_id, stars, prediction, abs(stars - prediction) AS abs_error
FROM ({_VALID_SCORES}) JOIN ({LABELLED_REQUESTS}) USING (user_id, business_id)
"""

ERROR_REPORT = f"""
SELECT scorer, bucket::INTEGER AS bucket,
       count(abs_error) FILTER (least(floor(abs_error), 4) = bucket) AS n_errors,
       count(abs_error) AS n_matched, sqrt(avg(abs_error * abs_error)) AS rmse
FROM (SELECT DISTINCT scorer, unnest(range(5)) AS bucket FROM past_scores)
LEFT JOIN ({PREDICTION_ERRORS}) USING (scorer) GROUP BY scorer, bucket
"""

ERRORS_BY_ACTIVITY = f"""
SELECT scorer, coalesce(10 ** floor(log10(u.n_ratings + 0.5)), 0)::BIGINT AS user_band,
       coalesce(10 ** floor(log10(b.n_ratings + 0.5)), 0)::BIGINT AS business_band,
       count(*) AS n_matched, sqrt(avg(abs_error * abs_error)) AS rmse, avg(abs_error) AS mae
FROM ({PREDICTION_ERRORS})
LEFT JOIN ({USER_MEANS}) u USING (user_id) LEFT JOIN ({BUSINESS_MEANS}) b USING (business_id)
GROUP BY ALL
"""

BLENDED_SCORES = f"""
WITH latest AS (
    FROM ({_VALID_SCORES})
    QUALIFY row_number() OVER (PARTITION BY scorer, user_id, business_id ORDER BY seq DESC) = 1
)
SELECT user_id, business_id, m.prediction AS model_score, c.prediction AS cf_score,
       0.99999999 * m.prediction + 0.00000001 * c.prediction AS prediction,
       (m.prediction + c.prediction) / 2 AS even_prediction
FROM latest m JOIN latest c USING (user_id, business_id)
WHERE m.scorer = 'model' AND c.scorer = 'cf'
"""

BLEND_WEIGHT_ERRORS = f"""
WITH measured AS (
    SELECT p::INTEGER AS model_percent, count(stars) AS n_matched,
           sqrt(avg((stars - p / 100 * model_score - (1 - p / 100) * cf_score) ** 2)) AS rmse
    FROM range(0, 101, 5) weights(p)
    LEFT JOIN (FROM ({BLENDED_SCORES}) JOIN ({LABELLED_REQUESTS}) USING (user_id, business_id))
        ON true
    GROUP BY p
)
SELECT *, rmse IS NOT NULL
          AND row_number() OVER (ORDER BY round(rmse, 9), model_percent DESC) = 1 AS is_best
FROM measured
"""

SORTED_SCORES = f"""
SELECT scorer,
       row_number() OVER (PARTITION BY scorer ORDER BY user_id, business_id, seq) AS line_no,
       user_id, business_id, prediction
FROM ({_VALID_SCORES})
"""
