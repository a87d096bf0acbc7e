"""DuckDB reference queries for the offline evaluation jobs."""

from starcast.plans.collaborative_sql import neighbor_predictions_sql
from starcast.plans.loading_sql import RATING_LINES, REQUEST_LINES
from starcast.plans.profiles_sql import LATEST_RATINGS, VALID_RATINGS

HOLDOUT_RECORDS = f"""
WITH held AS (
    FROM ({LATEST_RATINGS})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY last_seq DESC)
            <= count(*) OVER (PARTITION BY user_id) // 5
)
SELECT 'request' AS dataset, last_seq AS seq, user_id, business_id, stars FROM held
UNION ALL SELECT 'train', seq, user_id, business_id, stars
FROM ({VALID_RATINGS}) ANTI JOIN held USING (user_id, business_id)
UNION ALL SELECT 'review', seq, user_id, business_id, stars
FROM reviews ANTI JOIN held USING (user_id, business_id) WHERE user_id IS NOT NULL
"""


def _predictions_sql(train_sql: str, requests_sql: str) -> str:
    """Build a query that scores ``requests_sql``, using ``train_sql`` as the ratings table."""
    pairs_sql = f"SELECT DISTINCT user_id, business_id FROM ({requests_sql})"
    return f"""
WITH ratings AS ({train_sql})
FROM ({requests_sql}) JOIN ({neighbor_predictions_sql(pairs_sql)}) USING (user_id, business_id)
"""


def _period_errors_sql(no: int) -> str:
    history_sql = f"FROM dated WHERE period_no < {no}"
    return f"""
SELECT {no} AS period_no, (SELECT count(*) {history_sql}) AS n_history, count(*) AS n_test,
       count(user_mean + business_mean) AS n_both_known,
       sqrt(avg((stars - prediction) ** 2)) AS rmse,
       sqrt(avg((stars - (SELECT avg(stars) {history_sql})) ** 2)) AS baseline_rmse
FROM ({_predictions_sql(history_sql, f"FROM dated WHERE period_no = {no}")})
"""


ERRORS_BY_PERIOD = f"""
WITH dated AS (
    SELECT *, 5 * (row_number() OVER (ORDER BY seq) - 1) // count(*) OVER () AS period_no
    FROM ({VALID_RATINGS})
)
{"UNION ALL".join(map(_period_errors_sql, range(1, 5)))}
"""


def _stage_errors_sql(stage: str, train_sql: str) -> str:
    return f"""
SELECT '{stage}' AS stage, bucket::INTEGER AS bucket,
       count(e) FILTER (least(floor(e), 4) = bucket) AS n_errors, count(e) AS n_matched,
       sqrt(avg(e * e)) AS rmse
FROM range(5) buckets(bucket)
LEFT JOIN (SELECT round(abs(stars - prediction), 9) AS e FROM ({_predictions_sql(train_sql, "FROM wanted")}))
    ON true
GROUP BY bucket
"""


ERRORS_BEFORE_AFTER_DELIVERY = f"""
WITH kept AS (FROM ratings),
added AS (
    SELECT seq + (1::HUGEINT << 64) AS seq, user_id, business_id, stars
    FROM ({RATING_LINES}) WHERE status = 'ok'
),
wanted AS (FROM ({REQUEST_LINES}) WHERE status = 'ok')
{_stage_errors_sql("before", "FROM kept")}
UNION ALL {_stage_errors_sql("after", "FROM kept UNION ALL BY NAME FROM added")}
"""
