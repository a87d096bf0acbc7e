"""DuckDB reference queries for the collaborative filtering jobs, using plain self-joins."""

from starcast.plans.profiles_sql import (
    LABELLED_REQUESTS,
    LATEST_RATINGS,
    REQUEST_CASES,
    REQUESTED_PAIRS,
)
from starcast.plans.scores_sql import bucket_counts_sql


def _correlations(ratings_sql: str = LATEST_RATINGS) -> str:
    return f"""
WITH centred AS (
    SELECT *, stars - avg(stars) OVER (PARTITION BY business_id) AS d FROM ({ratings_sql})
)
SELECT a.business_id, b.business_id AS neighbor_id, count(*) AS n_common,
       round(coalesce(sum(a.d * b.d) / nullif(sqrt(sum(a.d * a.d) * sum(b.d * b.d)), 0), 0), 9)
           AS pearson
FROM centred a JOIN centred b USING (user_id) GROUP BY a.business_id, b.business_id
"""


def pearson_pairs_sql(ratings_sql: str) -> str:
    """Return SQL for the Pearson correlation of business pairs with at least three co-raters."""
    return f"""
SELECT business_id AS business_id_1, neighbor_id AS business_id_2, n_common, pearson
FROM ({_correlations(ratings_sql)}) WHERE business_id < neighbor_id AND n_common >= 3
"""


def _neighbors_sql(pairs_sql: str, k: int = 10, min_common: int = 3) -> str:
    return f"""
WITH cells AS ({LATEST_RATINGS}),
means AS (SELECT business_id, avg(stars) AS m FROM cells GROUP BY business_id),
weighed AS (
    SELECT p.user_id, p.business_id, c.business_id AS neighbor_id,
           coalesce(s.n_common, 0) AS n_common,
           if(s.n_common >= {min_common}, s.pearson, round((5 - abs(mj.m - mb.m)) / 5, 9))
               AS weight,
           c.stars
    FROM ({pairs_sql}) p
    JOIN cells c ON c.user_id = p.user_id
    JOIN means mb ON mb.business_id = p.business_id
    JOIN means mj ON mj.business_id = c.business_id
    LEFT JOIN ({_correlations()}) s
        ON s.business_id = p.business_id AND s.neighbor_id = c.business_id
)
SELECT user_id, business_id,
       row_number() OVER (PARTITION BY user_id, business_id
                          ORDER BY weight DESC, neighbor_id)::INTEGER AS rank_no,
       neighbor_id, n_common, weight, stars
FROM weighed QUALIFY rank_no <= {k}
"""


def neighbor_predictions_sql(pairs_sql: str, k: int = 10, min_common: int = 3) -> str:
    return f"""
WITH asked AS ({pairs_sql}), rated AS ({LATEST_RATINGS})
SELECT user_id, business_id, coalesce(average, user_mean, business_mean, 3.75) AS prediction,
       user_mean, business_mean
FROM asked
LEFT JOIN (SELECT user_id, avg(stars) AS user_mean FROM rated GROUP BY 1) USING (user_id)
LEFT JOIN (SELECT business_id, avg(stars) AS business_mean FROM rated GROUP BY 1)
    USING (business_id)
LEFT JOIN (SELECT user_id, business_id,
                  coalesce(sum(weight * stars ORDER BY rank_no)
                           / nullif(sum(abs(weight) ORDER BY rank_no), 0), 3.5) AS average
           FROM ({_neighbors_sql("FROM asked", k, min_common)}) GROUP BY 1, 2)
    USING (user_id, business_id)
"""


CO_RATER_COUNTS = f"""
SELECT business_id AS business_id_1, neighbor_id AS business_id_2, n_common
FROM ({_correlations()}) WHERE business_id < neighbor_id
"""

PEARSON_PAIRS = pearson_pairs_sql(LATEST_RATINGS)

NEIGHBOR_INDEX = f"""
SELECT business_id,
       row_number() OVER (PARTITION BY business_id
                          ORDER BY pearson DESC, neighbor_id)::INTEGER AS rank_no,
       neighbor_id, n_common, pearson
FROM ({_correlations()}) WHERE business_id != neighbor_id AND n_common >= 3 AND pearson > 0
QUALIFY rank_no <= 10
"""

REQUEST_NEIGHBORS = _neighbors_sql(REQUESTED_PAIRS)

NEIGHBOR_PREDICTIONS = f"""
SELECT user_id, business_id, prediction FROM ({neighbor_predictions_sql(REQUESTED_PAIRS)})
"""

_UNRATED_NEIGHBORS = f"""
SELECT user_id, neighbor_id AS business_id
FROM ({LATEST_RATINGS}) JOIN ({NEIGHBOR_INDEX}) USING (business_id)
EXCEPT SELECT user_id, business_id FROM ({LATEST_RATINGS})
"""

SCORED_CANDIDATES = neighbor_predictions_sql(_UNRATED_NEIGHBORS)

RECOMMENDATIONS = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY round(prediction, 9) DESC, business_id)::INTEGER AS rank_no,
       business_id, round(prediction, 9) AS score
FROM ({SCORED_CANDIDATES}) QUALIFY rank_no <= 10
"""

RECOMMENDATION_QUALITY = f"""
WITH relevant AS (
    SELECT user_id, business_id FROM ({LABELLED_REQUESTS})
    EXCEPT SELECT user_id, business_id FROM ({LATEST_RATINGS})
), shown AS (
    SELECT rank_no, r.user_id IS NOT NULL AS is_hit
    FROM ({RECOMMENDATIONS}) s
    LEFT JOIN relevant r ON r.user_id = s.user_id AND r.business_id = s.business_id
    WHERE s.user_id IN (SELECT user_id FROM relevant)
), counts AS (
    SELECT cutoff, (SELECT count(DISTINCT user_id) FROM relevant) AS n_users,
           (SELECT count(*) FROM relevant) AS n_relevant,
           count(rank_no) AS n_recommended, count(*) FILTER (is_hit) AS n_hits
    FROM (VALUES (1), (5), (10)) c(cutoff) LEFT JOIN shown ON rank_no <= cutoff GROUP BY cutoff
)
SELECT *, n_hits / nullif(n_recommended, 0) AS pair_precision,
       n_hits / nullif(n_relevant, 0) AS pair_recall
FROM counts
"""

ERRORS_BY_CASE = f"""
WITH errors AS (
    SELECT request_case AS own_case, round(abs(stars - prediction), 9) AS e
    FROM ({LABELLED_REQUESTS})
    JOIN ({NEIGHBOR_PREDICTIONS}) USING (user_id, business_id)
    JOIN ({REQUEST_CASES}) USING (user_id, business_id)
)
SELECT request_case, count(e) AS n_labelled, sqrt(avg(e * e)) AS rmse, {bucket_counts_sql("e")}
FROM (VALUES ('both_known'), ('new_user'), ('new_business'), ('both_new'), ('all')) c(request_case)
LEFT JOIN errors ON request_case IN (own_case, 'all') GROUP BY request_case
"""

_BASELINES = {
    "global_mean": f"coalesce((SELECT avg(stars) FROM ({LATEST_RATINGS})), 3.5)",
    "user_mean": "coalesce(user_mean, 3.5)",
    "business_mean": "coalesce(business_mean, 3.5)",
    "item_cf": "prediction",
    "item_cf_clamped": "least(5, greatest(1, prediction))",
}
BASELINE_ERRORS = f"""
WITH labelled AS (
    FROM ({LABELLED_REQUESTS})
    JOIN ({neighbor_predictions_sql(REQUESTED_PAIRS)}) USING (user_id, business_id)
)
""" + "UNION ALL".join(
    f"""
SELECT '{name}' AS predictor, count(*) AS n_labelled, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae
FROM (SELECT stars - {prediction_expr} AS e FROM labelled)
""" for name, prediction_expr in _BASELINES.items()
)

PARAMETER_ERRORS = "UNION ALL".join(f"""
SELECT {k} AS n_neighbors, {min_common} AS min_common, count(*) AS n_labelled,
       sqrt(avg((stars - prediction) ** 2)) AS rmse
FROM ({LABELLED_REQUESTS})
JOIN ({neighbor_predictions_sql(REQUESTED_PAIRS, k, min_common)}) USING (user_id, business_id)
""" for k in (5, 10, 20) for min_common in (3, 10, 30))
