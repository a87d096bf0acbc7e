"""DuckDB reference queries for the exact similarity jobs."""

from starcast.plans.profiles_sql import HAS_IDS


def jaccard_pairs_sql(ratings_table: str = "ratings") -> str:
    """Return SQL for the Jaccard similarity of businesses with co-raters, in both directions."""
    return f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS n
    FROM (SELECT DISTINCT user_id, business_id FROM {ratings_table} WHERE {HAS_IDS})
)
SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, a.n AS n_users_1,
       b.n AS n_users_2, count(*) AS n_common, count(*) / (a.n + b.n - count(*)) AS similarity
FROM members a JOIN members b ON a.user_id = b.user_id AND a.business_id != b.business_id
GROUP BY 1, 2, 3, 4
"""


def similar_pairs(ratings_table: str = "ratings") -> str:
    """Return SQL for the business pairs with a Jaccard similarity of at least 0.5."""
    return f"FROM ({jaccard_pairs_sql(ratings_table)}) WHERE business_id_1 < business_id_2 AND similarity >= 0.5"


RATER_SETS = f"""
SELECT business_id, user_id, count(*) OVER (PARTITION BY business_id) AS n_users
FROM ratings WHERE {HAS_IDS} GROUP BY business_id, user_id
"""

SIMILAR_PAIRS = similar_pairs()

MOST_SIMILAR = f"""
SELECT business_id_1 AS business_id,
       row_number() OVER (PARTITION BY business_id_1
                          ORDER BY similarity DESC, business_id_2)::INTEGER AS rank_no,
       business_id_2 AS neighbor_id, n_common, similarity
FROM ({jaccard_pairs_sql()}) QUALIFY rank_no <= 10
"""

SIMILAR_GROUPS = f"""
WITH RECURSIVE links(a, b) AS MATERIALIZED (
    SELECT business_id_1, business_id_2 FROM ({jaccard_pairs_sql()}) WHERE similarity >= 0.5
), reached(a, b) AS (
    FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON links.a = reached.b
)
SELECT a AS business_id, min(b) AS group_id, count(*) OVER (PARTITION BY min(b)) AS group_size
FROM reached GROUP BY a
"""
