WITH installed AS (
    SELECT DISTINCT user_id, app_id FROM installs WHERE app_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY app_id) AS n_users FROM installed
), pairs AS (
    SELECT a.app_id AS app_id_i, b.app_id AS app_id_j, a.n_users AS n_i, b.n_users AS n_j, count(*) AS n_both
    FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.app_id < b.app_id
    GROUP BY ALL
)
SELECT app_id_i, app_id_j, n_both / sqrt(n_i * n_j) AS cosine_similarity, n_both AS dot_product,
    (SELECT count(DISTINCT user_id) FROM installed) * n_both / (n_i * n_j) AS cond_probability,
    n_both / (n_i + n_j - n_both) AS jaccard_similarity
FROM pairs
