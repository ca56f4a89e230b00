WITH installed AS (
    SELECT DISTINCT user_id, app_id FROM installs WHERE app_id IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY app_id) AS n_users FROM installed
), pairs AS (
    SELECT a.app_id AS app_id_i, b.app_id AS app_id_j, a.n_users AS n_i, b.n_users AS n_j, count(*) AS n_both
    FROM counted a JOIN counted b ON a.user_id = b.user_id AND a.app_id <> b.app_id
    GROUP BY ALL
), neighbours AS (
    SELECT * FROM pairs
    QUALIFY row_number() OVER (PARTITION BY app_id_i ORDER BY n_both / (n_i + n_j - n_both) DESC, app_id_j) <= 10
), candidates AS (
    SELECT user_id, app_id_j AS app_id, sum(n_both)::BIGINT AS score
    FROM installed JOIN neighbours ON installed.app_id = app_id_i
    GROUP BY user_id, app_id_j
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, app_id))::INTEGER AS recommendation_rank,
    app_id, score
FROM candidates ANTI JOIN installed USING (user_id, app_id)
QUALIFY recommendation_rank <= 5
