WITH installed AS (
    SELECT user_id, app_id, min(installed_at) < TIMESTAMP '2024-04-01' AS is_known
    FROM installs WHERE app_id IS NOT NULL AND installed_at IS NOT NULL
    GROUP BY ALL
), known AS (
    SELECT user_id, app_id, count(*) OVER (PARTITION BY app_id) AS n FROM installed WHERE is_known
), tested AS (
    SELECT user_id FROM installed GROUP BY user_id HAVING count(DISTINCT is_known) = 2
), pairs AS (
    SELECT x.app_id, y.app_id AS neighbour, x.n AS a, y.n AS b, count(*) AS c
    FROM known x JOIN known y ON x.user_id = y.user_id AND x.app_id <> y.app_id
    GROUP BY ALL
), measures AS (
    SELECT unnest(['cosine', 'dot_product', 'jaccard', 'lift']) AS measure
), awards AS (
    SELECT measure, app_id, neighbour, 11 - row_number() OVER (
        PARTITION BY measure, app_id
        ORDER BY CASE measure WHEN 'cosine' THEN c * c / b WHEN 'dot_product' THEN c
            WHEN 'jaccard' THEN c / (a + b - c) ELSE c / b END DESC, neighbour
    ) AS points
    FROM pairs, measures
    QUALIFY points > 0
), candidates AS (
    SELECT measure, user_id, neighbour AS app_id, sum(points) AS score
    FROM known JOIN tested USING (user_id) JOIN awards USING (app_id)
    GROUP BY measure, user_id, neighbour
), recommended AS (
    SELECT * FROM candidates ANTI JOIN known USING (user_id, app_id)
    QUALIFY row_number() OVER (PARTITION BY measure, user_id ORDER BY score DESC, app_id) <= 5
)
SELECT measure, (SELECT count(*) FROM tested) AS n_users, count(r.user_id) AS n_recommended, count(i.user_id) AS n_hits,
    count(DISTINCT i.user_id) / nullif((SELECT count(*) FROM tested), 0) AS hit_rate
FROM measures
LEFT JOIN recommended r USING (measure)
LEFT JOIN installed i ON i.user_id = r.user_id AND i.app_id = r.app_id
GROUP BY measure
