WITH rated AS (
    SELECT user_id, app_id, max(star_rating) AS weight
    FROM installs WHERE app_id IS NOT NULL AND star_rating BETWEEN 1 AND 6 GROUP BY ALL
), normed AS (
    SELECT *, sqrt(sum(weight * weight) OVER (PARTITION BY app_id)) AS norm FROM rated
), pairs AS (
    SELECT a.app_id AS app_id_i, b.app_id AS app_id_j, sum(a.weight * b.weight)::BIGINT AS dot_product,
        a.norm AS norm_i, b.norm AS norm_j
    FROM normed a JOIN normed b ON a.user_id = b.user_id AND a.app_id < b.app_id
    GROUP BY ALL
)
SELECT *, dot_product / (norm_i * norm_j) AS cosine_similarity,
    dot_product / (norm_i * norm_i + norm_j * norm_j - dot_product) AS jaccard_similarity
FROM pairs
