WITH scored AS (
    SELECT * FROM labelled_cases WHERE isfinite(screen_score) AND screen_score BETWEEN 0 AND 1
), misses AS (
    SELECT CASE target_class WHEN 0 THEN screen_score ELSE 1 - screen_score END AS miss
    FROM scored WHERE target_class IN (0, 1)
), chosen AS (
    SELECT coalesce(list(miss ORDER BY miss)[(9 * (count(*) + 1) + 9) // 10], 1) AS cutoff FROM misses
)
SELECT case_id, cutoff, screen_score <= cutoff AS includes_0, 1 - screen_score <= cutoff AS includes_1
FROM scored, chosen
