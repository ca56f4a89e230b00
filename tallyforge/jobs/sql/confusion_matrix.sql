WITH outcomes AS (
    SELECT k::INTEGER AS k, k::DOUBLE / 20 AS threshold,
        count(*) FILTER (screen_score > k::DOUBLE / 20 AND target_class = 1) AS tp,
        count(*) FILTER (screen_score > k::DOUBLE / 20 AND target_class = 0) AS fp,
        count(*) FILTER (screen_score <= k::DOUBLE / 20 AND target_class = 1) AS fn,
        count(*) FILTER (screen_score <= k::DOUBLE / 20 AND target_class = 0) AS tn
    FROM range(21) AS steps(k) LEFT JOIN labelled_cases ON isfinite(screen_score) AND screen_score BETWEEN 0 AND 1
    GROUP BY steps.k
), best AS (
    SELECT * FROM outcomes ORDER BY tp + tn DESC, k LIMIT 1
)
SELECT 0 AS target_class, tn AS predicted_0, fp AS predicted_1, threshold FROM best
UNION ALL SELECT 1, fn, tp, threshold FROM best
