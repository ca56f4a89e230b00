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
), classes AS (
    SELECT '0' AS row_label, tn AS hits, tn + fn AS predicted, tn + fp AS support FROM best
    UNION ALL SELECT '1', tp, tp + fp, tp + fn FROM best
), figures AS (
    SELECT *, coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
        coalesce(support / nullif(sum(support) OVER (), 0), 0) AS weight
    FROM classes
)
SELECT row_label, p AS "precision", r AS recall, f1, support FROM figures
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM figures
UNION ALL SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f1 * weight), sum(support)::BIGINT FROM figures
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(sum(hits) / nullif(sum(support), 0), 0), sum(support)::BIGINT
FROM figures
