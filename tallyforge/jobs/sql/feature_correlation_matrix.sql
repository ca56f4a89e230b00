WITH cells AS (
    UNPIVOT (SELECT case_id, COLUMNS('feature_') FROM labelled_cases WHERE isfinite(COLUMNS('feature_')))
    ON COLUMNS('feature_') INTO NAME feature VALUE x
), pairs AS (
    SELECT a.feature AS column_i, b.feature AS column_j, count(*) AS n, corr(a.x, b.x) AS r
    FROM cells a JOIN cells b USING (case_id) GROUP BY ALL
), layout AS (
    SELECT 'feature_' || i AS column_i, 'feature_' || j AS column_j
    FROM range(1, 11) AS down(i), range(1, 11) AS across(j)
)
SELECT column_i, column_j, coalesce(n, 0) AS n_cases, nullif(r, 'NaN'::DOUBLE) AS correlation
FROM layout LEFT JOIN pairs USING (column_i, column_j)
