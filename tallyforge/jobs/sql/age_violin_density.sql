WITH spread AS (
    SELECT stddev_samp(age_years) * pow(count(age_years), -0.2) AS h, min(age_years) AS low, max(age_years) AS high
    FROM credit_accounts
), grid AS (
    SELECT i::INTEGER AS grid_index, low - 2 * h + i * (high - low + 4 * h) / 99 AS x, h
    FROM spread, range(100) AS points(i) WHERE low < high
), curve AS (
    SELECT grid_index, x, h, avg(exp(-pow((x - age_years) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid, credit_accounts GROUP BY ALL
)
SELECT grid_index, x, CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density, h AS bandwidth
FROM curve
