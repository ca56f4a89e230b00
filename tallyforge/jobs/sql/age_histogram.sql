SELECT bin::INTEGER AS bin_start, (bin + 5)::INTEGER AS bin_end, count(account_id) AS n_accounts,
    100 * count(account_id) / nullif((SELECT count(*) FROM credit_accounts), 0) AS "percent"
FROM range(0, 95, 5) AS bins(bin)
LEFT JOIN credit_accounts ON age_years >= bin AND age_years < bin + 5 + (bin = 90)::INTEGER
GROUP BY bin
