SELECT account_id,
    coalesce(age_years, -99) AS age_years,
    coalesce(no_of_dependents, -99) AS no_of_dependents,
    coalesce(duration_months, -99) AS duration_months,
    CASE WHEN NOT isnan(account_balance) THEN account_balance ELSE -99 END AS account_balance,
    CASE WHEN NOT isnan(credit_amount) THEN credit_amount ELSE -99 END AS credit_amount,
    occupation,
    CASE sex WHEN 'male' THEN '1' WHEN 'female' THEN '0' ELSE sex END AS sex_text,
    CASE sex WHEN 'male' THEN 1 WHEN 'female' THEN 0 END AS sex_code
FROM credit_accounts
