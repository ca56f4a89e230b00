SELECT 'customer' AS origin, c_custkey AS holder_id, c_acctbal AS balance FROM customer
UNION ALL SELECT 'supplier', s_suppkey, s_acctbal FROM supplier
UNION ALL SELECT 'credit', account_id, account_balance FROM credit_accounts
