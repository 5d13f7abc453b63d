-- Violations of the transactions table definition, per rule and column.
SELECT 'type' AS rule, c AS "column", CAST(0 AS BIGINT) AS violations
FROM (VALUES ('transaction_id'), ('user_id'), ('amount'), ('currency'), ('transaction_date'), ('is_fraud')) v(c)
UNION ALL
SELECT 'not_null', 'transaction_id', count(*) FILTER (WHERE transaction_id IS NULL) FROM transactions
UNION ALL SELECT 'not_null', 'user_id', count(*) FILTER (WHERE user_id IS NULL) FROM transactions
UNION ALL SELECT 'not_null', 'amount', count(*) FILTER (WHERE amount IS NULL) FROM transactions
UNION ALL SELECT 'not_null', 'currency', count(*) FILTER (WHERE currency IS NULL) FROM transactions
UNION ALL SELECT 'not_null', 'transaction_date', count(*) FILTER (WHERE transaction_date IS NULL) FROM transactions
UNION ALL SELECT 'not_null', 'is_fraud', count(*) FILTER (WHERE is_fraud IS NULL) FROM transactions
UNION ALL
SELECT 'primary_key', 'transaction_id', count(transaction_id) - count(DISTINCT transaction_id) FROM transactions
