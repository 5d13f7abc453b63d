-- Transactions as export CSV lines: UTC seconds, true/false, nulls empty.
SELECT coalesce(CAST(transaction_id AS VARCHAR), '') || ',' ||
       coalesce(CAST(user_id AS VARCHAR), '') || ',' ||
       coalesce(CAST(amount AS VARCHAR), '') || ',' ||
       coalesce(currency, '') || ',' ||
       coalesce(strftime(timezone('UTC', transaction_date), '%Y-%m-%d %H:%M:%S'), '') || ',' ||
       coalesce(CASE WHEN is_fraud THEN 'true' WHEN NOT is_fraud THEN 'false' END, '') AS line
FROM transactions
