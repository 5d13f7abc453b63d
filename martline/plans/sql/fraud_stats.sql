-- Per sending user: count and signed sum of fraudulent transactions.
SELECT user_id, count(*) AS fraud_transactions_sent,
       CAST(sum(amount) AS BIGINT) AS total_fraud_amount_sent
FROM transactions
WHERE is_fraud
GROUP BY user_id
