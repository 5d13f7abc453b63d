-- Balances of each user and currency by month, over one row per transaction id.
WITH sent AS (
  SELECT CAST(m->>'transaction_id' AS BIGINT) AS transaction_id, CAST(m->>'user_id' AS BIGINT) AS user_id,
         CAST(m->>'amount' AS BIGINT) AS amount, m->>'currency' AS currency,
         timezone('UTC', CAST(m->>'transaction_date' AS TIMESTAMPTZ)) AS transaction_date,
         CAST(m->>'is_fraud' AS BOOLEAN) AS is_fraud, "timestamp" AS sent_at, "partition" AS p, "offset" AS o
  FROM (SELECT CASE WHEN json_valid(decode("value")) THEN CAST(decode("value") AS JSON) END AS m, * FROM topic_messages)
  WHERE m->>'transaction_id' IS NOT NULL
), loaded AS (
  SELECT transaction_id, user_id, amount, currency, transaction_date, is_fraud FROM (
    SELECT transaction_id, user_id, amount, currency, timezone('UTC', transaction_date) AS transaction_date, is_fraud,
           1 AS first, NULL AS sent_at, 0 AS p, 0 AS o FROM transactions
    UNION ALL SELECT transaction_id, user_id, amount, currency, transaction_date, is_fraud, 2, sent_at, p, o FROM sent
  )
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY first, sent_at DESC, p DESC, o DESC) = 1
), monthly AS (
  SELECT user_id, currency, strftime(timezone('UTC', transaction_date), '%Y-%m') AS year_month, count(*) AS n,
         sum(greatest(amount, 0)) AS plus, sum(least(amount, 0)) AS minus
  FROM loaded
  WHERE user_id IS NOT NULL AND amount IS NOT NULL AND currency IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY ALL
)
SELECT user_id, currency, year_month, n AS transaction_count,
       CAST(coalesce(sum(plus + minus) OVER (earlier ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS opening_balance,
       CAST(plus AS BIGINT) AS plus_amount, CAST(minus AS BIGINT) AS minus_amount,
       CAST(sum(plus + minus) OVER (earlier ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing_balance
FROM monthly WINDOW earlier AS (PARTITION BY user_id, currency ORDER BY year_month)
