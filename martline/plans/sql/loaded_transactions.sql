-- One row per transaction id: the table's row, or else the last message's.
WITH sent AS (
  SELECT CAST(m->>'transaction_id' AS BIGINT) AS transaction_id, CAST(m->>'user_id' AS BIGINT) AS user_id,
         CAST(m->>'amount' AS BIGINT) AS amount, m->>'currency' AS currency,
         timezone('UTC', CAST(m->>'transaction_date' AS TIMESTAMPTZ)) AS transaction_date,
         CAST(m->>'is_fraud' AS BOOLEAN) AS is_fraud, "timestamp" AS sent_at, "partition" AS p, "offset" AS o
  FROM (SELECT CASE WHEN json_valid(decode("value")) THEN CAST(decode("value") AS JSON) END AS m, * FROM topic_messages)
  WHERE m->>'transaction_id' IS NOT NULL
)
SELECT transaction_id, user_id, amount, currency, transaction_date, is_fraud FROM (
  SELECT transaction_id, user_id, amount, currency, timezone('UTC', transaction_date) AS transaction_date, is_fraud,
         1 AS first, NULL AS sent_at, 0 AS p, 0 AS o FROM transactions
  UNION ALL SELECT transaction_id, user_id, amount, currency, transaction_date, is_fraud, 2, sent_at, p, o FROM sent
)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY first, sent_at DESC, p DESC, o DESC) = 1
