-- Runs of a user's fraudulent transactions, each less than a day after the one before.
WITH sent AS (
  SELECT CAST(m->>'transaction_id' AS BIGINT) AS transaction_id, CAST(m->>'user_id' AS BIGINT) AS user_id,
         CAST(m->>'amount' AS BIGINT) AS amount, m->>'currency' AS currency,
         timezone('UTC', CAST(m->>'transaction_date' AS TIMESTAMPTZ)) AS transaction_date,
         CAST(m->>'is_fraud' AS BOOLEAN) AS is_fraud, "timestamp" AS sent_at, "partition" AS p, "offset" AS o
  FROM (SELECT CASE WHEN json_valid(decode("value")) THEN CAST(decode("value") AS JSON) END AS m, * FROM topic_messages)
  WHERE m->>'transaction_id' IS NOT NULL
), frauds AS (
  SELECT user_id, transaction_date AS t, is_fraud FROM sent
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY sent_at DESC, p DESC, o DESC) = 1
), marked AS (
  SELECT user_id, t, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) >= INTERVAL 24 HOUR, true) AS apart
  FROM frauds WHERE is_fraud AND user_id IS NOT NULL AND t IS NOT NULL
), numbered AS (
  SELECT user_id, t, sum(CAST(apart AS INTEGER)) OVER (PARTITION BY user_id ORDER BY t, apart DESC ROWS UNBOUNDED PRECEDING) AS burst
  FROM marked
)
SELECT user_id, min(t) AS burst_start, max(t) AS burst_end, count(*) AS fraud_count
FROM numbered GROUP BY user_id, burst HAVING count(*) >= 2
