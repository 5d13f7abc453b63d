-- Fraud statistics over decodable topic values, each transaction counted once.
WITH v AS (
  SELECT decode(value) AS v FROM topic_messages
  WHERE value IS NOT NULL AND octet_length(value) > 0
), t AS (
  SELECT DISTINCT
         TRY_CAST(json_extract_string(v, '$.transaction_id') AS BIGINT) AS transaction_id,
         TRY_CAST(json_extract_string(v, '$.user_id') AS BIGINT) AS user_id,
         TRY_CAST(json_extract_string(v, '$.amount') AS BIGINT) AS amount,
         TRY_CAST(json_extract_string(v, '$.is_fraud') AS BOOLEAN) AS is_fraud,
         CASE WHEN json_extract(v, '$.transaction_id') IS NULL THEN v END AS same_text
  FROM v WHERE json_valid(v) AND starts_with(ltrim(v), '{')
)
SELECT user_id, count(*) AS fraud_transactions_sent, CAST(sum(amount) AS BIGINT) AS total_fraud_amount_sent
FROM t WHERE is_fraud
GROUP BY user_id
