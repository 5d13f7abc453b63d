-- Transactions as compact JSON message values; null fields left out.
SELECT '{' || concat_ws(',',
         CASE WHEN transaction_id IS NOT NULL THEN '"transaction_id":' || CAST(transaction_id AS VARCHAR) END,
         CASE WHEN user_id IS NOT NULL THEN '"user_id":' || CAST(user_id AS VARCHAR) END,
         CASE WHEN amount IS NOT NULL THEN '"amount":' || CAST(amount AS VARCHAR) END,
         CASE WHEN currency IS NOT NULL THEN '"currency":' || CAST(to_json(currency) AS VARCHAR) END,
         CASE WHEN transaction_date IS NOT NULL
              THEN '"transaction_date":"' || strftime(timezone('UTC', transaction_date), '%Y-%m-%dT%H:%M:%S.%g') || 'Z"' END,
         CASE WHEN is_fraud IS NOT NULL THEN '"is_fraud":' || CASE WHEN is_fraud THEN 'true' ELSE 'false' END END
       ) || '}' AS value
FROM transactions
