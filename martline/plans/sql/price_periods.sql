-- Each dated price change, valid until the next later one of its document.
WITH changes AS (
  SELECT _id.oid AS history_id, product_id.oid AS product_id, unnest(price_changes) AS c,
         generate_subscripts(price_changes, 1) AS place
  FROM price_history
), kept AS (
  SELECT history_id, product_id, c.price AS price, c.date AS valid_from FROM changes WHERE c.date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY history_id, c.date ORDER BY place DESC) = 1
)
SELECT history_id, product_id, price, timezone('UTC', valid_from) AS valid_from,
       timezone('UTC', lead(valid_from) OVER (PARTITION BY history_id ORDER BY valid_from)) AS valid_to
FROM kept
