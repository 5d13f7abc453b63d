-- Staged products: only the id is unwrapped.
SELECT _id.oid AS _id, name, description, stock_quantity, timezone('UTC', creation_date) AS creation_date
FROM shop_products
