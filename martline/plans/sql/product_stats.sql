-- Price, accepted first reviews and recommendations of each catalog product.
WITH reviews AS (
  SELECT product_id.oid AS product_id, moderation_status, rating,
         row_number() OVER (PARTITION BY user_id.oid, product_id.oid ORDER BY _id.oid) AS n
  FROM moderation_queue
), accepted AS (
  SELECT product_id, count(*) AS review_count, avg(rating) AS mean_rating
  FROM reviews WHERE n = 1 AND moderation_status = 'Success' GROUP BY product_id
), prices AS (
  SELECT product_id.oid AS product_id, current_price, currency,
         row_number() OVER (PARTITION BY product_id.oid ORDER BY _id.oid DESC) AS n
  FROM price_history
), lists AS (
  SELECT DISTINCT _id.oid AS list_id, unnest(recommended_products).oid AS product_id FROM user_recommendations
), recommended AS (
  SELECT product_id, count(*) AS recommendation_count FROM lists GROUP BY product_id
)
SELECT p._id.oid AS product_id, p.name, current_price, currency, coalesce(review_count, 0) AS review_count,
       mean_rating, coalesce(recommendation_count, 0) AS recommendation_count
FROM shop_products p
LEFT JOIN prices ON prices.product_id = p._id.oid AND prices.n = 1
LEFT JOIN accepted ON accepted.product_id = p._id.oid
LEFT JOIN recommended ON recommended.product_id = p._id.oid
