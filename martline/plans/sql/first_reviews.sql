-- One review per (user, product), the one with the smallest id; nulls group together.
SELECT _id, user_id, product_id, review_text, rating, moderation_status,
       timezone('UTC', submitted_at) AS submitted_at, timezone('UTC', review_end) AS review_end
FROM (
  SELECT _id.oid AS _id, user_id.oid AS user_id, product_id.oid AS product_id, review_text, rating,
         moderation_status, submitted_at, review_end,
         row_number() OVER (PARTITION BY user_id.oid, product_id.oid ORDER BY _id.oid) AS rn
  FROM moderation_queue
) WHERE rn = 1
