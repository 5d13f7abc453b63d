-- Staged reviews: user, product and own ids unwrapped; repeated pairs kept.
SELECT _id.oid AS _id, user_id.oid AS user_id, product_id.oid AS product_id, review_text,
       rating, moderation_status, timezone('UTC', submitted_at) AS submitted_at,
       timezone('UTC', review_end) AS review_end
FROM moderation_queue
