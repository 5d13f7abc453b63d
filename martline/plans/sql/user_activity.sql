-- Rows of each activity table that name a user, and the user's latest activity.
WITH activity AS (
  SELECT user_id.oid AS user_id, 's' AS kind, start_time AS happened FROM user_sessions
  UNION ALL SELECT user_id.oid, 't', created_at FROM support_tickets
  UNION ALL SELECT user_id.oid, 'q', NULL FROM search_queries
  UNION ALL SELECT details.user.oid, 'e', "timestamp" FROM event_logs
  UNION ALL SELECT user_id.oid, 'r', submitted_at FROM moderation_queue
)
SELECT u.user_id, count(*) FILTER (WHERE kind = 's') AS session_count, count(*) FILTER (WHERE kind = 't') AS ticket_count,
       count(*) FILTER (WHERE kind = 'q') AS search_count, count(*) FILTER (WHERE kind = 'e') AS event_count,
       count(*) FILTER (WHERE kind = 'r') AS review_count, timezone('UTC', max(happened)) AS last_activity
FROM (SELECT DISTINCT _id.oid AS user_id FROM shop_users) u LEFT JOIN activity a ON a.user_id = u.user_id
GROUP BY u.user_id
