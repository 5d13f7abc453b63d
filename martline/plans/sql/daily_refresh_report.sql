-- Rows held by the 20 warehouse tables after a daily refresh.
WITH sizes AS (
  SELECT 'Users' AS table_name, count(*) AS row_count FROM shop_users
  UNION ALL SELECT 'UserSessions', count(*) FROM user_sessions
  UNION ALL SELECT 'Products', count(*) FROM shop_products
  UNION ALL SELECT 'ProductPriceHistory', count(*) FROM price_history
  UNION ALL SELECT 'SupportTickets', count(*) FROM support_tickets
  UNION ALL SELECT 'UserRecommendations', count(*) FROM user_recommendations
  UNION ALL SELECT 'SearchQueries', count(*) FROM search_queries
  UNION ALL SELECT 'EventLogs', count(*) FROM event_logs
  UNION ALL SELECT 'ModerationQueue', count(*) FROM moderation_queue
), counts AS (
  SELECT user_id, action, count(*) AS action_count FROM (
    SELECT user_id.oid AS user_id, unnest(actions) AS action FROM user_sessions
  ) WHERE action IS NOT NULL GROUP BY user_id, action
), ranked AS (
  SELECT row_number() OVER (PARTITION BY user_id ORDER BY action_count DESC, action) AS rank FROM counts
)
SELECT 'stage' AS layer, table_name, row_count FROM sizes
UNION ALL SELECT 'cleaned', table_name, row_count FROM sizes
UNION ALL SELECT 'data_marts', 'dm_actions_stats', count(*) FROM ranked WHERE rank <= 3
UNION ALL SELECT 'data_marts', 'dm_support_tickets_status', count(*) FROM (
  SELECT DISTINCT strftime(timezone('UTC', created_at), '%Y-%m'), status FROM support_tickets
)
