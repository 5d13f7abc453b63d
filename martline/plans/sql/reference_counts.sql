-- Ids in each reference of the warehouse, and those that match no user or product.
WITH refs AS (
  SELECT 'UserSessions' AS table_name, 'user_id' AS column_name, 'Users' AS referenced_table, user_id.oid AS id FROM user_sessions
  UNION ALL SELECT 'SupportTickets', 'user_id', 'Users', user_id.oid FROM support_tickets
  UNION ALL SELECT 'SearchQueries', 'user_id', 'Users', user_id.oid FROM search_queries
  UNION ALL SELECT 'ModerationQueue', 'user_id', 'Users', user_id.oid FROM moderation_queue
  UNION ALL SELECT 'EventLogs', 'details.user_id', 'Users', details.user.oid FROM event_logs
  UNION ALL SELECT 'ProductPriceHistory', 'product_id', 'Products', product_id.oid FROM price_history
  UNION ALL SELECT 'ModerationQueue', 'product_id', 'Products', product_id.oid FROM moderation_queue
  UNION ALL SELECT 'UserRecommendations', 'recommended_products', 'Products', unnest(recommended_products).oid FROM user_recommendations
)
SELECT table_name, column_name, referenced_table, count(id) AS reference_count,
       count(id) FILTER (WHERE CASE referenced_table
         WHEN 'Users' THEN id NOT IN (SELECT _id.oid FROM shop_users)
         ELSE id NOT IN (SELECT _id.oid FROM shop_products) END) AS orphan_count
FROM refs GROUP BY ALL
