-- Documents per collection, under the warehouse table names.
SELECT 'Users' AS table_name, count(*) AS row_count FROM shop_users
UNION ALL SELECT 'UserSessions', count(*) FROM user_sessions
UNION ALL SELECT 'Products', count(*) FROM shop_products
UNION ALL SELECT 'ProductPriceHistory', count(*) FROM price_history
UNION ALL SELECT 'SupportTickets', count(*) FROM support_tickets
UNION ALL SELECT 'UserRecommendations', count(*) FROM user_recommendations
UNION ALL SELECT 'SearchQueries', count(*) FROM search_queries
UNION ALL SELECT 'EventLogs', count(*) FROM event_logs
UNION ALL SELECT 'ModerationQueue', count(*) FROM moderation_queue
