-- Rows of each mart that is rebuilt by default.
WITH actions AS (
  SELECT user_id.oid AS user_id, unnest(actions) AS action FROM user_sessions
), tickets AS (
  SELECT issue_type, status, created_at, date_trunc('month', timezone('UTC', created_at)) AS opened,
         date_trunc('month', timezone('UTC', end_date)) AS closed
  FROM support_tickets
)
SELECT 'dm_actions_stats' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count
FROM (SELECT least(3, count(DISTINCT action)) AS n FROM actions WHERE action IS NOT NULL GROUP BY user_id)
UNION ALL SELECT 'dm_support_tickets_status', count(*) FROM (SELECT DISTINCT opened, status FROM tickets)
UNION ALL SELECT 'dm_user_activity', count(DISTINCT _id.oid) FROM shop_users
UNION ALL SELECT 'dm_product_stats', count(DISTINCT _id.oid) FROM shop_products
UNION ALL SELECT 'dm_support_backlog',
  (SELECT count(*) FROM (SELECT DISTINCT issue_type FROM tickets WHERE created_at IS NOT NULL))
  * (SELECT coalesce(date_diff('month', min(least(opened, closed)), max(greatest(opened, closed))) + 1, 0)
     FROM tickets WHERE created_at IS NOT NULL)
