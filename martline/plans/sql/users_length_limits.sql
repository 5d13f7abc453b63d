-- Staged user values longer than the declared column limits.
SELECT 'max_length' AS rule, c AS "column", n AS violations FROM (
  SELECT '_id' AS c, count(*) FILTER (WHERE length(_id.oid) > 25) AS n FROM shop_users
  UNION ALL SELECT 'first_name', count(*) FILTER (WHERE length(first_name) > 50) FROM shop_users
  UNION ALL SELECT 'last_name', count(*) FILTER (WHERE length(last_name) > 50) FROM shop_users
  UNION ALL SELECT 'email', count(*) FILTER (WHERE length(email) > 60) FROM shop_users
  UNION ALL SELECT 'phone', count(*) FILTER (WHERE length(phone) > 14) FROM shop_users
)
