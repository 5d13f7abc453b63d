-- Sessions whose actions hold the first one, two or three steps in order.
WITH sessions AS (
  SELECT strftime(timezone('UTC', start_time), '%Y-%m') AS year_month, user_id.oid AS user_id,
         list_transform(actions, lambda a: CASE a WHEN 'view_product' THEN 'v' WHEN 'add_to_cart' THEN 'a'
                                             WHEN 'checkout' THEN 'c' ELSE '-' END) AS marks
  FROM user_sessions
), steps(step_number, action, pattern) AS (
  VALUES (1, 'view_product', 'v'), (2, 'add_to_cart', 'v.*a'), (3, 'checkout', 'v.*a.*c')
)
SELECT year_month, step_number, action,
       count(*) FILTER (WHERE regexp_matches(array_to_string(marks, ''), pattern)) AS session_count,
       count(DISTINCT user_id) FILTER (WHERE regexp_matches(array_to_string(marks, ''), pattern)) AS user_count
FROM sessions CROSS JOIN steps
GROUP BY year_month, step_number, action
