-- The actions mart: each user's three most frequent actions, ties by action text.
WITH counts AS (
  SELECT user_id, action, count(*) AS action_count FROM (
    SELECT user_id.oid AS user_id, unnest(actions) AS action FROM user_sessions
  ) WHERE action IS NOT NULL
  GROUP BY user_id, action
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY action_count DESC, action ASC) AS rank
  FROM counts
)
SELECT user_id, action, action_count, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 3
