-- Occurrences of each action per user (a null user is one group).
SELECT user_id, action, count(*) AS action_count FROM (
  SELECT user_id.oid AS user_id, unnest(actions) AS action FROM user_sessions
) WHERE action IS NOT NULL
GROUP BY user_id, action
