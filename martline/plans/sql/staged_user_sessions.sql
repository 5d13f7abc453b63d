-- Staged sessions: ids unwrapped, pages and actions as compact JSON array text.
SELECT _id.oid AS _id, user_id.oid AS user_id, timezone('UTC', start_time) AS start_time,
       timezone('UTC', end_time) AS end_time,
       CAST(to_json(pages_visited) AS VARCHAR) AS pages_visited, device,
       CAST(to_json(actions) AS VARCHAR) AS actions
FROM user_sessions
