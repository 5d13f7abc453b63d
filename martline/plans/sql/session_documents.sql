-- The sessions collection exactly as stored.
SELECT _id, user_id, timezone('UTC', start_time) AS start_time, timezone('UTC', end_time) AS end_time,
       pages_visited, device, actions
FROM user_sessions
