-- One row per non-null action of every session.
SELECT _id, user_id, action FROM (
  SELECT _id.oid AS _id, user_id.oid AS user_id, unnest(actions) AS action FROM user_sessions
) WHERE action IS NOT NULL
