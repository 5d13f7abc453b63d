-- Staged tickets: ids unwrapped, messages as compact JSON array text.
SELECT _id.oid AS _id, user_id.oid AS user_id, status, issue_type,
       CAST(to_json(messages) AS VARCHAR) AS messages,
       timezone('UTC', created_at) AS created_at, timezone('UTC', updated_at) AS updated_at,
       timezone('UTC', end_date) AS end_date
FROM support_tickets
