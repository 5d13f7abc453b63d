-- Staged event logs: details rebuilt as {"user_id":..,"description":..},
-- null parts left out, so null details give {}.
SELECT _id.oid AS _id, timezone('UTC', "timestamp") AS "timestamp", event_type,
       '{' || concat_ws(',',
           CASE WHEN details.user.oid IS NOT NULL
                THEN '"user_id":' || CAST(to_json(details.user.oid) AS VARCHAR) END,
           CASE WHEN details.description IS NOT NULL
                THEN '"description":' || CAST(to_json(details.description) AS VARCHAR) END
       ) || '}' AS details
FROM event_logs
