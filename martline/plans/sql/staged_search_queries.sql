-- Staged searches: ids unwrapped, filters as compact JSON array text.
SELECT _id.oid AS _id, user_id.oid AS user_id, query_text, "timestamp",
       CAST(to_json(filters) AS VARCHAR) AS filters, results_count
FROM search_queries
