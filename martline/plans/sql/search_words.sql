-- Searches that contain each word, their users, mean results and mean response time.
WITH words AS (
  SELECT unnest(list_distinct(regexp_extract_all(lower(query_text), '[\p{L}\p{M}\p{N}]+'))) AS word,
         user_id.oid AS user_id, results_count, "timestamp" AS response_ms
  FROM search_queries
)
SELECT word, count(*) AS search_count, count(DISTINCT user_id) AS user_count,
       avg(results_count) AS mean_results, avg(response_ms) AS mean_response_ms
FROM words GROUP BY word
