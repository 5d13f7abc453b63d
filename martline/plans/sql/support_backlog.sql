-- Tickets opened, closed and still open at the end of each month, per issue type.
WITH tickets AS (
  SELECT issue_type, date_trunc('month', timezone('UTC', created_at)) AS opened,
         date_trunc('month', timezone('UTC', end_date)) AS closed
  FROM support_tickets WHERE created_at IS NOT NULL
), bounds AS (
  SELECT min(least(opened, closed)) AS a, max(greatest(opened, closed)) AS b FROM tickets
), months AS (SELECT unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS m FROM bounds)
SELECT strftime(m, '%Y-%m') AS year_month, k.issue_type,
       count(*) FILTER (WHERE opened = m) AS opened_count, count(*) FILTER (WHERE closed = m) AS closed_count,
       count(*) FILTER (WHERE opened <= m) - count(*) FILTER (WHERE closed <= m) AS open_count
FROM months CROSS JOIN (SELECT DISTINCT issue_type FROM tickets) k
JOIN tickets t ON t.issue_type IS NOT DISTINCT FROM k.issue_type
GROUP BY m, k.issue_type
