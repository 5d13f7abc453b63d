-- The support mart: tickets per UTC creation month and current status.
SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS year_month, status,
       count(*) AS ticket_count
FROM support_tickets
GROUP BY 1, 2
