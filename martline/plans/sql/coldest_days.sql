-- The five days with the lowest mean, earlier date first on ties.
SELECT noted_date, temp FROM (
  SELECT CAST(timezone('UTC', noted_date) AS DATE) AS noted_date, CAST(avg(temp) AS DOUBLE) AS temp
  FROM sensor_readings WHERE noted_date IS NOT NULL GROUP BY 1
) WHERE temp IS NOT NULL
ORDER BY temp ASC, noted_date ASC
LIMIT 5
