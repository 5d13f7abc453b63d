-- Mean of the non-null readings per UTC calendar day.
SELECT CAST(timezone('UTC', noted_date) AS DATE) AS noted_date, CAST(avg(temp) AS DOUBLE) AS temp
FROM sensor_readings
WHERE noted_date IS NOT NULL
GROUP BY 1
