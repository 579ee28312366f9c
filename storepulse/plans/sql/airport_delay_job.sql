-- Written lines of the airport delay job.
SELECT key || chr(9) || value AS line FROM (
SELECT airport AS key, coalesce(CAST(avg_arrival_delay AS VARCHAR), '') || ',' || coalesce(CAST(avg_departure_delay AS VARCHAR), '') AS value FROM (
SELECT airport, CASE WHEN sum(CASE WHEN flights IS NOT NULL AND avg_delay IS NOT NULL AND direction = 'A' THEN flights END) > 0 THEN CAST(sum(CASE WHEN flights IS NOT NULL AND avg_delay IS NOT NULL AND direction = 'A' THEN CAST(flights AS HUGEINT) * CAST(avg_delay * 100000000 AS HUGEINT) END) AS DOUBLE) / CAST(sum(CASE WHEN flights IS NOT NULL AND avg_delay IS NOT NULL AND direction = 'A' THEN CAST(flights AS HUGEINT) * 100000000 END) AS DOUBLE) END AS avg_arrival_delay, CASE WHEN sum(CASE WHEN flights IS NOT NULL AND avg_delay IS NOT NULL AND direction = 'D' THEN flights END) > 0 THEN CAST(sum(CASE WHEN flights IS NOT NULL AND avg_delay IS NOT NULL AND direction = 'D' THEN CAST(flights AS HUGEINT) * CAST(avg_delay * 100000000 AS HUGEINT) END) AS DOUBLE) / CAST(sum(CASE WHEN flights IS NOT NULL AND avg_delay IS NOT NULL AND direction = 'D' THEN CAST(flights AS HUGEINT) * 100000000 END) AS DOUBLE) END AS avg_departure_delay
FROM flight_stats GROUP BY airport
)
)
